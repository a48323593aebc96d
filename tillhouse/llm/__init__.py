"""Text corpus preprocessing for language model training.

Most operators take *documents*: a DataFrame with ``doc_id`` and ``text``. Other columns are ignored
regardless of their names, and filters pass them through unchanged. Nothing else in Tillhouse
depends on this package.
"""
