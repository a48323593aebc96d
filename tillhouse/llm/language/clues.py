"""Extract language identification signals from each row: its ``text``, ``declared`` language and ``host``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
)

from tillhouse.llm.documents import document_key, sanitize_text

# Matches HTML comments, script/style/nav/footer elements, any remaining tags, and character references.
_BOILERPLATE_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"
# HTML language declarations, most reliable first.
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"


def page_clues(pages: DataFrame) -> DataFrame:
    """Extract ``page_id`` and language signals from ``pages`` (page_id, url, html).

    ``declared`` and ``host`` are null when missing.
    """
    html = sanitize_text("html")
    return pages.select(
        "page_id",
        regexp_replace(html, _BOILERPLATE_PATTERN, " ").alias("text"),
        coalesce(
            *(_extract_or_null(html, pattern) for pattern in _LANG_DECLARATION_PATTERNS)
        ).alias("declared"),
        _extract_or_null(sanitize_text("url"), _HOST_PATTERN).alias("host"),
    )


def document_clues(documents: DataFrame) -> DataFrame:
    """Extract ``DOCUMENT_KEY`` and language signals. ``declared`` is null, and ``host`` is ``source`` if present."""
    host = col("source") if "source" in documents.columns else lit(None)
    declared = lit(None).cast("string")
    return documents.select(
        *document_key(),
        "text",
        declared.alias("declared"),
        host.cast("string").alias("host")
    )


def _extract_or_null(text: Column, pattern: str) -> Column:
    return nullif(regexp_extract(text, pattern, 1), lit(""))
