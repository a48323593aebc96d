"""Near-duplicate detection using MinHash signatures, with matches verified against the full shingle sets."""

from tillhouse.llm.near_duplicates.groups import drop_near_duplicates, duplicate_groups
from tillhouse.llm.near_duplicates.sketches import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "duplicate_groups"]
