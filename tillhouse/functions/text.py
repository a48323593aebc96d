"""String normalization for comparisons that ignore case and surrounding spaces."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim

from tillhouse.functions.columns import ColumnOrName


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z only. Unlike ``lower``, this never maps a non-ASCII letter to an ASCII one."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_text(text: ColumnOrName) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return ascii_lower(trim(text))
