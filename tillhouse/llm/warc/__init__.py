"""Write web pages to WARC archives (ISO 28500) and read potentially corrupt archives."""

from tillhouse.llm.warc.reader import GAP, gaps, read_archives, resolve_revisits
from tillhouse.llm.warc.writer import write_archives

__all__ = ["GAP", "gaps", "read_archives", "resolve_revisits", "write_archives"]
