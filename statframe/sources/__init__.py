"""Table sources and text sinks with declared schemas."""

from statframe.sources.tables import SCHEMAS, read_table
from statframe.sources.text import read_lines, read_text_folder, write_lines

__all__ = ["SCHEMAS", "read_table", "read_lines", "read_text_folder", "write_lines"]
