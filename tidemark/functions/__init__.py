"""Column expressions shared by the operators."""

from tidemark.functions.cursor import (OPEN_END, parse_text_cursor, soft_delete_flag,
                                        version_time)
from tidemark.functions.hashing import plain_row_text, row_fingerprint, strict_row_text

__all__ = ["OPEN_END", "parse_text_cursor", "soft_delete_flag", "version_time",
           "plain_row_text", "strict_row_text", "row_fingerprint"]
