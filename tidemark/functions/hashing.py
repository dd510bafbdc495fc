"""Row fingerprints over data columns.

Two encodings of a row as text:

* ``plain``: every value cast to text, NULL as empty text, joined with ``|``.
  This is the encoding replication targets commonly use for change detection;
  it cannot tell NULL from empty text, and a ``|`` inside a value can make two
  rows collide.
* ``strict``: every value is length-prefixed (``<chars>:<value>``) and NULL is
  written as ``N``, so distinct rows always give distinct text.

Timestamps render as ``yyyy-MM-dd HH:mm:ss`` plus a fraction without trailing
zeros, decimals with their scale, booleans as ``true``/``false``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def plain_row_text(cols: Sequence[str]) -> Column:
    """The plain encoding of ``cols``: NULL as empty text, ``|`` between values."""
    return F.concat_ws("|", *[F.coalesce(_text(c), F.lit("")) for c in cols])


def strict_row_text(cols: Sequence[str]) -> Column:
    """The strict encoding of ``cols``: length-prefixed values, ``N`` for NULL."""
    parts = [F.coalesce(F.concat(F.length(_text(c)).cast("string"), F.lit(":"), _text(c)),
                        F.lit("N")) for c in cols]
    return F.concat_ws(",", *parts)


def row_fingerprint(cols: Sequence[str], encoding: str = "strict") -> Column:
    """Lowercase hex MD5 of the row text in the chosen encoding."""
    if encoding == "plain":
        return F.md5(plain_row_text(cols))
    if encoding == "strict":
        return F.md5(strict_row_text(cols))
    raise ValueError(f"unknown encoding {encoding!r}; use 'plain' or 'strict'")
