"""Conform landed text columns to the typed landing schema, with rejects.

Each converted column has a converter; a row is rejected when a column that
is not NULL fails to convert (empty text included).  Flags never reject: any
text that is not a true spelling reads as false.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Converter = Callable[[Column], Column]


def cast_to(type_name: str) -> Converter:
    """A converter that casts, giving NULL where the value does not convert."""
    return lambda c: c.try_cast(type_name)


def conform_types(df: DataFrame, converters: Mapping[str, Converter],
                  lenient: Mapping[str, Converter] | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with converted columns in table order, rejected rows as landed).

    ``converters`` may reject a row; ``lenient`` converters never do.
    """
    lenient = lenient or {}
    converted = {c: f(F.col(c)) for c, f in converters.items()}
    failed = F.lit(False)
    for c, v in converted.items():
        failed = failed | (F.col(c).isNotNull() & v.isNull())
    marked = df.withColumn("_tm_failed", failed)
    accepted = marked.filter(~F.col("_tm_failed")).select(*[
        converted[c].alias(c) if c in converted else
        lenient[c](F.col(c)).alias(c) if c in lenient else F.col(c) for c in df.columns])
    rejected = marked.filter(F.col("_tm_failed")).drop("_tm_failed")
    return accepted, rejected
