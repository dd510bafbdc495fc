"""Reconciliation of a replica against its source, as distributed joins.

Keys and values are compared with joins on the key, never by moving rows to
one place.  Comparison rules per column: exact with NULL equal to NULL, or,
for columns given a tolerance, different only when exactly one side is NULL
or the absolute gap exceeds the tolerance.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def active_rows(source: DataFrame, cols: Sequence[str], flag: str = "is_deleted") -> DataFrame:
    """Distinct source rows whose delete flag is false (NULL is not false)."""
    return source.filter(F.col(flag) == F.lit(False)).select(*cols).distinct()


def missing_keys(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct source keys absent from the target."""
    return source.select(*keys).distinct().join(target.select(*keys), list(keys), "left_anti")


def extra_keys(source: DataFrame, target: DataFrame, keys: Sequence[str],
               allowed: Sequence = ()) -> DataFrame:
    """Distinct target keys absent from the source, marked expected when allow-listed."""
    extra = target.select(*keys).distinct().join(source.select(*keys), list(keys), "left_anti")
    if len(keys) == 1:
        expected = F.col(keys[0]).isin(list(allowed)) if allowed else F.lit(False)
    else:
        expected = F.lit(False)
        for tup in allowed:
            cond = F.lit(True)
            for k, v in zip(keys, tup):
                cond = cond & (F.col(k) == F.lit(v))
            expected = expected | cond
    return extra.withColumn("expected", expected)


def differs(a: Column, b: Column, tolerance: float | None = None) -> Column:
    """True when two values differ under the comparison rule."""
    if tolerance is None:
        return ~a.eqNullSafe(b)
    one_null = a.isNull() != b.isNull()
    return one_null | (a.isNotNull() & b.isNotNull() & (F.abs(a - b) > F.lit(tolerance)))


def _joined(source: DataFrame, target: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    s = source.select(*keys, *[F.col(c).alias(f"src_{c}") for c in cols])
    t = target.select(*keys, *[F.col(c).alias(f"tgt_{c}") for c in cols])
    return s.join(t, list(keys), "inner")


def value_mismatches(source: DataFrame, target: DataFrame, keys: Sequence[str],
                     cols: Sequence[str], tolerance: Mapping[str, float] | None = None) -> DataFrame:
    """One row per common key and differing column: the column name and both values as text."""
    tolerance = tolerance or {}
    j = _joined(source, target, keys, cols)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"src_{c}").cast("string").alias("source_value"),
                               F.col(f"tgt_{c}").cast("string").alias("target_value"),
                               differs(F.col(f"src_{c}"), F.col(f"tgt_{c}"),
                                       tolerance.get(c)).alias("_d")) for c in cols])
    return (j.select(*keys, F.inline(F.filter(cells, lambda x: x["_d"])))
            .drop("_d"))


def row_changes(wanted: DataFrame, replica: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What must change for ``replica`` to equal ``wanted``: keys, action and changed_columns.

    The action is insert, update or delete; an update names the columns that differ
    (NULL equals NULL), joined by commas.  Both sides have the same columns and each
    key once; rows that agree are left out.
    """
    columns = [c for c in replica.columns if c not in keys]
    joined = (wanted.select(*keys, F.struct(F.lit(1), *columns).alias("_new"))
              .join(replica.select(*keys, F.struct(F.lit(1), *columns).alias("_old")), list(keys), "full_outer"))
    differing = F.concat_ws(",", *[F.when(~F.col("_new")[c].eqNullSafe(F.col("_old")[c]), F.lit(c)) for c in columns])
    action = (F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete")
              .when(differing != "", "update"))
    return (joined.select(*keys, action.alias("action"), F.when(action == "update", differing).alias("changed_columns"))
            .filter(F.col("action").isNotNull()))


def apply_changes(wanted: DataFrame, replica: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``replica`` with the rows that ``changes`` names taken from ``wanted``, or left out where they are deletes."""
    keys = list(keys)
    kept = replica.join(changes.select(*keys), keys, "left_anti").select(replica.columns)
    return kept.unionByName(wanted.join(changes.filter("action <> 'delete'").select(*keys), keys, "left_semi").select(replica.columns))


def side_by_side(source: DataFrame, target: DataFrame, keys: Sequence[str], cols: Sequence[str],
                 tolerance: Mapping[str, float] | None = None) -> DataFrame:
    """Both sides' values for every common key, with a flag that no column differs."""
    tolerance = tolerance or {}
    j = _joined(source, target, keys, cols)
    any_diff = F.lit(False)
    for c in cols:
        any_diff = any_diff | differs(F.col(f"src_{c}"), F.col(f"tgt_{c}"), tolerance.get(c))
    pairs = [x for c in cols for x in (f"src_{c}", f"tgt_{c}")]
    return j.select(*keys, *pairs, (~any_diff).alias("matches"))


def key_overlap(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys counted as common, source-only and target-only (three rows)."""
    s = source.select(*keys).distinct().withColumn("_s", F.lit(True))
    t = target.select(*keys).distinct().withColumn("_t", F.lit(True))
    j = s.join(t, list(keys), "full_outer")
    counts = j.agg(F.count_if(F.col("_s") & F.col("_t")).alias("common"),
                   F.count_if(F.col("_s") & F.col("_t").isNull()).alias("source_only"),
                   F.count_if(F.col("_s").isNull() & F.col("_t")).alias("target_only"))
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(c).cast("long").alias("key_count"))
        for c in ("common", "source_only", "target_only")])))


def row_count_parity(pairs: Mapping[str, tuple[DataFrame, DataFrame | None]],
                     mode: str = "scd2") -> DataFrame:
    """Per table: source and target counts and whether they agree for the mode.

    Mirror mode needs equal counts; append modes need at least as many target
    rows as source rows.  A missing target (None) fails with a NULL count.
    """
    out = None
    for name, (src, tgt) in pairs.items():
        s = src.agg(F.count(F.lit(1)).alias("source_rows")).withColumn("table_name", F.lit(name))
        if tgt is None:
            row = s.withColumn("target_rows", F.lit(None).cast("long"))
        else:
            t = tgt.agg(F.count(F.lit(1)).alias("target_rows")).withColumn("table_name", F.lit(name))
            row = s.join(t, "table_name")
        out = row if out is None else out.unionByName(row)
    ok = (F.col("target_rows") == F.col("source_rows") if mode == "gold_mirror"
          else F.col("target_rows") >= F.col("source_rows"))
    return out.select("table_name", F.col("source_rows").cast("long"),
                      F.col("target_rows").cast("long"),
                      F.coalesce(ok, F.lit(False)).alias("passed"))


def row_text(cols: Sequence[str]) -> Column:
    """The values joined by ``|``, NULL as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def checksum_row_value(cols: Sequence[str]) -> Column:
    """Row value for an order-insensitive checksum: the first 15 hex digits of the row's MD5."""
    return F.conv(F.substring(F.md5(row_text(cols)), 1, 15), 16, 10).cast("decimal(38,0)")


def table_checksums(tables: Mapping[str, DataFrame], cols: Sequence[str]) -> DataFrame:
    """Row count and exact sum of row values per table; the first table is the source."""
    out = None
    for i, (name, df) in enumerate(tables.items()):
        agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                     F.coalesce(F.sum(checksum_row_value(cols)), F.lit(0)).cast("decimal(38,0)")
                     .alias("checksum")).select(F.lit(i).alias("_i"), F.lit(name).alias("table_name"),
                                                "row_count", "checksum")
        out = agg if out is None else out.unionByName(agg)
    # One row per table meets here; the first table is the source.
    w = Window.orderBy("_i").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return out.select("table_name", F.col("row_count").cast("long"), "checksum",
                      ((F.col("row_count") == F.first("row_count").over(w))
                       & (F.col("checksum") == F.first("checksum").over(w))).alias("equal_to_source"))
