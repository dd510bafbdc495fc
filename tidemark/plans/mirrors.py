"""Mirrors of a schema on a schedule: reload what changed, keep the newest copies.

Every reload is a complete new copy of its table, so a job that still reads an older
copy is not disturbed while that copy is among those kept.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators.lineage import stamp_lineage
from tidemark.operators.scd2 import resolve
from tidemark.plans.replicate import change_probe, cycle_version, each_table
from tidemark.sources.tables import committed_versions, file_system, read_latest_version, write_version


class MirrorSchedule:
    """Mirrors below ``target_root``, one folder per table, of which the newest ``keep`` copies stay.

    The schedule removes only copies that it wrote itself; copies of an earlier
    process stay until someone deletes them.
    """

    def __init__(self, spark: SparkSession, target_root: str, keep: int = 3, cursor: str = "updated_at",
                 system: str = "SRC_ERP", schema: str = "sales"):
        if keep < 1:
            raise ValueError("at least the newest copy must be kept")
        self.spark, self.root, self.keep, self.cursor, self.system, self.schema = spark, target_root.rstrip("/"), keep, cursor, system, schema
        self._written: dict[str, list[int]] = {}

    def run_cycle(self, sources: Mapping[str, DataFrame], at: dt.datetime) -> dict[str, bool | None]:
        """Reload every table whose row count or highest cursor differs from its mirror's.

        Returns for each table whether it was reloaded, None if it failed; that one
        keeps the copies it has.  A table without the cursor column is always reloaded.
        """
        return each_table(sorted(sources), lambda table: self._mirror(table, sources[table], at))

    def _mirror(self, table: str, source: DataFrame, at: dt.datetime) -> bool:
        target, cursor = f"{self.root}/{table}", resolve(source, self.cursor)
        stored = committed_versions(self.spark, target)
        if stored and cursor and change_probe(source, cursor).first() == change_probe(read_latest_version(self.spark, target), cursor).first():
            return False
        version = max(cycle_version(at), stored[-1] + 1 if stored else 0)
        write_version(stamp_lineage(source, self.system, self.schema, table, "gold_mirror", at), target, version)
        written = self._written.setdefault(table, [])
        written.append(version)
        kept = committed_versions(self.spark, target)[-self.keep:]
        for old in [v for v in written if v < kept[0]]:
            files, copy = file_system(self.spark, f"{target}/v={old}")
            files.delete(copy, True)
            written.remove(old)
        return True


def stored_copies(spark: SparkSession, root: str, tables: list[str]) -> DataFrame:
    """Every copy stored below ``root``: table_name, loaded_at, row_count, key_total and is_newest.

    ``key_total`` is the exact sum of the first column, a number, and 0 without rows.
    """
    rows = []
    for table in tables:
        versions = committed_versions(spark, f"{root.rstrip('/')}/{table}")
        for version in versions:
            copy = spark.read.parquet(f"{root.rstrip('/')}/{table}/v={version}")
            total = F.coalesce(F.sum(F.col(copy.columns[0]).cast("decimal(38,0)")), F.lit(0)).cast("decimal(38,0)")
            loaded = dt.datetime.strptime(str(version), "%Y%m%d%H%M%S")
            rows.append(copy.agg(F.count("*").alias("row_count"), total.alias("key_total")).select(
                F.lit(table).alias("table_name"), F.lit(loaded.isoformat(" ")).cast("timestamp_ntz").alias("loaded_at"),
                "row_count", "key_total", F.lit(version == versions[-1]).alias("is_newest")))
    if not rows:
        return spark.createDataFrame([], "table_name string, loaded_at timestamp_ntz, row_count long, key_total decimal(38,0), is_newest boolean")
    return reduce(DataFrame.unionByName, rows)
