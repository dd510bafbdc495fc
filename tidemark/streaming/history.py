"""Keep a type-2 history and its current table fresh from a landing log stream.

Every micro-batch is folded into a history log with
:func:`tidemark.plans.history.refresh_history_log`: the keys it touches are rebuilt
from their stored versions plus the new rows, so late rows, replays and tombstones
are placed correctly (there is deliberately no event-time cutoff), and only their
chains and current rows are written.  The landing log is not re-read.  A micro-batch is its own
version of the state, so a retried one replaces only what it wrote itself.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.lineage import stamp_lineage
from tidemark.plans.history import refresh_current_log, refresh_history_log
from tidemark.session import materialize
from tidemark.sources.codec import decode_records, route_records
from tidemark.sources.tables import write_version
from tidemark.streaming.landing import DEFAULT_TRIGGER, read_feed_stream


def stream_scd2(spark: SparkSession, landing_dir: str, schema: T.StructType, root: str,
                checkpoint: str, keys: Sequence[str],
                cursor: str | None = "updated_at", delete_flag: str | None = "is_deleted",
                trigger: str | None = DEFAULT_TRIGGER, max_files_per_trigger: int | None = None,
                available_now: bool = False) -> StreamingQuery:
    """Start the refresh stream; the first micro-batch builds history from what exists.

    Read the history under ``root`` with :func:`tidemark.plans.history.read_history_log` and
    the current table under ``<root>/current`` with :func:`tidemark.plans.history.read_current_log`.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            chains = refresh_history_log(batch, root, batch_id + 1, keys, cursor, delete_flag)
            refresh_current_log(spark.read.parquet(chains), f"{root}/current", batch_id + 1, keys)
        finally:
            batch.unpersist()

    stream = read_feed_stream(spark, landing_dir, schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()


def stream_feed_history(spark: SparkSession, source_dir: str, schema: T.StructType, table_schemas: Mapping[str, T.StructType],
                        root: str, checkpoint: str, system: str, source_schema: str, cursor: str = "updated_at",
                        delete_flag: str = "is_deleted", trigger: str | None = DEFAULT_TRIGGER,
                        max_files_per_trigger: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Route a mixed record feed and keep a landing log, a history and a current table per source table.

    Below ``root`` are ``rejects`` (with the raw payload), and for each table
    ``landing/<table>``, ``history/<table>`` and ``current/<table>``, the last two read as for
    :func:`stream_scd2`.  The key is a table's
    first column; records without key or cursor are landed but enter no history.
    Every micro-batch writes versions of its own, so a repeated one changes nothing.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        routed = materialize(route_records(batch, table_schemas), "routed")
        write_version(routed.filter("reason IS NOT NULL"), f"{root}/rejects", version)
        for table, columns in table_schemas.items():
            records = decode_records(routed.filter(F.col("destination") == table), columns)
            stamped = stamp_lineage(records, system, source_schema, table, "scd2", dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
            landed = spark.read.parquet(write_version(stamped, f"{root}/landing/{table}", version))
            keys, state = [columns[0].name], f"{root}/history/{table}"
            flag = delete_flag if delete_flag in columns.fieldNames() else None
            chains = refresh_history_log(landed.filter(F.col(keys[0]).isNotNull()), state, version, keys, cursor, flag)
            refresh_current_log(spark.read.parquet(chains), f"{root}/current/{table}", version, keys)

    stream = read_feed_stream(spark, source_dir, schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger or DEFAULT_TRIGGER)
    return writer.start()
