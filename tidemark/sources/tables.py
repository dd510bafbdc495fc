"""Reading and writing Parquet tables by path.

Writes go through Spark's file commit protocol, so a task lost mid-write is
retried without leaving partial files.  Tables that are replaced or grow keep one
folder per version (``<root>/v=<n>``), which counts once its write has completed.
A retried version overwrites only its own folder, so a failed write leaves what
readers see as it was.  A replaced table is its highest committed version, a log is
all of them together.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import AtomicType, StringType, StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = file_system(spark, path)
    return bool(fs.exists(hpath))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under ``root`` whose write completed."""
    fs, hpath = file_system(spark, root)
    if not fs.exists(hpath):
        return []
    versions = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                versions.append(int(name[2:]))
    return sorted(versions)


_SCHEMA_FILE = "_schema.json"


def write_version(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as version ``version`` of the table at ``root``, with its schema beside it; safe to repeat."""
    path = write_table(df, f"{root.rstrip('/')}/v={version}", "overwrite")
    write_note(df.sparkSession, path, _SCHEMA_FILE, df.schema.json())
    return path


def write_note(spark: SparkSession, path: str, name: str, text: str) -> None:
    """Keep a short text beside the files of a version; names that start with ``_`` are no data."""
    fs, file = file_system(spark, f"{path}/{name}")
    out = fs.create(file, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_note(spark: SparkSession, path: str, name: str) -> str | None:
    """The text of a note, None where there is none (or an empty one, cut short while written)."""
    fs, file = file_system(spark, f"{path}/{name}")
    if not fs.exists(file):
        return None
    stream = fs.open(file)
    try:
        return bytes(stream.readAllBytes()).decode() or None
    finally:
        stream.close()


def version_schema(spark: SparkSession, path: str) -> StructType:
    """The schema noted beside a version, or that of its files where none is."""
    note = read_note(spark, path, _SCHEMA_FILE)
    return StructType.fromJson(json.loads(note)) if note else spark.read.parquet(path).schema


def publish(df: DataFrame, root: str) -> str:
    """Replace the table at ``root`` by ``df`` as its next version; return the version's path."""
    versions = committed_versions(df.sparkSession, root)
    return write_version(df, root, versions[-1] + 1 if versions else 1)


def read_log(spark: SparkSession, root: str, before: int | None = None, after: int | None = None) -> DataFrame | None:
    """All committed versions of the log at ``root`` together (or those below ``before`` and above ``after``), None without any.

    Versions are read with the schema they were written with.  A column that changed takes
    the widest of its types, text where one of them is text; versions without it have NULL.
    Names match whatever their case.
    """
    groups: dict[str, tuple[StructType, list[str]]] = {}
    for version in committed_versions(spark, root):
        if (before is None or version < before) and (after is None or version > after):
            path = f"{root.rstrip('/')}/v={version}"
            schema = version_schema(spark, path)
            groups.setdefault(schema.simpleString(), (schema, []))[1].append(path)
    if not groups:
        return None
    texts = {f.name.lower() for schema, _ in groups.values() for f in schema if isinstance(f.dataType, StringType)}
    parts = [spark.read.schema(schema).parquet(*paths).select(
        *[F.col(f"`{f.name}`").cast("string").alias(f.name) if f.name.lower() in texts and isinstance(f.dataType, AtomicType) else F.col(f"`{f.name}`") for f in schema])
        for schema, paths in groups.values()]
    return reduce(lambda log, part: log.unionByName(part, allowMissingColumns=True), parts)


def read_latest_version(spark: SparkSession, root: str) -> DataFrame:
    versions = committed_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/v={versions[-1]}")


def append_with_new_columns(batch: DataFrame, target: str) -> DataFrame:
    """Append a batch that may carry columns the table lacks; return the table read back.

    Parquet files keep their own schemas, so the append writes only the new
    files; reading with schema merging gives earlier rows NULL in the added
    columns and no row is rewritten.
    """
    batch.write.mode("append").parquet(target)
    return batch.sparkSession.read.option("mergeSchema", "true").parquet(target)
