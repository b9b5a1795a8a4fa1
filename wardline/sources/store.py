"""Stored tables that are replaced atomically.

A stored table is a folder holding immutable snapshots and a commit log::

    <table>/_snapshots/<id>/part-*.parquet     data written by Spark's own commit protocol
    <table>/_commits/<sequence>.json           one small marker per publish, created once

A replace writes the new rows into a fresh snapshot folder first.  Only when that write has
finished does it create the next commit marker, naming the snapshot.  Readers follow the newest
marker, so a write that fails or is killed part-way leaves the previous rows readable, and a rerun
simply writes another snapshot: nothing is half-visible and nothing is appended twice.  A marker is
written under a temporary name and then renamed, which fails when the sequence number is already
taken and so refuses a concurrent publisher instead of losing its rows.  An append adds a marker that names an extra snapshot; the table is
then the last replaced snapshot plus every snapshot appended after it.

Markers are handled through Hadoop's file API.  Renaming without overwriting is atomic on HDFS; on
stores where it isn't, only one publisher may write a table at a time.  Reading opens the markers
since the last replace alone, so its work doesn't grow with the table's history.  Snapshots that no
marker since then names stay for readers that began earlier; removing them is left to the storage's
own retention rules.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "_commits"
SNAPSHOTS = "_snapshots"


class ConcurrentPublishError(RuntimeError):
    """Another writer published the same table version first."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _marker_names(spark: SparkSession, table_path: str) -> list[str]:
    """Names of the finished markers, oldest first."""
    fs, p = _fs(spark, f"{table_path.rstrip('/')}/{COMMITS}")
    if not fs.exists(p):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(p))
    return sorted(name for name in names if not name.startswith((".", "_")))


def _read_marker(spark: SparkSession, table_path: str, name: str) -> dict:
    fs, p = _fs(spark, f"{table_path.rstrip('/')}/{COMMITS}/{name}")
    stream = fs.open(p)
    try:
        return json.loads(bytes(stream.readAllBytes()).decode("utf-8"))
    finally:
        stream.close()


def _live_snapshots(spark: SparkSession, table_path: str) -> list[tuple[int, dict]]:
    """Sequence number and content of the markers since the last replace, which each marker names."""
    names = _marker_names(spark, table_path)
    if not names:
        return []
    since = _read_marker(spark, table_path, names[-1])["since"]
    live = [(int(name.removesuffix(".json")), name) for name in names]
    return [(seq, _read_marker(spark, table_path, name)) for seq, name in live if seq >= since]


def exists(spark: SparkSession, table_path: str) -> bool:
    """True once the table has been created or published."""
    return bool(_live_snapshots(spark, table_path))


def _snapshot_path(table_path: str, snapshot_id: str) -> str:
    return f"{table_path.rstrip('/')}/{SNAPSHOTS}/{snapshot_id}"


def _commit(spark: SparkSession, table_path: str, record: dict) -> int:
    names = _marker_names(spark, table_path)
    seq = int(names[-1].removesuffix(".json")) + 1 if names else 0
    since = _read_marker(spark, table_path, names[-1])["since"] if names and record["op"] != "replace" else seq
    folder = f"{table_path.rstrip('/')}/{COMMITS}"
    temporary = f"{folder}/_{uuid.uuid4().hex}"
    fs, p = _fs(spark, temporary)
    out = fs.create(p, False)
    try:
        out.write(bytearray(json.dumps(record | {"since": since}).encode("utf-8")))
    finally:
        out.close()
    _publish_marker(spark, temporary, f"{folder}/{seq:020d}.json")
    return seq


def _publish_marker(spark: SparkSession, temporary: str, marker: str) -> None:
    """Give a finished marker its final name unless another publisher has taken it."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    path = jvm.org.apache.hadoop.fs.Path
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path(marker).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(path(temporary), path(marker), options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception):
            raise ConcurrentPublishError(f"{marker} was published by another writer") from error
        raise


def _write_snapshot(df: DataFrame, table_path: str, partition_by: list[str] | None, file_format: str = "parquet", **options) -> str:
    snapshot_id = uuid.uuid4().hex
    writer = df.write.mode("errorifexists").format(file_format).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(_snapshot_path(table_path, snapshot_id))
    return snapshot_id


def replace(
    df: DataFrame, table_path: str, partition_by: list[str] | None = None, file_format: str = "parquet", options: dict | None = None, **info
) -> str:
    """Stage ``df`` as a new snapshot, then publish it as the table's whole content.

    ``file_format`` and ``options`` go to Spark's writer.
    """
    snapshot_id = _write_snapshot(df, table_path, partition_by, file_format, **(options or {}))
    record = {"op": "replace", "snapshot": snapshot_id, "partition_by": partition_by or [], "format": file_format}
    _commit(df.sparkSession, table_path, record | info)
    return snapshot_id


def append(df: DataFrame, table_path: str, **info) -> str:
    """Stage ``df`` as a new snapshot, then publish it as rows added to the table."""
    snapshot_id = _write_snapshot(df, table_path, None)
    _commit(df.sparkSession, table_path, {"op": "append", "snapshot": snapshot_id, **info})
    return snapshot_id


def create_if_missing(spark: SparkSession, table_path: str, schema: StructType) -> bool:
    """Publish an empty table with ``schema`` unless the table exists; True when created."""
    if exists(spark, table_path):
        return False
    replace(spark.createDataFrame([], schema), table_path, created_empty=True)
    return True


def read(spark: SparkSession, table_path: str, schema: StructType | None = None, with_sequence: bool = False) -> DataFrame:
    """The table's current rows; ``with_sequence`` adds the publishing commit's number."""
    live = _live_snapshots(spark, table_path)
    if not live:
        if schema is None:
            raise FileNotFoundError(f"no published table at {table_path}")
        empty = spark.createDataFrame([], schema)
        return empty.withColumn("_commit_seq", F.lit(0).cast("long")) if with_sequence else empty
    parts = []
    for seq, record in live:
        reader = spark.read.format(record.get("format", "parquet"))
        if schema is not None and not record.get("partition_by"):
            reader = reader.schema(schema)
        part = reader.load(_snapshot_path(table_path, record["snapshot"]))
        if schema is not None:
            part = part.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        if with_sequence:
            part = part.withColumn("_commit_seq", F.lit(seq).cast("long"))
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def appends_since_replace(spark: SparkSession, table_path: str) -> int:
    """How many appends are stacked on the last replaced snapshot (all of them if none)."""
    live = _live_snapshots(spark, table_path)
    return sum(1 for _, record in live if record["op"] == "append")
