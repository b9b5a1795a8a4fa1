"""Micro-batch plumbing shared by the streaming jobs.

Each job reads a landing folder as a file stream with a declared schema and hands every
micro-batch to ``foreachBatch``.  Batch outputs are written to a folder named by the batch id
with ``overwrite``: when a restarted query replays a batch from its checkpoint, it rewrites the
same folder, so every batch lands exactly once however often the job is stopped and restarted.
Final results are read from those folders and, where needed, re-aggregated (per-batch partial
aggregates add up to the whole-stream result regardless of how arrival was split into batches).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder`` (optionally only those whose
    name matches ``file_glob``), oldest first."""
    reader = spark.readStream.format("parquet").schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def run_until_drained(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    query_name: str | None = None,
) -> None:
    """Process everything available now, batch by batch, then stop.  Progress is kept in
    ``checkpoint``, so a later call resumes after the last committed batch."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    writer.start().awaitTermination()


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one batch's rows to the batch's own folder, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={batch_id:012d}")


def read_batches(spark: SparkSession, table_dir: str, schema: StructType | str) -> DataFrame:
    """All batch outputs written to ``table_dir`` (empty with ``schema`` when there are none)."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_dir).select(*schema.fieldNames())
