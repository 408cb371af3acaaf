"""Raw streams over append-only bronze.

A raw stream passes every landed row unchanged except that ``_batch_id`` is
dropped: repeats, null keys, null driving values and late rows included. It
reads bronze with Spark's file source, whose checkpoint records the files
already delivered, so a triggered run delivers exactly the batches landed
since the previous one and runs no batch when nothing is new. Bronze must
stay append-only for this to hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow.operators.scd import BATCH_COLUMN
from changeflow.sources import fs
from changeflow.sources.lake import Lake, TableName


# Most bytes that one micro-batch takes, so that a rebuild from all of bronze proceeds in steps.
STEP_BYTES = 1 << 40


def _file_stream(spark: SparkSession, path: str, schema: StructType, step_bytes: int = STEP_BYTES) -> DataFrame:
    """Stream the Parquet files at ``path``, a folder or a single file."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", step_bytes)
    if fs.exists(spark, path) and not fs.is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def raw_stream(lake: Lake, destination_table: str | TableName, schema: StructType | None = None, step_bytes: int = STEP_BYTES) -> DataFrame:
    """Stream of every row landed in bronze ``destination_table``.

    Covers both an attached landed table and the batches landed under the
    lake's own root. ``schema`` defaults to the current bronze schema. A triggered run takes about ``step_bytes`` at a
    time. The stream is also registered as the temporary view ``raw_<destination>``.
    """
    spark = lake.spark
    if schema is None:
        landed = lake.read_bronze(destination_table)
        if landed is None:
            raise LookupError(f"bronze {destination_table} has no landed batch to take a schema from")
        schema = landed.schema
    if BATCH_COLUMN not in schema.fieldNames():
        raise ValueError(f"bronze schema lacks {BATCH_COLUMN}")
    own = lake.bronze_path(destination_table)
    fs.mkdirs(spark, own)
    streams = []
    attached = lake.attached_path(destination_table)
    if attached:
        streams.append(_file_stream(spark, attached, schema, step_bytes))
    streams.append(_file_stream(spark, own, schema, step_bytes))
    stream = streams[0]
    for other in streams[1:]:
        stream = stream.unionByName(other)
    stream = stream.drop(BATCH_COLUMN)
    stream.createOrReplaceTempView(f"raw_{getattr(destination_table, 'table', destination_table)}")
    return stream


def file_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Raw stream over landed rows stored at ``path`` (a folder or one file)."""
    stream = _file_stream(spark, path, schema)
    return stream.drop(BATCH_COLUMN) if BATCH_COLUMN in schema.fieldNames() else stream
