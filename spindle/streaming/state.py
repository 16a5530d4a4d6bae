"""Running a stateful stream to completion with restartable progress.

A streaming aggregate runs in update mode with its state and source offsets
in a checkpoint folder, so a restarted query resumes where it stopped: no file
is counted twice or skipped.  Each micro-batch's changed rows go to their own
``batch=<id>/attempt=<uuid>`` folder; a replayed batch writes identical rows
under a new attempt, and readers keep one row per key from the latest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from spindle.session import progress_dir
from spindle.sources.tables import table_path


def stream_dir(spark: SparkSession, name: str, root: str, tables: list[str]) -> str:
    """Folder holding one stream's checkpoint and change log.  A second run
    resumes the first unless a file that it read has been replaced."""
    return progress_dir(spark, "streams", name, root, [table_path(root, t) for t in tables])


def read_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A raw table as a file stream (new Parquet files become new batches).

    A table stored as a folder is streamed as that folder; a table stored as
    one file is streamed from its parent folder filtered to that file name.
    """
    path = table_path(root, table)
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    one = static.select("_metadata.file_name").first()
    if one is not None and one.file_name == name:
        return reader.option("pathGlobFilter", name).parquet(path.rstrip("/").rsplit("/", 1)[0])
    return reader.parquet(path)


def run_update(agg: DataFrame, base: str) -> None:
    """Run a streaming aggregate until its input is used up, logging each
    batch's updated rows."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{base}/changes/batch={batch_id}/attempt={uuid.uuid4().hex}")

    query = (agg.writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_state(spark: SparkSession, base: str, keys: list[str], schema) -> DataFrame:
    """Current aggregate per key: its row from the latest batch that changed it."""
    try:
        changes = spark.read.parquet(f"{base}/changes")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
