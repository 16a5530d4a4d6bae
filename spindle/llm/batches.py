"""Running Python text work over Spark partitions in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spindle.session import new_run_dir

#: Bytes of text that one call of a text function gets, a longer text alone aside.
SLICE_BYTES = 1 << 20
#: Most bytes that Spark hands to Python at once; its default, 64 MB for every
#: running task, can outgrow an executor's memory beside the heap.
BATCH_BYTES = 4 << 20


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to ``BATCH_BYTES`` if it is larger."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    now = spark.conf.get(name)
    if int(now.rstrip("b")) > BATCH_BYTES:
        spark.conf.set(name, f"{BATCH_BYTES}b")


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive slices whose ``column`` holds about ``most`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    piece = np.cumsum(sizes, dtype=np.int64) // most
    edges = np.flatnonzero(np.diff(piece)) + 1
    for a, b in zip([0, *edges], [*edges, len(batch)]):
        if b > a:
            yield batch.slice(a, b - a)


def map_texts(df: DataFrame, id_col: str, text_col: str,
              work: Callable[[list[bytes]], list], schema: str) -> DataFrame:
    """Apply ``work`` to the UTF-8 texts of ``df``, null read as empty.

    ``work`` gets a list of texts and returns one list or array per result
    column, in the order of ``schema``.  The result has the id column and those
    columns, one row per row of ``df``.
    """
    limit_batches(df.sparkSession)
    rows = df.select(df[id_col].alias("id"), F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"))
    out = StructType([rows.schema["id"], *StructType.fromDDL(schema)])
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part["text"].cast(pa.binary()).to_pylist()
                columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in work(texts)]
                yield pa.RecordBatch.from_arrays([part["id"], *columns], names=names)

    return rows.mapInArrow(run, out).withColumnRenamed("id", id_col)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared folder and read it from there.

    Later steps then start from files that outlive executors, and work behind
    ``df`` runs once however often the result is used.
    """
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
