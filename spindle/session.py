"""Session helpers: where jobs keep checkpoints and the tables they write."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage.  Only a local session
    without the setting gets a fresh folder of its own.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="spindle-")
        spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder for tables that jobs publish: ``spark.spindle.output.dir`` if set,
    else a ``spindle`` folder under the checkpoint folder."""
    out = spark.conf.get("spark.spindle.output.dir", None)
    return out.rstrip("/") if out else checkpoint_root(spark) + "/spindle"


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A folder no earlier run has used; names sort by start time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{output_root(spark)}/{kind}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a fresh table and return it read back, so that work behind
    it runs once and Spark knows the table's size when it plans joins."""
    path = new_run_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Version of the state layout kept by streams and incremental loads; a change
# to what they store moves them to fresh folders instead of resuming old state.
STATE_VERSION = 4


def state_dir(spark: SparkSession, kind: str, name: str, root: str) -> str:
    """Folder of one stream's or load's state, fixed per input folder (so a
    rerun resumes) and per state version."""
    import hashlib
    key = f"{root.rstrip('/')}|{name}|v{STATE_VERSION}"
    digest = hashlib.sha1(key.encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{kind}/{name}-{digest}"


FILES = "path string, length bigint, modified timestamp, generation int"


def progress_dir(spark: SparkSession, kind: str, name: str, root: str, inputs: Sequence[str]) -> str:
    """Folder of the progress that a stream or load has made over ``inputs``, the
    paths of its tables; a rerun resumes it while the files seen before are as
    they were, whatever files are new.

    The files seen are noted with their length and time of change.  Once one of
    them is gone or replaced, what was absorbed from it no longer holds, so a new
    folder is returned and all files are read anew.
    """
    base = state_dir(spark, kind, name, root)
    now = [spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path) for path in inputs]
    now = reduce(DataFrame.unionByName, now).select("path", "length", F.col("modificationTime").alias("modified"))
    try:
        seen = spark.read.schema(FILES).parquet(f"{base}/files")
    except AnalysisException:  # the first run
        seen = spark.createDataFrame([], FILES)
    generation = seen.agg(F.max("generation")).first()[0] or 0
    seen = seen.where(F.col("generation") == generation).drop("generation")
    if not seen.exceptAll(now).isEmpty():
        generation, seen = generation + 1, seen.limit(0)
    new = now.exceptAll(seen).withColumn("generation", F.lit(generation))
    new.coalesce(1).write.mode("append").parquet(f"{base}/files")
    return f"{base}/generation-{generation}"
