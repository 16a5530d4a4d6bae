"""Token totals by source, language and tokenizer version, kept by deltas.

Changes carry a sign: an inserted document counts +1, a deleted one -1, and a
revised one is its old text with -1 and its new text with +1.  A batch of
changes becomes one signed row per group; totals are the sums over all
committed batches.  A batch id is committed once: its deltas are written to a
folder of this attempt, then a commit record names that attempt.  Repeating a
batch, or an attempt that was cut off, changes nothing.  One writer at a time.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm.batches import map_texts
from spindle.llm.bpe import read_spec
from spindle.llm.token_files import library_encoder

GROUPS = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents bigint, tokens bigint, batch string, attempt string"
COMMITS = "batch string, attempt string"


def count_tokens(df: DataFrame, tokenizer_file: str, id_col: str, text_col: str) -> DataFrame:
    """Token count of every whole text as ``n_tokens``; null and empty texts have none."""
    spec = read_spec(tokenizer_file)
    return map_texts(df, id_col, text_col, lambda texts: [pa.array(
        [len(x) // 4 for x in library_encoder(spec).encode(texts)], pa.int64())], "n_tokens bigint")


def token_deltas(changes: DataFrame, tokenizer_file: str, version: str) -> DataFrame:
    """Signed totals of ``changes`` (sign, source, lang, text) per group.

    A null source or language is a group of its own; other columns are ignored.
    """
    keys = changes.select(F.struct("source", "lang", "sign").alias("key"), "text")
    counted = count_tokens(keys, tokenizer_file, "key", "text")
    return counted.groupBy("key.source", "key.lang", F.lit(version).alias("tokenizer")).agg(
        F.sum(F.col("key.sign").cast("bigint")).alias("documents"),
        F.sum(F.col("key.sign") * F.col("n_tokens")).cast("bigint").alias("tokens"))


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def commit_batch(root: str, batch: str, deltas: DataFrame) -> bool:
    """Add a batch's deltas to the totals under ``root``; False if it is in already."""
    spark = deltas.sparkSession
    if _table(spark, f"{root}/commits", COMMITS).where(F.col("batch") == batch).limit(1).count():
        return False
    attempt = uuid.uuid4().hex
    named = deltas.select(*GROUPS, "documents", "tokens", F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"))
    named.write.parquet(f"{root}/deltas/{attempt}")
    spark.createDataFrame([(batch, attempt)], COMMITS).coalesce(1).write.parquet(f"{root}/commits/{attempt}")
    return True


def totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer over all committed
    batches; groups whose documents were all deleted are left out."""
    done = _table(spark, f"{root}/commits", COMMITS)
    rows = _table(spark, f"{root}/deltas", DELTAS).join(done, ["batch", "attempt"], "left_semi")
    return rows.groupBy(*GROUPS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
        (F.col("documents") != 0) | (F.col("tokens") != 0))
