"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, root) and works on all documents that the one
before it kept; results go to Parquet between stages.  Rows are told apart by
their place, so ids may be missing or repeat.  The last stage returns token ids.  ``run`` applies all stages to the documents table of a folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm import bpe, contamination, exact_dedup, language, near_dedup, queries
from spindle.llm.batches import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter; name the language where it was missing
    (``und`` if no document names one to learn from)."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = language.identify(rows, language.train(docs), "row").where("has_letters")
    return found.select(*(
        F.coalesce("row.lang", "lang_pred").alias("lang") if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns))


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which no two rows share even if ids are missing or repeat:
    the id, and the row's place in its Parquet file.  Rows that don't come
    straight from Parquet are written first."""
    place = F.struct("doc_id", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    try:
        return docs.withColumn("_row", place)
    except AnalysisException:
        return stored(docs, "corpus-rows").withColumn("_row", place)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose texts are equal but for white space."""
    rows = with_row_key(docs)
    dropped = exact_dedup.find_copies(rows, "_row").where("not kept").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = with_row_key(docs)
    dropped = near_dedup.near_duplicates(rows, "_row").where("not kept").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark passages."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = contamination.find_contamination(rows, queries.table(spark, root, "benchmark"), "row")
    return found.where("not contaminated").select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with the text they decode to checked against it."""
    texts = docs.select("doc_id", "source", "lang", "text")
    encoded = bpe.encode(texts, queries.tokenizer_file(), decoded_col="decoded")
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return encoded.select("doc_id", "source", "lang", "token_ids", F.size("token_ids").alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark", drop_contaminated),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = queries.table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "corpus")
    return docs
