"""The operators applied to a folder of tables, with the columns that jobs report.

Every function takes a session and the folder that holds ``documents.parquet``
and its companions, works on all rows and whole texts, and returns one row per
document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindle.llm import (bpe, contamination, exact_dedup, filter_audit, language, near_dedup, packing, repeated_passages, shards,
                         token_files, token_totals, toxicity, vector_codes)
from spindle.llm.batches import stored
from spindle.session import new_run_dir

TOKENIZER, WORD_TOKENIZER = "byte_bpe_50k", "word_bpe_49k"


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names, the byte-level one by default."""
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_text_removal(spark: SparkSession, root: str) -> DataFrame:
    """Bytes, removed bytes and runs, and SHA-256 of what is left after removing
    every 200-byte string that occurs more than once."""
    found = repeated_passages.remove_repeats(table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document among 16 shards of nearly equal bytes."""
    found = shards.assign_shards(table(spark, root, "documents"), 16)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def token_file_export(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids to files, and report what they hold:
    position of each document in the corpus, ids and their CRC-32."""
    path = new_run_dir(spark, "token-files")
    index = token_files.write_token_files(table(spark, root, "documents"), tokenizer_file(), path)
    found = token_files.read_token_files(index, path).select(
        "doc_id", "part", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    found = stored(found, "token-files-read")
    return found.join(token_files.part_offsets(found), "part").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    found = contamination.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer, after the whole
    table has been committed as one batch of inserts."""
    docs = table(spark, root, "documents").select("source", "lang", "text", F.lit(1).alias("sign"))
    path = new_run_dir(spark, "token-totals")
    token_totals.commit_batch(path, "documents", token_totals.token_deltas(docs, tokenizer_file(), TOKENIZER))
    return token_totals.totals(spark, path)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of those whose texts are equal but for white space."""
    return exact_dedup.find_copies(table(spark, root, "documents"))


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text decoded from them."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return bpe.digests(bpe.encode(docs, tokenizer_file(), decoded_col="decoded"), "doc_id", "token_ids", "decoded")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document; a quarter of the ids is never learned from."""
    docs = table(spark, root, "documents")
    held_out = language.fold(F.col("doc_id"), 4) == 2
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the ids is never learned from."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    held_out = language.fold(F.col("doc_id"), 5) == 0
    labels = table(spark, root, "labels").select("doc_id", "toxic").where(~held_out)
    lexicon = toxicity.train(docs, labels)
    return toxicity.score(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 85 hundredths of their 5-word shingles."""
    return near_dedup.near_duplicates(table(spark, root, "documents"), percent=85)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of all documents in training sequences of 2048 tokens, with their place and CRC-32."""
    pieces = packing.pack_documents(table(spark, root, "documents"), tokenizer_file(WORD_TOKENIZER))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes per source, at every step of every order of them."""
    return filter_audit.order_effects(filter_audit.failure_counts(table(spark, root, "documents"), table(spark, root, "labels")))


def vector_compression(spark: SparkSession, root: str) -> DataFrame:
    """Eight-part code of each usable embedding, its error, and its label's total error."""
    codes, books = vector_codes.compress(table(spark, root, "embeddings"))
    digits = F.lower(F.hex("code"))
    return vector_codes.with_label_error(codes).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(vector_codes.books_digest(books)).alias("codebooks_sha256"))
