"""Albums owned by largely the same users (Jaccard similarity of owner sets).

Owner sets are summarised by MinHash signatures (one aggregate over the
distinct (album, owner) pairs) and banded: two albums become candidates when
all minima of one band agree.  With 50 bands of 3 minima a pair at similarity
0.6 is missed with probability about 5e-6.  Each candidate's similarity is
then computed exactly from the owner lists, so reported values carry no
sampling error, and pairs below the threshold are dropped.  No owner-by-owner
or album-by-album cross product is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.schemas import ALBUM

MIN_OWNERS = 5
BANDS = 50
ROWS_PER_BAND = 3
THRESHOLD = 0.5


def _owner_sets(cat, min_owners: int) -> DataFrame:
    keyed = cat.copies_typed.where(F.col("album_title").isNotNull() & F.col("album_year").isNotNull())
    owners = keyed.select("username", *ALBUM).distinct()
    sizes = owners.groupBy(*ALBUM).agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.where(F.col("n") >= min_owners)
    return owners.join(sizes, ALBUM).withColumn("aid", F.xxhash64(*ALBUM))


def candidate_pairs(members: DataFrame, threshold: float = THRESHOLD, bands: int = BANDS,
                    rows: int = ROWS_PER_BAND) -> DataFrame:
    """Album pairs agreeing on every minimum of at least one band."""
    n_hash = bands * rows
    sig = members.groupBy("aid", *ALBUM, "n").agg(
        *[F.min(F.xxhash64(F.lit(i), "username")).alias(f"m{i}") for i in range(n_hash)])
    band_keys = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"m{b * rows + r}") for r in range(rows)])
                          for b in range(bands)])
    buckets = sig.select("aid", *ALBUM, "n", F.posexplode(band_keys).alias("band", "bucket"))
    a = buckets.select(*[F.col(c).alias(f"a_{c}") for c in ("aid", *ALBUM, "n")], "band", "bucket")
    b = buckets.select(*[F.col(c).alias(f"b_{c}") for c in ("aid", *ALBUM, "n")], "band", "bucket")
    before = (F.col("a_album_title") < F.col("b_album_title")) | (
        (F.col("a_album_title") == F.col("b_album_title"))
        & (F.col("a_album_year") < F.col("b_album_year")))
    # Length filter: Jaccard can reach the threshold only if the sizes are close.
    close = (F.least("a_n", "b_n") >= F.lit(threshold) * F.greatest("a_n", "b_n"))
    return a.join(b, ["band", "bucket"]).where(before & close).select(
        "a_aid", "a_album_title", "a_album_year", "a_n",
        "b_aid", "b_album_title", "b_album_year", "b_n").distinct()


def similar_albums_by_owners(cat, threshold: float = THRESHOLD, min_owners: int = MIN_OWNERS) -> DataFrame:
    """Pairs of albums (each with at least ``min_owners`` owners) whose owner
    sets have Jaccard similarity of at least ``threshold``."""
    members = _owner_sets(cat, min_owners)
    cand = candidate_pairs(members, threshold)
    ma = members.select(F.col("aid").alias("a_aid"), F.col("album_title").alias("a_album_title"),
                        F.col("album_year").alias("a_album_year"), "username")
    mb = members.select(F.col("aid").alias("b_aid"), F.col("album_title").alias("b_album_title"),
                        F.col("album_year").alias("b_album_year"), "username")
    shared = cand.join(ma, ["a_aid", "a_album_title", "a_album_year"]).join(
        mb, ["b_aid", "b_album_title", "b_album_year", "username"], "left_semi")
    inter = shared.groupBy("a_album_title", "a_album_year", "a_n",
                           "b_album_title", "b_album_year", "b_n").agg(F.count(F.lit(1)).alias("i"))
    jac = F.col("i") / (F.col("a_n") + F.col("b_n") - F.col("i"))
    return inter.select(
        F.col("a_album_title").alias("title_a"), F.col("a_album_year").alias("year_a"),
        F.col("b_album_title").alias("title_b"), F.col("b_album_year").alias("year_b"),
        jac.cast("double").alias("est_jaccard")).where(F.col("est_jaccard") >= threshold)
