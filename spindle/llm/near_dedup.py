"""Near duplicates by MinHash, with sequential Bayesian verification.

Texts with equal shingle sets form a class, which one text stands for.
Signatures are cut into bands; classes that share a band, directly or through
others, form a family.  Pairs that share a band are compared one batch of hashes
after another: a pair is dropped as soon as the posterior chance that it is
similar enough falls below the chosen miss probability.  The rest are verified on
their full shingle sets, unless both sides are linked already.

A small family is compared in one task.  Chance matches can join most of a large
corpus into one family, so larger ones are compared band by band, each pair in the
first band it shares.  If very many texts share one band, they are dealt into
blocks that a few of them visit in common; after that, only texts outside the
largest component still meet the other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spindle.llm.batches import map_texts, stored
from spindle.llm.shingles import BANDS, HASHES, band_keys, mixed, shingle_sets, signature
from spindle.operators.graph import connected_components

BATCH = 14
#: Most texts and shingles of a block; a task compares two blocks at most.
BLOCK_TEXTS, BLOCK_SHINGLES = 2000, 4_000_000
#: Texts of a band that visit all of its blocks.
VISITORS = 8


@lru_cache
def least_matches(percent: int, miss: float) -> tuple[int, ...]:
    """Matches that a pair needs after each batch to stay.

    With a uniform prior, the chance that similarity is at least t after m
    matches in n is the chance of at most m hits in n + 1 trials of rate t.
    """
    t, needed = percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, 0
        while m <= n:
            chance += math.comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
            if chance >= miss:
                break
            m += 1
        needed.append(m)
    return tuple(needed)


def similar_enough(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Exact test on two sorted sets."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def spanning_links(sets: list[np.ndarray], second: np.ndarray, percent: int, miss: float, band_key: int | None = None) -> list[tuple[int, int]]:
    """Links that connect all similar texts of a block, or of two blocks.

    ``second`` marks the texts of the other block; if there are any, only pairs
    across the blocks are compared.  With ``band_key``, which all texts have,
    pairs that share an earlier band are left to it.  Pairs already connected
    are skipped.
    """
    n = len(sets)
    signs = np.stack([signature(s) for s in sets])
    keys = np.stack([band_keys(s) for s in signs])
    shared = np.zeros((n, n), bool)
    bands = BANDS if band_key is None else int((keys == band_key).all(axis=0).argmax())
    for band in range(bands):
        order = np.argsort(keys[:, band], kind="stable")
        cuts = np.flatnonzero(np.diff(keys[order, band])) + 1
        for a, b in zip([0, *cuts], [*cuts, n]):
            if b - a > 1:
                shared[np.ix_(order[a:b], order[a:b])] = True
    if band_key is not None:
        shared = ~shared
    if second.any():
        shared &= second[:, None] != second[None, :]
    group, links = np.arange(n), []
    for i in range(n):
        near = np.flatnonzero(shared[i, i + 1:]) + i + 1
        near = near[group[near] != group[i]]
        matches = np.zeros(len(near), np.int32)
        for k, needed in enumerate(least_matches(percent, miss)):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches += (signs[near, part] == signs[i, part]).sum(axis=1)
            near, matches = near[matches >= needed], matches[matches >= needed]
        for j in near[np.argsort(-matches, kind="stable")].tolist():
            if group[j] != group[i] and similar_enough(sets[i], sets[j], percent):
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _profile(texts: list[bytes]) -> list[pa.Array]:
    """Size, fingerprint and band keys of each text's shingle set."""
    sets = shingle_sets(texts)
    keys = [band_keys(signature(s)).tolist() if len(s) else [] for s in sets]
    prints = [b"%x.%x" % (int(s.sum(dtype=np.uint64)), int(mixed(s + np.uint64(1)).sum(dtype=np.uint64))) for s in sets]
    return [pa.array([len(s) for s in sets], pa.int64()), pa.array(prints).cast(pa.string()),
            pa.array(keys, pa.list_(pa.int64()))]


def _compare(percent: int, miss: float) -> Callable[[pa.Table], pa.Table]:
    def run(block: pa.Table) -> pa.Table:
        ids = block["id"].combine_chunks()
        sets = [np.frombuffer(s, np.uint64) for s in block["shingles"].to_pylist()]
        links = spanning_links(sets, np.array(block["second"].to_pylist(), bool), percent, miss, block["key"][0].as_py())
        return pa.table({"a": ids.take(pa.array([a for a, _ in links], pa.int64())),
                         "b": ids.take(pa.array([b for _, b in links], pa.int64()))})
    return run


def _blocks() -> Column:
    return F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")


def _dealt(blocks: str) -> Column:
    return F.pmod(F.xxhash64("id"), blocks).cast("int")


def _shared_bands(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Small families (id, family), and the other classes once for each band they
    share (id, n_shingles, key), with the number of blocks of that band."""
    keys = rows.select("id", "n_shingles", F.explode("keys").alias("key"))
    bands = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), _blocks().alias("blocks")).where("n > 1").drop("n")
    shared = stored(keys.join(bands, "key"), "near-dedup-bands")
    members = connected_components(shared, "id", "key").withColumnRenamed("label", "family").join(rows.select("id", "n_shingles"), "id")
    sizes = members.groupBy("family").agg(_blocks().alias("family_blocks"))
    members = stored(members.join(sizes, "family").select("id", "family", "family_blocks"), "near-dedup-families")
    return members.where("family_blocks = 1"), shared.join(members.where("family_blocks > 1").select("id"), "id")


def _visitors(crowded: DataFrame) -> DataFrame:
    """The classes of each crowded band that visit all its blocks."""
    chosen = F.array(*(F.min(F.struct(F.xxhash64("id", F.lit(i)).alias("order"), "id")) for i in range(VISITORS)))
    found = crowded.groupBy("key").agg(F.max("blocks").alias("blocks"), F.array_distinct(chosen["id"]).alias("ids"))
    return found.select(F.explode("ids").alias("id"), "key", "blocks").select(
        "id", "key", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"))


def _outsiders(crowded: DataFrame, links: DataFrame) -> DataFrame:
    """Places for comparing, in each crowded band, the classes outside its largest
    component so far with all others of the band."""
    labels = connected_components(_ends(links), "class_id", "link")
    members = crowded.join(labels.withColumnRenamed("class_id", "id"), "id", "left").withColumn("label", F.coalesce("label", "id"))
    sizes = members.groupBy("key", "label").count().groupBy("key").agg(F.max_by("label", "count").alias("largest"))
    members = stored(members.join(sizes, "key").withColumn("outside", F.col("label") != F.col("largest")), "near-dedup-outside")
    outside = members.where("outside").groupBy("key").agg(_blocks().alias("outside_blocks"))
    members = members.join(outside, "key")
    others = members.select("id", "key", F.explode(F.sequence(F.lit(0), F.col("outside_blocks") - 1)).alias("i"), _dealt("blocks").alias("j"), F.lit(False).alias("second"))
    return others.unionByName(members.where("outside").select(
        "id", "key", _dealt("outside_blocks").alias("i"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("j"), F.lit(True).alias("second")))


def _ends(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("a", "b")).alias("class_id"), F.struct("a", "b").alias("link"))


def _links(texts: DataFrame, places: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links found at ``places`` (id, family, key, i, j, second).  Each text meets
    its list of places once, without moving if Spark sees that the lists fit its
    broadcast limit; its shingles are then sent to the places."""
    place = F.struct(*(c for c in places.columns if c != "id"))
    lists = stored(places.groupBy("id").agg(F.collect_list(place).alias("places")), "near-dedup-places")
    rows = texts.join(lists, "id")
    sets = map_texts(rows.select(F.struct("id", "places").alias("at"), "text"), "at", "text",
                     lambda found: [pa.array([s.tobytes() for s in shingle_sets(found)], pa.binary())], "shingles binary")
    dealt = sets.select("at.id", "shingles", F.explode("at.places").alias("place")).select("id", "shingles", "place.*")
    kind = dealt.schema["id"].dataType
    links = dealt.groupBy("family", "key", "i", "j").applyInArrow(_compare(percent, miss), StructType().add("a", kind).add("b", kind))
    return stored(links, "near-dedup-links")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80,
                    miss: float = 1e-6) -> DataFrame:
    """Components of texts whose sets of 5-word shingles are similar.

    Two texts are linked if their Jaccard similarity is at least ``percent``
    hundredths.  Returns one row per row of ``df``: id, ``n_shingles``,
    ``component_id`` (smallest id reachable over links, itself included) and
    ``kept`` (whether that is the row's own id).  A text of one to four words
    is one shingle; null texts and texts without words have none and stay
    alone.  Other columns are ignored; ids should be unique.
    """
    rows = stored(map_texts(df, id_col, text_col, _profile, "n_shingles bigint, print string, keys array<bigint>")
                  .withColumnRenamed(id_col, "id"), "near-dedup")
    classes = rows.where("n_shingles > 0").groupBy("print", "n_shingles").agg(F.min("id").alias("class_id"))
    leaders = rows.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi")
    small, banded = _shared_bands(leaders)
    texts = df.select(df[id_col].alias("id"), df[text_col].alias("text"))
    here = [F.lit(0).alias("j"), F.lit(False).alias("second")]
    no_family = F.lit(None).cast(rows.schema["id"].dataType).alias("family")
    places = small.select("id", "family", F.lit(None).cast("bigint").alias("key"), F.lit(0).alias("i"), *here)
    crowded = banded.where("blocks > 1")
    if not banded.isEmpty():
        places = places.unionByName(banded.select("id", no_family, "key", _dealt("blocks").alias("i"), *here)).unionByName(
            _visitors(crowded).select("id", no_family, "key", "i", *here))
    links = _links(texts, places, percent, miss)
    if not crowded.isEmpty():
        links = links.unionByName(_links(texts, _outsiders(crowded, links).select("*", no_family), percent, miss))
    found = connected_components(_ends(links), "class_id", "link")
    members = classes.join(found, "class_id", "left").select(
        "print", "n_shingles", F.coalesce("label", "class_id").alias("component_id"))
    placed = rows.drop("keys").join(members, ["print", "n_shingles"], "left")
    component = F.coalesce("component_id", "id")
    return placed.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         (component == F.col("id")).alias("kept"))
