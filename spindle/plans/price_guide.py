"""A price for every edition in every grade, learned from current asking prices.

A price's logarithm is read as a sum: the grade's level, then what the format, the
album and the edition add to it.  Each part is the mean of what the parts before it
leave over, drawn towards nothing if few offers speak for it, so editions without
offers are priced like their album, and albums without offers like their format.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spindle.plans.offers import current_prices, usable_offers
from spindle.schemas import ALBUM, CONDITION_GRADES, EDITION

#: Levels after the grade, from coarse to fine, and how many offers' worth of
#: doubt is held against each.
LEVELS = [(["format"], 5.0), (ALBUM, 1.0), (EDITION, 1.0)]


def falling(levels: list[tuple[float, float]]) -> list[float]:
    """The closest never rising values to (value, weight) pairs: neighbours that
    rise are replaced by their weighted mean."""
    pools: list[list[float]] = []  # value, weight, number of members
    for value, weight in levels:
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] < pools[-1][0]:
            b, a = pools.pop(), pools.pop()
            total = a[1] + b[1]
            pools.append([(a[0] * a[1] + b[0] * b[1]) / total, total, a[2] + b[2]])
    return [value for value, _, n in pools for _ in range(int(n))]


def grade_levels(prices: DataFrame) -> dict[str, float]:
    """Level of each grade, best first and never rising; a grade without prices
    stands at the overall mean with next to no weight."""
    found = {r["condition"]: (r["mean"], float(r["n"])) for r in prices.groupBy("condition").agg(
        F.avg("log_price").alias("mean"), F.count(F.lit(1)).alias("n")).collect()}  # seven rows at most
    weight = sum(n for _, n in found.values())
    overall = sum(m * n for m, n in found.values()) / weight if weight else 0.0
    return dict(zip(CONDITION_GRADES, falling([found.get(g, (overall, 1e-6)) for g in CONDITION_GRADES])))


def price_guide(cat, now: DataFrame) -> DataFrame:
    """Estimated asking price of every complete edition in all seven grades.

    ``now`` holds current prices (edition, ``condition``, ``price``); free offers
    teach nothing.  A better grade never has a lower estimate.  Without any
    price, every estimate is 1.
    """
    left = now.where("price > 0").select(*EDITION, "condition", F.ln(F.col("price").cast("double")).alias("log_price"))
    levels = grade_levels(left)
    table = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])
    left = left.withColumn("rest", F.col("log_price") - table[F.col("condition")])
    guide = cat.editions.select(*EDITION).dropna().distinct().withColumn("extra", F.lit(0.0))
    for keys, doubt in LEVELS:
        part = left.groupBy(*keys).agg((F.sum("rest") / (F.count(F.lit(1)) + doubt)).alias("part"))
        left = left.join(part, keys).withColumn("rest", F.col("rest") - F.col("part")).drop("part")
        guide = guide.join(part, keys, "left").withColumn("extra", F.col("extra") + F.coalesce("part", F.lit(0.0))).drop("part")
    grades = F.explode(F.array(*(F.struct(F.lit(g).alias("condition"), F.lit(v).alias("level")) for g, v in levels.items())))
    return guide.withColumn("grade", grades).select(
        "album_title", "album_year", "country", "edition_year", "format", F.col("grade.condition").alias("condition"),
        F.exp(F.col("grade.level") + F.col("extra")).alias("estimate"))


def current_grade_prices(cat, raw_offers: DataFrame) -> DataFrame:
    """Current prices of offers with a known grade."""
    return current_prices(usable_offers(cat, raw_offers).where(F.col("condition").isNotNull()), "condition")


def evaluate(cat, raw_offers: DataFrame, share: float = 0.1, seed: int = 7) -> dict[str, float]:
    """Hide a random share of the offers, learn from the rest, and compare the mean
    error of the hidden prices' logarithms with that of always answering the
    grade's median price."""
    hidden = F.pmod(F.xxhash64("offer_id", F.lit(seed)), F.lit(1_000_000)) < share * 1_000_000
    known, asked = (current_grade_prices(cat, raw_offers.where(c)) for c in (~hidden, hidden))
    asked = asked.where("price > 0")
    medians = known.groupBy("condition").agg(F.median(F.col("price").cast("double")).alias("median"))
    errors = asked.join(price_guide(cat, known), [*EDITION, "condition"]).join(medians, "condition").agg(
        F.count(F.lit(1)), F.avg(F.abs(F.ln("estimate") - F.ln(F.col("price").cast("double")))),
        F.avg(F.abs(F.ln("median") - F.ln(F.col("price").cast("double"))))).first()
    return {"hidden": errors[0], "error": errors[1] or math.nan, "median_error": errors[2] or math.nan}
