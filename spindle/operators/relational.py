"""Relational building blocks the catalogue needs beyond single Spark calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spindle.session import checkpoint_root, stored


def keep_max_with_ties(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Rows whose ``value`` is at least every non-null value of their group.

    Follows SQL's ``>= ALL``: when a group has no non-null value, all of its
    rows qualify.  The maximum is computed with a partial aggregate and joined
    back on (group, value) with a null-safe equality, so no cross join and no
    window over a whole group is needed.
    """
    groups = list(groups)
    best = df.groupBy(*groups).agg(F.max(value).alias("_best"))
    cond = [df[value].eqNullSafe(best["_best"])] + [df[g].eqNullSafe(best[g]) for g in groups]
    if not groups:
        best = F.broadcast(best)  # a single row
    return df.join(best, cond, "left_semi")


def number_rows(df: DataFrame, name: str) -> DataFrame:
    """Append ``name`` numbering the rows 1..N: sorted rows in their order, others
    in no particular one.

    The rows are written once to the shared checkpoint folder, so both passes
    below see the same partitions even if executors are lost.  Each row's number
    is its position in its partition plus the count of all earlier partitions;
    the offsets table has one row per partition.  Nothing is sorted or shuffled.
    """
    checkpoint_root(df.sparkSession)
    cols = df.columns
    pos = df.checkpoint(eager=True).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id()
         - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_pos"),
    )
    counts = pos.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return pos.join(F.broadcast(offsets), "_pid").select(
        *cols, (F.col("_off") + F.col("_pos") + 1).cast("long").alias(name))


#: How the values of two stretches of rows combine, by aggregate.
_COMBINED = {
    "sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)),
    "min": F.least,
    "max": F.greatest,
}


def over_earlier(df: DataFrame, group: str, order: str, totals: dict[str, tuple[str, Column]],
                 descending: bool = False, piece: int = 1_000_000) -> DataFrame:
    """Add aggregates over the rows that come before each row in its group.

    ``totals`` maps a new column to its aggregate (sum, min or max) and the
    expression it runs over; ``order`` is an integer column, ``group`` a column
    without nulls.  A group is cut into pieces of ``piece`` values of ``order``,
    each summed up in its own task; only one row per piece is then run over the
    whole group, so a group of any size is spread over the cluster.
    """
    rows = df.withColumn("_piece", F.floor(F.col(order) / piece))

    def before(*groups: str, by: str) -> Window:
        return Window.partitionBy(*groups).orderBy(F.desc(by) if descending else F.asc(by)).rowsBetween(Window.unboundedPreceding, -1)

    whole = rows.groupBy(group, "_piece").agg(*(getattr(F, how)(value).alias(name) for name, (how, value) in totals.items()))
    whole = whole.select(group, "_piece", *(getattr(F, how)(name).over(before(group, by="_piece")).alias(f"_far_{name}")
                                            for name, (how, _) in totals.items()))
    near = rows.select("*", *(getattr(F, how)(value).over(before(group, "_piece", by=order)).alias(f"_near_{name}")
                              for name, (how, value) in totals.items()))
    return near.join(whole, [group, "_piece"]).select(
        *df.columns, *(_COMBINED[how](F.col(f"_far_{name}"), F.col(f"_near_{name}")).alias(name) for name, (how, _) in totals.items()))


def as_text_array(cols: Sequence[Column | str]) -> Column:
    """Values as an array of text, nulls kept as null elements."""
    return F.array(*[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])


def product_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 pairs_per_task: int = 5_000_000) -> DataFrame:
    """Inner equi-join of two sides with many rows per key on both.

    A key's output is the product of its rows on either side.  Keys with more
    than ``pairs_per_task`` pairs are cut into as many pieces as that needs:
    their left rows are dealt out by a hash of the row, their right rows go to
    every piece.  These keys are written first, so that Spark knows how few
    they are; all others are joined as they stand.  The result equals the plain
    join.
    """
    keys = list(keys)
    n_left, n_right = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n)) for df, n in ((left, "_l"), (right, "_r")))
    pairs = F.col("_l") * F.col("_r")
    hot = n_left.join(n_right, keys).where(pairs > pairs_per_task).select(
        *keys, F.least(F.col("_l"), F.ceil(pairs / pairs_per_task)).cast("int").alias("_pieces"))
    hot = stored(hot, "hot-keys")
    pieces = F.coalesce("_pieces", F.lit(1))
    others = [c for c in left.columns if c not in keys]
    own = F.pmod(F.xxhash64(*[F.col(c) for c in others] or [F.lit(0)]), pieces).cast("int")
    dealt = left.join(hot, keys, "left").withColumn("_piece", own).drop("_pieces")
    copied = right.join(hot, keys, "left").select(
        *right.columns, F.explode(F.sequence(F.lit(0), pieces - 1)).alias("_piece"))
    return dealt.join(copied, keys + ["_piece"]).drop("_piece")
