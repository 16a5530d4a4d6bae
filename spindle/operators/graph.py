"""Iterative graph algorithms over edge DataFrames.

Both run as repeated joins and aggregates; each round's result is
checkpointed to the shared checkpoint folder, which cuts the lineage and lets
a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindle.session import checkpoint_root


def connected_components(links: DataFrame, node: str, *hub: str) -> DataFrame:
    """Components of a bipartite graph of ``node``s linked through hubs, each
    told by the columns ``hub``.

    A hub's nodes are linked to the least of them, which leaves a graph of nodes
    alone.  Each round every node follows its least smaller neighbour as far as
    that leads, and nodes that end at the same one become one.  At least half of
    the linked nodes go in each round, so the links shrink quickly.  The least
    node of a component always stays.  Returns (node, label), the label being
    the least node of the component.
    """
    checkpoint_root(links.sparkSession)
    least = links.groupBy(*hub).agg(F.min(node).alias("b"))
    edges = links.where(F.col(node).isNotNull()).join(least, list(hub)).select(F.col(node).alias("a"), "b").distinct().checkpoint(eager=True)
    labels = edges.select(F.col("a").alias(node), F.col("a").alias("label")).distinct()
    edges = edges.where("a != b")
    while not edges.isEmpty():
        ends = _followed(edges.groupBy("a").agg(F.min("b").alias("end")))
        labels = _moved(labels, "label", ends).checkpoint(eager=True)
        moved = _moved(_moved(edges, "a", ends), "b", ends).where("a != b")
        edges = moved.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(eager=True)
    return labels


def _moved(rows: DataFrame, column: str, ends: DataFrame) -> DataFrame:
    """Rows with the node in ``column`` replaced by its end, if it has one."""
    found = rows.join(ends.select(F.col("a").alias("_a"), F.col("end").alias("_end")), F.col(column) == F.col("_a"), "left")
    return found.withColumn(column, F.coalesce("_end", column)).select(*rows.columns)


def _followed(ends: DataFrame) -> DataFrame:
    """Steps (a, end) followed until no end has a step of its own; each pass doubles their reach."""
    ends = ends.checkpoint(eager=True)
    while not ends.join(ends.select(F.col("a").alias("end")), "end", "left_semi").isEmpty():
        ends = _moved(ends, "end", ends).checkpoint(eager=True)
    return ends


def pagerank(edges: DataFrame, src: str, dst: str, damping: float = 0.85,
             tol: float = 1e-12, max_rounds: int = 1000, marks: DataFrame | None = None) -> DataFrame:
    """PageRank over distinct directed edges ``src -> dst``.

    Nodes are all edge ends; teleport is uniform; the rank held by nodes
    without out-edges is spread evenly over all nodes each round; ranks sum to
    1.  Iterates until the total absolute change is below ``tol``; raises if
    that takes more than ``max_rounds`` (the change shrinks by ``damping`` each
    round, so only a ``tol`` beyond the precision of doubles gets there).
    Returns (node, rank).

    ``marks`` (node, wants, has) states large groups of edges without listing
    them: both are sets of bits, and a node has an edge to every other node that
    has a bit it wants.  ``edges`` must not repeat these.  Nodes with equal bits
    are summed up together, so a few thousand different sets cost next to nothing.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.col(src).alias("s"), F.col(dst).alias("d")).repartition("s").distinct()
    links = edges.groupBy("s").agg(F.collect_list("d").alias("to")).checkpoint(eager=True)
    none, bits = F.lit(0).cast("long"), ("wants", "has")
    ends = links.select(F.col("s").alias("node"), F.size("to").alias("out"), none.alias("in"), *(none.alias(b) for b in bits)).union(
        links.select(F.explode("to"), none, none + 1, none, none))
    if marks is not None:
        ends = ends.union(marks.select("node", none, none, *bits))
    nodes = ends.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("out", "in")), *(F.max(b).alias(b) for b in bits)).checkpoint(eager=True)
    nodes = _over_marked(_over_marked(nodes, "wants", "has", F.lit(1), "more_out"), "has", "wants", F.lit(1), "more_in")
    degree = F.col("out") + F.col("more_out")
    nodes = nodes.where(degree + F.col("in") + F.col("more_in") > 0).select("node", *bits, degree.alias("degree")).checkpoint(eager=True)
    n = nodes.count()
    ranks = nodes.withColumn("rank", F.lit(1.0 / n if n else 0.0))
    share = F.when(F.col("degree") > 0, F.col("rank") / F.col("degree")).otherwise(0.0)
    delta, dangling = None, F.sum(F.when(F.col("degree") == 0, F.col("rank")))
    loose = ranks.agg(dangling).first()[0] or 0.0
    for _ in range(max_rounds):
        listed = links.join(ranks.select(F.col("node").alias("s"), share.alias("share")), "s").select(
            F.explode("to").alias("node"), "share").groupBy("node").agg(F.sum("share").alias("listed"))
        given = _over_marked(ranks, "has", "wants", share, "marked").join(listed, "node", "left")
        base = (1.0 - damping + damping * loose) / n if n else 0.0
        new = given.select("node", *bits, "degree", F.col("rank").alias("old"),
                           (F.lit(base) + damping * (F.col("marked") + F.coalesce("listed", F.lit(0.0)))).alias("rank")).checkpoint(eager=True)
        delta, loose = (x or 0.0 for x in new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))), dangling).first())
        ranks = new.drop("old")
        if delta < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {delta} after {max_rounds} rounds")


def _over_marked(nodes: DataFrame, mine: str, theirs: str, value: Column, name: str) -> DataFrame:
    """Add the total ``value`` of all other nodes whose bits ``theirs`` meet a node's bits ``mine``."""
    totals = nodes.groupBy(F.col(theirs).alias("_theirs")).agg(F.sum(value).alias("_total"))
    meet = F.col(mine).bitwiseAND(F.col("_theirs")) != 0
    met = nodes.select(mine).distinct().join(F.broadcast(totals), meet).groupBy(mine).agg(F.sum("_total").alias(name))
    own = F.when(F.col(mine).bitwiseAND(F.col(theirs)) != 0, value).otherwise(0)
    return nodes.join(F.broadcast(met), mine, "left").withColumn(name, F.coalesce(name, F.lit(0)) - own)
