"""Joins and connected components that stay even when one key is hot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.session import cut_lineage


BROADCAST_ROWS = 10_000


def broadcast_small(table: DataFrame) -> DataFrame:
    """Broadcast a narrow table of few rows; beyond that Spark shuffles for the join."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def join_split(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on a BIGINT column so that adaptive execution can split a hot key.

    Spark splits a skewed partition only where both sides are shuffled for the
    join itself. A side that was just grouped by the key is not, so both sides
    are joined on the key's complement, which forces a shuffle of its own.
    Null keys match nothing. ``right`` must not share other column names.
    """
    a = left.withColumn("_k", F.bitwise_not(F.col(key)))
    b = right.withColumn("_k", F.bitwise_not(F.col(key))).drop(key)
    return a.join(b, "_k", how).drop("_k")


def _to_roots(up: DataFrame) -> DataFrame:
    """Let every ``node`` point to the end of its chain of ``to``, halving the chains each time."""
    while True:
        above = up.select(F.col("node").alias("to"), F.col("to").alias("top"))
        up = cut_lineage(join_split(up, above, "to").select("node", F.col("top").alias("to"), (F.col("top") != F.col("to")).alias("moved")))
        if up.where("moved").isEmpty():
            return up.drop("moved")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph.

    ``edges`` has BIGINT columns ``a`` and ``b``. Returns ``node, root`` for every
    node that has an edge, with the smallest node of its component as root.

    Each pass hangs every node under its smallest neighbour, follows these pointers to their ends
    and replaces the edges by those between the ends. Ends are never neighbours, so at least half
    of the nodes vanish in a pass, and the number of passes grows with the logarithm of the largest component. Passes are
    checkpointed, and only node ids are ever shuffled.
    """
    rest = cut_lineage(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    pointers = None
    while not rest.isEmpty():
        both = rest.select("a", "b").union(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select("node", F.least("node", "to").alias("to"))
        up = _to_roots(up)
        if pointers is None:
            pointers = up
        else:
            above = up.select(F.col("node").alias("to"), F.col("to").alias("top"))
            pointers = cut_lineage(join_split(pointers, above, "to", "left").select("node", F.coalesce("top", "to").alias("to")))
        a = up.select(F.col("node").alias("a"), F.col("to").alias("a2"))
        b = up.select(F.col("node").alias("b"), F.col("to").alias("b2"))
        moved = join_split(join_split(rest, a, "a"), b, "b").where("a2 <> b2")
        rest = cut_lineage(moved.select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct())
    if pointers is None:
        return rest.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return pointers.withColumnRenamed("to", "root")


def running_sum(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Running sum of ``value`` over earlier partitions, for each of ``keys``.

    Spans of 1024 partitions are summed up first, so no running sum is longer than
    that or than the number of spans.
    """
    earlier = "order by {} rows between unbounded preceding and 1 preceding"
    by = ", ".join(keys)
    rows = rows.withColumn("span", F.floor(F.col("part") / 1024))
    spans = rows.groupBy(*keys, "span").agg(F.sum(value).alias("in_span"))
    spans = spans.select(*keys, "span", F.expr(f"coalesce(sum(in_span) over (partition by {by} {earlier.format('span')}), 0)").alias("base"))
    within = F.expr(f"coalesce(sum({value}) over (partition by {by}, span {earlier.format('part')}), 0)")
    return rows.withColumn("within", within).join(spans, [*keys, "span"]).select("part", *keys, (F.col("base") + F.col("within")).alias(name))
