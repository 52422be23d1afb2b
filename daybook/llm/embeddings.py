"""Near-duplicate embeddings by NN-descent over folded copies."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.joins import broadcast_small, components, join_split
from daybook.session import cut_lineage

SEED = 7
FOLDS = 3
TABLES = 6
CELL = 48
WHOLE = 512
NEAREST = 6
AUDITED = 200
CHUNK = 2048
CENTRED = 1000
LISTS = "node bigint, near bigint, cosine double, close boolean"
SLACK = 1e-9


def _unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Scale vectors to length 1 in double precision; leave out those that can't be."""
    for rows in batches:
        units = []
        for vector in rows["vector"]:
            x = np.array([np.nan if v is None else v for v in vector], dtype=float)
            top = np.abs(x).max(initial=0.0)
            fine = 0 < top < np.inf and np.isfinite(x).all()
            units.append((x / top / np.linalg.norm(x / top)).astype("<f8").tobytes() if fine else None)
        yield rows[["node", "label"]].assign(unit=units).dropna(subset=["unit"])


def _sized(units: DataFrame, whole: int) -> DataFrame:
    """Add ``kind``, which vectors of one label and length share, how ``many`` these are, ``bits`` and their ``centre``.

    That many random planes leave about ``CELL`` vectors of the kind in a cell; up to ``whole`` vectors stay in one cell. The planes of larger kinds
    pass through their centre, so that vectors with a common direction spread as well. It is the mean of about ``CENTRED`` vectors; where it lies only affects speed.
    """
    units = units.select("*", F.xxhash64("label", F.octet_length("unit")).alias("kind"))
    counts = units.groupBy("kind").agg(F.count("*").alias("many"))
    bits = F.when(F.col("many") <= whole, 0).otherwise(F.ceil(F.log2(F.col("many") / CELL))).cast("int")
    units = cut_lineage(join_split(units, broadcast_small(counts), "kind").withColumn("bits", bits))
    drawn = F.pmod(F.xxhash64(F.lit(SEED), "node"), F.lit(1 << 40)).cast("double") * F.col("many") < F.lit(float(CENTRED << 40))
    centres = units.where((F.col("bits") > 0) & drawn).select("kind", "unit").groupBy("kind").applyInPandas(_centre, "kind bigint, centre binary")
    return cut_lineage(join_split(units, broadcast_small(cut_lineage(centres)), "kind", "left"))


def _centre(rows: pd.DataFrame) -> pd.DataFrame:
    x = np.frombuffer(b"".join(rows["unit"]), "<f8").reshape(len(rows), -1)
    return pd.DataFrame({"kind": rows["kind"].iloc[:1], "centre": [x.mean(axis=0).astype("<f4").tobytes()]})


def _cells(tables: range):
    """Place each vector in one of its label's ``2 ** bits`` cells between random planes, for every table."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for table in tables:
                cells = []
                for unit, bits, centre in zip(rows["unit"], rows["bits"].tolist(), rows["centre"]):
                    x = np.frombuffer(unit, "<f8")
                    planes = _planes(table, bits, len(x))
                    if centre is not None:
                        x = x - np.frombuffer(centre, "<f4")
                    cells.append(hash((table, len(x), int((planes @ x > 0) @ (1 << np.arange(bits))))))
                yield rows.drop(columns=["bits", "centre"]).assign(cell=np.array(cells, dtype=np.int64))

    return run


_drawn: dict[tuple[int, int, int], np.ndarray] = {}


def _planes(table: int, bits: int, size: int) -> np.ndarray:
    key = (table, bits, size)
    if key not in _drawn:
        _drawn[key] = np.random.default_rng([SEED, *key]).standard_normal((bits, size))
    return _drawn[key]


def _in_cells(units: DataFrame, tables: range) -> DataFrame:
    placed = units.select("node", "label", "unit", "radius", "bits", "centre").mapInPandas(_cells(tables), "node bigint, label string, unit binary, radius double, cell bigint")
    return placed.withColumn("cell", F.xxhash64("cell", "label"))


def _dot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the columns ``unit`` and ``other`` by their cosine."""
    for rows in batches:
        found = [float(np.frombuffer(a, "<f8") @ np.frombuffer(b, "<f8")) for a, b in zip(rows["unit"], rows["other"])]
        yield rows.drop(columns=["unit", "other"]).assign(cosine=np.array(found, dtype=float))


def fold(units: DataFrame, threshold: float) -> DataFrame:
    """``node, head, cosine``: gather copies around a head, at half the linking angle or less.

    Any two vectors of such a ball are linked by the triangle inequality, so a ball of any size needs no pairs.
    Every round compares the vectors of a cell with the cell's smallest node only; vectors that found no
    ball try again in other cells, and in the end stand alone.
    """
    half = math.cos(math.acos(threshold) / 2) + SLACK
    left, balls = _sized(units.withColumn("radius", F.lit(0.0)), CELL), None
    for table in range(FOLDS):
        placed = _in_cells(left, range(table, table + 1))
        heads = placed.groupBy("cell").agg(F.min(F.struct("node", "unit")).alias("first")).select("cell", F.col("first.node").alias("head"), F.col("first.unit").alias("other"))
        met = join_split(placed, heads, "cell").select("node", "head", "unit", "other").where("node <> head")
        near = cut_lineage(met.mapInPandas(_dot, "node bigint, head bigint, cosine double").where(F.col("cosine") >= half))
        found = near.union(near.select("head", "head", F.lit(1.0)).distinct())
        balls = found if balls is None else balls.union(found)
        left = cut_lineage(left.join(found.select("node"), "node", "left_anti"))
    return cut_lineage(balls.union(left.select("node", F.col("node").alias("head"), F.lit(1.0))))


def _floors(radius: np.ndarray, other: np.ndarray, reach: float) -> np.ndarray:
    """Least cosine of two heads at which members of their balls can be within the angle ``reach``: ``cos(reach + radius + other)`` for all pairs."""
    wide = reach + radius
    return np.outer(np.cos(wide), np.cos(other)) - np.outer(np.sin(wide), np.sin(other)) - SLACK


def _closest(rows: pd.DataFrame, reach: float) -> pd.DataFrame:
    """Within every ``spot``, each vector's nearest few and all others that are ``close``: balls around both may hold linked members."""
    rows = rows.sort_values("spot", kind="stable")
    spot, node, unit, radius = (rows[c].to_numpy() for c in ("spot", "node", "unit", "radius"))
    cuts = np.r_[0, np.flatnonzero(np.diff(spot)) + 1, len(spot)]
    nodes, nears, cosines, closes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, bool)]
    for first, last in zip(cuts[:-1], cuts[1:]):
        if last - first < 2:
            continue
        own = node[first:last]
        x = np.frombuffer(b"".join(unit[first:last]), "<f8").reshape(len(own), -1)
        few = min(NEAREST + 1, len(own))
        for at in range(0, len(own), 1024):
            cosine = x[at : at + 1024] @ x.T
            least = np.partition(cosine, -few, axis=1)[:, -few]
            close = cosine >= _floors(radius[first:last][at : at + 1024], radius[first:last], reach)
            i, j = np.nonzero(close | (cosine >= least[:, None]))
            i, j = i[at + i != j], j[at + i != j]
            nodes.append(own[at + i])
            nears.append(own[j])
            cosines.append(cosine[i, j])
            closes.append(close[i, j])
    return pd.DataFrame({"node": np.concatenate(nodes), "near": np.concatenate(nears), "cosine": np.concatenate(cosines), "close": np.concatenate(closes)})


def _best(lists: DataFrame) -> DataFrame:
    """Keep each node's nearest few; a list full of close neighbours grows to hold them all."""
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("cosine"), "near"))
    lists = lists.groupBy("node", "near").agg(F.max("cosine").alias("cosine"), F.bool_or("close").alias("close"))
    return lists.withColumn("rank", rank).where((F.col("rank") <= NEAREST) | F.col("close")).drop("rank")


def neighbour_graph(units: DataFrame, reach: float) -> DataFrame:
    """Pairs ``node, near, cosine`` of one label whose balls, of the given ``radius``, may hold members within the angle ``reach``.

    Labels of up to ``WHOLE`` vectors are compared pair by pair, larger ones by NN-descent. Its lists start from random cells.
    In each round every node introduces its neighbours, and those it is a neighbour of, to each other. Once a round finds no new close
    pair, further random cells and an audit look for pairs that the lists lack. It ends only when these find none either; every
    other turn adds pairs, so it does end.
    """
    shares = max(1, units.count() // 500)

    def closest(df: DataFrame, key: str) -> DataFrame:
        spot = F.xxhash64(key, "label", F.octet_length("unit"))
        dealt = df.select(spot.alias("spot"), "node", "unit", "radius").withColumn("share", F.pmod("spot", F.lit(shares)))
        return dealt.groupBy("share").applyInPandas(lambda rows: _closest(rows, reach), LISTS)

    units = _sized(units, WHOLE)
    exact = cut_lineage(closest(_in_cells(units.where("bits = 0"), range(1)), "cell").where("close"))
    units = units.where("bits > 0")
    if units.isEmpty():
        return exact
    lists = cut_lineage(_best(closest(_in_cells(units, range(TABLES)), "cell")))
    vectors = units.select(F.col("node").alias("near"), "label", "unit", "radius")
    close, found, table = -1, lists.where("close").count(), TABLES
    while found > close:
        close = found
        both = lists.select("node", "near").union(lists.select("near", "node")).union(lists.select("node", "node")).distinct()
        pairs = join_split(both, vectors, "near").select(F.col("node").alias("host"), F.col("near").alias("node"), "label", "unit", "radius")
        lists = cut_lineage(_best(lists.union(closest(pairs, "host"))))
        found = lists.where("close").count()
        if found == close:
            more = closest(_in_cells(units, range(table, table + TABLES)), "cell")
            lists = cut_lineage(_best(lists.union(more).union(_audit(units, lists, reach, table))))
            found, table = lists.where("close").count(), table + TABLES
    return exact.union(lists.where("close"))


def _audit(units: DataFrame, lists: DataFrame, reach: float, seed: int) -> DataFrame:
    """Close pairs of some nodes of every label, found by comparing them with all its vectors.

    About ``AUDITED`` nodes are drawn from those with a neighbour that is close or nearly so, and as many from the others.
    """
    near = lists.where(F.col("close") | (F.col("cosine") >= math.cos(min(math.pi, 1.25 * reach)))).select("node").distinct().withColumn("linked", F.lit(True))
    nodes = units.select("node", "kind", "many").join(near, "node", "left").withColumn("group", F.xxhash64("kind", "linked"))
    sizes = nodes.groupBy("group").agg(F.count("*").alias("size"))
    drawn = F.pmod(F.xxhash64(F.lit(SEED + seed), "node"), F.lit(1 << 40)).cast("double") * F.col("size") < F.lit(float(AUDITED << 40))
    drawn = join_split(nodes, broadcast_small(sizes), "group").where(drawn).select("node")
    chunks = F.ceil(F.col("many") / CHUNK).cast("int")
    asked = units.join(drawn, "node", "left_semi").withColumn("chunk", F.explode(F.sequence(F.lit(0), chunks - 1)))
    dealt = units.withColumn("chunk", F.pmod(F.xxhash64("node"), chunks).cast("int"))
    both = asked.withColumn("asks", F.lit(True)).unionByName(dealt.withColumn("asks", F.lit(False)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        node, asks = rows["node"].to_numpy(), rows["asks"].to_numpy(dtype=bool)
        x = np.frombuffer(b"".join(rows["unit"]), "<f8").reshape(len(rows), -1)
        own, other = node[asks], node[~asks]
        cosine = x[asks] @ x[~asks].T
        radius = rows["radius"].to_numpy()
        i, j = np.nonzero((cosine >= _floors(radius[asks], radius[~asks], reach)) & (own[:, None] != other))
        return pd.DataFrame({"node": np.r_[own[i], other[j]], "near": np.r_[other[j], own[i]], "cosine": np.tile(cosine[i, j], 2), "close": True})

    return both.select("kind", "chunk", "node", "unit", "radius", "asks").groupBy("kind", "chunk").applyInPandas(compare, LISTS)


def embedding_links(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold`` (0 or more).

    ``vectors`` has ``vec_id, embedding, label``. Returns for every row ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest
    ``vec_id`` reachable by links) and ``kept`` (the row's own id names its component). Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do those without a label or of other lengths. Rows equal in all three columns are one
    vector; other columns are ignored.

    Copies are folded into balls first, and NN-descent runs on the heads. Two balls link wholly when even their farthest
    members must; only where that is open are members compared.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.xxhash64("vec_id", "label", "embedding").alias("node"), F.col("label").cast("string").alias("label"), F.col("embedding").alias("vector"))
    usable = rows.where("label is not null and vector is not null").dropDuplicates(["node"]).select("node", "label", F.col("vector").cast("array<double>").alias("vector"))
    units = cut_lineage(usable.mapInPandas(_unit, "node bigint, label string, unit binary"))
    balls = fold(units, threshold)
    angle = F.acos(F.least("cosine", F.lit(1.0)))
    heads = cut_lineage(balls.groupBy("head").agg(F.count("*").alias("size"), F.max(angle).alias("radius")))
    reach = math.acos(threshold)
    graph = neighbour_graph(units.join(heads.select(F.col("head").alias("node"), "radius"), "node"), reach)
    a, b = (heads.select(F.col("head").alias(k), F.col("size").alias(f"{k}_size"), F.col("radius").alias(f"{k}_radius")) for k in ("node", "near"))
    pairs = graph.select(F.least("node", "near").alias("node"), F.greatest("node", "near").alias("near"), "cosine").dropDuplicates(["node", "near"])
    pairs = join_split(join_split(pairs, a, "node"), b, "near")
    spread = F.col("node_radius") + F.col("near_radius")
    pairs = cut_lineage(pairs.withColumn("single", spread == 0).withColumn("sure", F.when(spread == 0, F.col("cosine") >= threshold).otherwise(angle + spread < reach - SLACK)).where(F.col("sure") | (angle - spread <= reach + SLACK)))
    whole = pairs.where("sure")
    open_pairs = pairs.where("not sure and not single").select("node", "near")
    members = join_split(balls.select("node", "head"), units.select("node", "unit"), "node")
    left = members.select(F.col("head").alias("node"), F.col("node").alias("one"), "unit")
    right = members.select(F.col("head").alias("near"), F.col("node").alias("two"), F.col("unit").alias("other"))
    met = join_split(join_split(open_pairs, left, "node"), right, "near")
    verified = cut_lineage(met.mapInPandas(_dot, "node bigint, near bigint, one bigint, two bigint, cosine double").where(F.col("cosine") >= threshold))
    edges = whole.select(F.col("node").alias("a"), F.col("near").alias("b")).union(verified.select("node", "near"))
    roots = components(edges).select(F.col("node").alias("head"), "root")
    by_ball = whole.select(F.col("node").alias("head"), F.col("near_size").alias("n")).union(whole.select("near", "node_size")).groupBy("head").agg(F.sum("n").alias("ball_links"))
    by_node = verified.select(F.col("one").alias("node")).union(verified.select("two")).groupBy("node").agg(F.count("*").alias("own_links"))
    balls_linked = heads.select("head", "size").join(by_ball, "head", "left").join(roots, "head", "left")
    linked = join_split(balls.select("node", "head"), balls_linked, "head").join(by_node, "node", "left")
    linked = linked.select("node", (F.col("size") - 1 + F.coalesce("ball_links", F.lit(0)) + F.coalesce("own_links", F.lit(0))).alias("n_links"), F.coalesce("root", "head").alias("root"))
    known = cut_lineage(join_split(rows.select("vec_id", "node"), linked, "node", "left").withColumn("root", F.coalesce("root", "node")))
    names = known.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    named = join_split(known, names, "root")
    return named.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate links among all ``embeddings``."""
    return embedding_links(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), threshold=0.93)
