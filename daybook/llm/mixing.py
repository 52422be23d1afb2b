"""Mix sources to target weights: temperature, repetition limit and block permutations.

Everything here is DataFrame expressions; the driver only sees a few sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.joins import broadcast_small
from daybook.session import cut_lineage

BLOCKS = 4096
STEPS = 64


def word_count(text: Column) -> Column:
    """Blank-separated words of a text, the default token count; zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")


def _source(column: Column) -> Column:
    """A join key that keeps a null source apart from every text."""
    return F.when(column.isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), column.cast("string")))


def temperature(sources: DataFrame, max_repetition: float, target_entropy: float | None = None) -> float:
    """The exponent for the token shares of ``sources`` (column ``tokens``).

    Exponent 1 keeps the shares and 0 makes them equal; entropy and repetition both rise
    as it falls. The interval is narrowed by evaluating many exponents in one aggregate per round,
    until the smallest one remains whose repetition is at most ``max_repetition`` and whose
    entropy in nats is at most ``target_entropy``, if given. Repetition is how often the most repeated
    source is read while every source is read in full at least once.
    """
    low, high = 0.0, 1.0
    total = sources.agg(F.sum("tokens")).first()[0]
    share = F.col("tokens") / F.lit(total)
    for _ in range(4):
        grid = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        tried = sources.select(share.alias("p"), F.explode(F.array(*[F.lit(a) for a in grid])).alias("a"))
        powers = tried.withColumn("q", F.pow("p", "a")).groupBy("a").agg(
            F.sum("q").alias("z"), F.sum(F.col("q") * F.log("q")).alias("zl"),
            F.max(F.col("p") / F.col("q")).alias("slow"), F.max(F.col("q") / F.col("p")).alias("fast"),
        )
        fits = (F.col("fast") * F.col("slow") <= max_repetition + 1e-9)
        if target_entropy is not None:
            fits &= F.log("z") - F.col("zl") / F.col("z") <= target_entropy + 1e-9
        best = powers.where(fits).agg(F.min("a")).first()[0]
        if best is None:
            return 1.0
        at = grid.index(best)
        low, high = grid[max(0, at - 1)], best
    return high


def mix_plan(docs: DataFrame, max_repetition: float = 1.5, target_entropy: float | None = None, budget: int | None = None, seed: int = 42) -> DataFrame:
    """One row per source: its ``weight``, full ``epochs`` and where the last, partial epoch ends.

    Documents are dealt by hash into blocks of their source. In every epoch the blocks come in another order;
    the partial epoch takes whole blocks until the budget runs out within one, then single
    documents of that block. Only that block's documents are ever ranked one by one, so a
    source of any size spreads over all tasks.
    """
    rows = docs.select(_source(F.col("source")).alias("s"), _row_key(seed).alias("key"), F.col("text"))
    cells = cut_lineage(
        rows.select("s", _block().alias("block"), word_count(F.col("text")).alias("tokens")).groupBy("s", "block").agg(F.sum("tokens").alias("tokens"))
    )
    sources = cut_lineage(cells.groupBy("s").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    if sources.isEmpty():
        return sources.select("s", F.lit(0.0).alias("weight"), F.lit(1).alias("epochs"), F.lit(0).cast("bigint").alias("last_order"), F.lit(0).cast("bigint").alias("last_key"))
    power = temperature(sources, max_repetition, target_entropy)
    raised = F.pow("tokens", F.lit(power))
    z, most = sources.agg(F.sum(raised), F.max(F.col("tokens") / raised)).first()
    budget = z * most if budget is None else budget
    quota = F.col("weight") * F.lit(float(budget)) / F.col("tokens")
    plan = sources.withColumn("weight", raised / F.lit(z)).withColumn("epochs", F.floor(quota + 1e-9).cast("int"))
    plan = plan.withColumn("rest", F.round(F.greatest(quota - F.col("epochs"), F.lit(0.0)) * F.col("tokens")).cast("bigint"))
    ordered = cells.join(plan.drop("tokens"), "s").withColumn("order", _order(seed, F.col("epochs")))
    before = F.expr("sum(tokens) over (partition by s order by order rows between unbounded preceding and current row) - tokens")
    edge = ordered.withColumn("before", before).where("before < rest and before + tokens >= rest")
    edge = cut_lineage(edge.select("s", "block", F.col("order").alias("last_order"), (F.col("rest") - F.col("before")).alias("need")))
    inside = rows.withColumn("block", _block()).join(broadcast_small(edge), ["s", "block"]).groupBy("s", "key", "need").agg(F.sum(word_count(F.col("text"))).alias("tokens"))
    before = F.expr("sum(tokens) over (partition by s order by key rows between unbounded preceding and current row) - tokens")
    last = inside.withColumn("before", before).where("before < need").groupBy("s").agg(F.max("key").alias("last_key"))
    return cut_lineage(plan.select("s", "weight", "epochs").join(edge.select("s", "last_order"), "s", "left").join(last, "s", "left"))


def _row_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _block(key: str = "key") -> Column:
    return F.pmod(F.col(key), F.lit(BLOCKS)).cast("int")


def _order(seed: int, epoch: Column) -> Column:
    """A block's place in an epoch's permutation."""
    return F.xxhash64(F.lit(seed), "s", epoch.cast("int"), "block")


def mix_sources(docs: DataFrame, max_repetition: float = 1.5, target_entropy: float | None = None, budget: int | None = None, seed: int = 42) -> DataFrame:
    """Documents repeated or left out so that sources reach their target token weights.

    Returns the columns of ``docs`` and ``epoch``, ``block_order`` and ``weight`` (replacing columns of these names). Reading by
    ``epoch, block_order`` gives the permuted sequence. Token shares are raised to the exponent
    that ``temperature`` finds. Without a ``budget`` of tokens every document comes at least
    once and small sources again, up to ``max_repetition`` times; a smaller budget leaves documents
    out. Weights are met to within one document per source.

    A null source is a source of its own. Documents without words have no tokens to weigh: they count towards nothing, and stay with
    their block. Sources without any token come once. Repeated rows are drawn together.
    """
    made = ("epoch", "block_order", "weight")
    keep = [c for c in docs.columns if c.lower() not in made]
    plan = broadcast_small(mix_plan(docs, max_repetition, target_entropy, budget, seed))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), _source(F.col("source")).alias("s"), _row_key(seed).alias("key"))
    joined = keyed.withColumn("block", _block()).join(plan, "s", "left").withColumn("epochs", F.coalesce("epochs", F.lit(1)))
    order = _order(seed, F.col("epochs"))
    partial = (order < F.col("last_order")) | ((order == F.col("last_order")) & (F.col("key") <= F.col("last_key")))
    times = F.col("epochs") + F.when(partial, 1).otherwise(0)
    drawn = joined.select("row", "s", "block", "weight", F.explode(F.when(times > 0, F.sequence(F.lit(0), times - 1))).alias("epoch"))
    return drawn.select("row.*", "epoch", _order(seed, F.col("epoch")).alias("block_order"), "weight")


def in_reading_order(mixed: DataFrame) -> DataFrame:
    """Sort what ``mix_sources`` returns: each source by ``epoch, block_order``, and all sources at an even pace.

    A source read one and a half times starts its second epoch after two thirds of all rows, so every stretch holds all
    sources in proportion, and a document's copies lie as far apart as the two permutations put them.
    """
    at = F.col("epoch") + F.col("block_order") / F.lit(2.0**64) + F.lit(0.5)
    named = mixed.withColumn("_s", _source(F.col("source")))
    lengths = cut_lineage(named.groupBy("_s").agg(F.greatest(F.max(at), F.lit(1.0)).alias("_length")))
    order = ["_at", "epoch", "block_order", "doc_id"]
    placed = named.join(broadcast_small(lengths), "_s").withColumn("_at", at / F.col("_length"))
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_s", "_length", "_at")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The draw over ``documents``: which document is read in which epoch and block."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "epoch", "block_order", "weight")
