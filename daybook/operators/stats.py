"""Exact grouped statistics over weighted rows of cent values.

A report row summarises the values of one measure in one group with seven
statistics: sum, mean, median, min, max, sample standard deviation and sample
variance, all rounded to two decimals. Inputs arrive as *weighted rows*
``(group keys..., measure cents..., w)`` where ``w`` says how many joined rows
the input row stands for. Weights let a report count join fan-out (an order
with two delivered deliveries counts twice) without materializing the pairs.

Everything is computed from integer moments, so results are exact and do not
depend on row order or partitioning:

    n = sum(w)            S = sum(c * w)          Q = sum(c^2 * w)

    sum    = S / 100                      (0 when the measure has no value)
    mean   = rint(S / n) / 100
    median = rint(exact weighted median of c) / 100
    min    = min(c) / 100, max = max(c) / 100
    var    = rint(s2 / 100) / 100,  s2 = (n Q - S^2) / (n (n - 1))   (n >= 2)
    std    = rint(sqrt(s2)) / 100                                     (n >= 2)

The aggregation is one ``groupBy`` with partial aggregation before the
shuffle; the exact median uses Spark's weighted ``percentile`` whose state is
a map of distinct values to counts, so a hot group costs memory in proportion
to its distinct cent values, not to its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.cents import round_cents

STATISTICS = ("sum", "mean", "median", "min", "max", "std", "var")

_BIG = "decimal(38,0)"


def _moment_aggregates(measure: str, weight: Column, median: str) -> list[Column]:
    c = F.col(measure)
    w = weight
    has = c.isNotNull()
    cd = c.cast(_BIG)
    out = [
        F.sum(F.when(has, w)).alias(f"{measure}__n"),
        F.sum(cd * w.cast(_BIG)).alias(f"{measure}__s"),
        F.sum(cd * cd * w.cast(_BIG)).alias(f"{measure}__q"),
        F.min(c).alias(f"{measure}__min"),
        F.max(c).alias(f"{measure}__max"),
    ]
    if median not in ("exact", "approx"):
        raise ValueError(f"unknown median mode {median!r}")
    # Spark's approximate quantile sketches take no weights, and repeating a
    # row per unit of weight would emit every joined pair, so both modes use
    # the exact weighted percentile (rank error 0, state bounded by the
    # distinct cent values of a group).
    out.append(F.percentile(c, F.lit(0.5), w).alias(f"{measure}__med"))
    return out


def final_statistics(measure: str) -> list[Column]:
    """The seven statistics ``<measure>_<stat>`` from the columns ``<measure>__n, __s, __q, __min, __max`` and ``__med``."""
    n = F.coalesce(F.col(f"{measure}__n"), F.lit(0)).cast("bigint")
    s = F.col(f"{measure}__s")
    q = F.col(f"{measure}__q")
    # With m = S div n and r = S - m n, n Q - S^2 = n (Q - m (S + r)) - r^2; every term stays
    # near the size of Q, where n Q would overflow in groups of some 10^14 joined rows.
    nd = F.when(n >= 2, n).cast(_BIG)
    m = F.call_function("div", s, nd).cast(_BIG)
    r = s - m * nd
    near, rest = (q - m * (s + r)).cast("double"), r.cast("double")
    s2 = (near - rest * rest / nd.cast("double")) / (n - 1).cast("double")
    has = n > 0
    return [
        (F.coalesce(s, F.lit(0).cast(_BIG)).cast("double") / F.lit(100.0) + F.lit(0.0)).alias(f"{measure}_sum"),
        F.when(has, round_cents(s.cast("double") / n.cast("double"))).alias(f"{measure}_mean"),
        F.when(has, round_cents(F.col(f"{measure}__med"))).alias(f"{measure}_median"),
        F.when(has, F.col(f"{measure}__min").cast("double") / F.lit(100.0)).alias(f"{measure}_min"),
        F.when(has, F.col(f"{measure}__max").cast("double") / F.lit(100.0)).alias(f"{measure}_max"),
        round_cents(F.sqrt(s2)).alias(f"{measure}_std"),
        round_cents(s2 / F.lit(100.0)).alias(f"{measure}_var"),
    ]


def stat_columns(measures: Sequence[str]) -> list[str]:
    """Output statistic column names, ``<measure>_<stat>`` in report order."""
    return [f"{m}_{s}" for m in measures for s in STATISTICS]


def cent_stats(
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    weight: str = "w",
    median: str = "exact",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Group weighted cent rows by ``keys`` and compute the seven statistics per measure.

    ``rows`` holds the key columns, one BIGINT cent column per measure (NULL
    where the row has no value for it) and a positive weight column. Every
    group present in ``rows`` yields one output row, even when a measure has
    no value in it (its sum is then 0 and the rest NULL). ``extra`` adds
    further aggregate columns computed in the same pass.
    """
    w = F.col(weight)
    aggs: list[Column] = []
    for m in measures:
        aggs.extend(_moment_aggregates(m, w, median))
    grouped = rows.groupBy(*keys).agg(*aggs, *extra)
    finals: list[Column] = []
    for m in measures:
        finals.extend(final_statistics(m))
    extra_cols = [c for c in grouped.columns if c not in keys and "__" not in c]
    return grouped.select(*[F.col(k) for k in keys], *[F.col(c) for c in extra_cols], *finals)
