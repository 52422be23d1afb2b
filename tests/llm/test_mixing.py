import math

import pytest
from pyspark.sql import functions as F

from daybook.llm.mixing import mix_sources, temperature, word_count
from odd_rows import ODD


@pytest.fixture(scope="module")
def skewed(docs):
    sizes = {"big": 600, "mid": 150, "small": 60}
    return docs([(i, "word " * (3 + i % 5), s) for s, n in sizes.items() for i in range(n)])


def shares(mixed):
    rows = mixed.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("n")).collect()
    total = sum(r.n for r in rows)
    return {r.source: r.n / total for r in rows}


def test_every_document_comes_and_repetition_is_limited(skewed):
    mixed = mix_sources(skewed, max_repetition=3)
    times = {(r.source, r.doc_id): r["count"] for r in mixed.groupBy("source", "doc_id").count().collect()}
    assert len(times) == 810 and max(times.values()) <= 3
    weights = {r.source: r.weight for r in mixed.select("source", "weight").distinct().collect()}
    assert sum(weights.values()) == pytest.approx(1)
    assert shares(mixed) == pytest.approx(weights, abs=0.005)
    assert {r.epoch for r in mixed.select("epoch").distinct().collect()} == {0, 1, 2}


def test_budget_bounds_the_tokens(skewed):
    mixed = mix_sources(skewed, max_repetition=2, budget=1000)
    tokens = mixed.agg(F.sum(word_count(F.col("text")))).first()[0]
    assert 1000 - 21 <= tokens <= 1000 + 21


def test_exponent_meets_the_target_entropy(spark):
    tokens = [900, 80, 20]
    sources = spark.createDataFrame([(t,) for t in tokens], "tokens bigint")
    power = temperature(sources, max_repetition=100, target_entropy=0.8)
    raised = [t**power for t in tokens]
    assert -sum(x / sum(raised) * math.log(x / sum(raised)) for x in raised) == pytest.approx(0.8, abs=1e-4)
    assert temperature(sources, max_repetition=1) == pytest.approx(1)


def test_odd_rows_and_an_empty_table(docs):
    mixed = mix_sources(docs(ODD + [(1, "a b c", "a"), (2, "d e", None)]))
    assert {r.doc_id for r in mixed.collect()} == {None, 1, 2, 101, 102, 103, 104, 105, 106}
    assert mix_sources(docs([])).count() == 0
