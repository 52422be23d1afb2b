"""Language identification: family first, then linear machines for each pair of relatives."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.hashing import letter_slices
from daybook.session import cut_lineage

SIZE = 4096
MAX_EXAMPLES = 500
UNKNOWN = "und"


class Model(NamedTuple):
    """Mean profiles of languages, their families, and one machine (weights, bias) for each pair in a family."""

    languages: list[str]
    families: np.ndarray
    means: np.ndarray
    machines: dict[tuple[int, int], tuple[np.ndarray, float]]


def profiles(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and unit vector of hashed one- to three-byte sequences; blanks between words count as one letter."""
    for first, last, letters, starts in letter_slices(column):
        for row in range(first, last):
            text = letters[starts[row - first] : starts[row - first + 1]].astype(np.uint32)
            text = np.where((text >= 48) & (text < 58), 0, text)
            text = text[(text > 0) | (np.roll(text, 1) > 0)]
            two = text[:-1] * 257 + text[1:]
            three = two[:-1] * np.uint32(263) + text[2:]
            found = np.concatenate([text * 31, two * np.uint32(2654435761) >> 20, three * np.uint32(2246822519) >> 20])
            counts = np.sqrt(np.bincount(found % SIZE, minlength=SIZE))
            yield row, counts / max(1e-9, np.linalg.norm(counts))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [v.astype("<f4").tobytes() for _, v in profiles(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["lang", "profile"])


def _fit_pair(rows: pd.DataFrame) -> pd.DataFrame:
    """Linear support vector machine by stochastic subgradients; the first language is the positive side."""
    x = np.stack([np.frombuffer(p, "<f4") for p in rows["profile"]]).astype(float)
    y = np.where(rows["lang"] == rows["a"], 1.0, -1.0)
    w, b, rate = np.zeros(SIZE), 0.0, 1e-4
    side = {s: max(1, (y == s).sum()) for s in (1.0, -1.0)}
    even = np.array([len(y) / 2 / side[s] for s in y])
    for t in range(1, 301):
        wrong = y * (x @ w + b) < 1
        step = 1 / (rate * (t + 1000))
        push = (even * y * wrong) @ x / len(y)
        w += step * (push - rate * w)
        b += 0.1 * step * (even * y * wrong).mean()
    return pd.DataFrame({"a": [rows["a"].iloc[0]], "b": [rows["b"].iloc[0]], "w": [w.astype("<f4").tobytes()], "bias": [b]})


def _families(means: np.ndarray) -> np.ndarray:
    """Number the families: languages whose profiles are more alike than two languages are on average."""
    unit = means / np.linalg.norm(means, axis=1, keepdims=True)
    alike = unit @ unit.T
    family = np.arange(len(means))
    pairs = list(combinations(range(len(means)), 2))
    usual = np.mean([alike[p] for p in pairs]) if pairs else 1.0
    for i, j in pairs:
        if alike[i, j] >= usual:
            family[family == family[j]] = family[i]
    return np.unique(family, return_inverse=True)[1]


def train(docs: DataFrame, max_examples: int = MAX_EXAMPLES) -> Model:
    """Fit on about ``max_examples`` documents of each language, picked by a hash of their id.

    Rows without text or language are left out. Only language counts, mean profiles and machines reach the driver.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", F.col("text").cast("binary").alias("text"))
    rates = known.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(max_examples) / F.count("*")).alias("rate"))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("rate") * 1_000_000
    examples = known.join(F.broadcast(rates), "lang").where(picked).select("lang", "text").mapInArrow(_examples, "lang string, profile binary")
    examples = cut_lineage(examples)

    def mean(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.mean([np.frombuffer(p, "<f4") for p in rows["profile"]], axis=0)
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "mean": [total.astype("<f4").tobytes()]})

    found = sorted(examples.groupBy("lang").applyInPandas(mean, "lang string, mean binary").collect())
    languages = [r.lang for r in found]
    if not languages:
        return Model([], np.zeros(0, int), np.zeros((0, SIZE)), {})
    means = np.stack([np.frombuffer(r.mean, "<f4") for r in found]).astype(float)
    families = _families(means)
    pairs = [(i, j) for i, j in combinations(range(len(languages)), 2) if families[i] == families[j]]
    machines = {}
    if pairs:
        spark = docs.sparkSession
        sides = spark.createDataFrame([(languages[k], languages[i], languages[j]) for i, j in pairs for k in (i, j)], "lang string, a string, b string")
        fitted = examples.join(F.broadcast(sides), "lang").groupBy("a", "b").applyInPandas(_fit_pair, "a string, b string, w binary, bias double")
        at = {name: i for i, name in enumerate(languages)}
        machines = {(at[r.a], at[r.b]): (np.frombuffer(r.w, "<f4").astype(float), r.bias) for r in fitted.collect()}
    return Model(languages, families, means / np.linalg.norm(means, axis=1, keepdims=True), machines)


def predict(model: Model, profile: np.ndarray) -> tuple[str, float]:
    """The family of the most similar mean profile, then the language that wins most of its pairs there.

    The score is the share of the decision's certainty: the logistic of its narrowest margin.
    """
    near = model.means @ profile
    family = model.families[near.argmax()]
    members = np.flatnonzero(model.families == family)
    others = near[model.families != family]
    margin = {i: [20 * (near[members].max() - others.max())] if len(others) else [] for i in members}
    wins = dict.fromkeys(members, 0)
    for i, j in combinations(members, 2):
        w, b = model.machines[(i, j)]
        value = profile @ w + b
        wins[i if value >= 0 else j] += 1
        margin[i].append(4 * value)
        margin[j].append(-4 * value)
    best = max(members, key=lambda i: (wins[i], near[i]))
    return model.languages[best], float(1 / (1 + np.exp(-np.clip(min(margin[best], default=30), -30, 30))))


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its whole text and nothing else.

    A text that is null or has no letter is ``und`` with score 0, and so is every text when no language was learned. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            readable = batch.column(2).to_pylist()
            found = [predict(shared.value, v) if readable[i] and shared.value.languages else (UNKNOWN, 0.0) for i, v in profiles(batch.column(1))]
            names, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"), letters.alias("readable"))
    return rows.mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all ``documents`` with a model fitted on three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
