"""Toxicity scores by FTRL-proximal logistic regression over hashed word features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.hashing import letter_slices, mix, words

BITS = 20
MAX_EXAMPLES = 20_000
EPOCHS = 8
ALPHA, BETA, L1, L2 = 3.0, 1.0, 6.0, 0.001


def features(letters: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, pairs of neighbours and pairs with one word between, with their rows."""
    one, row = words(letters, starts)
    found, rows = [one], [row]
    for gap, salt in ((1, 3), (2, 5)):
        if len(one) > gap:
            same = row[gap:] == row[:-gap]
            found.append(mix(one[:-gap] * np.uint64(salt) + one[gap:])[same])
            rows.append(row[gap:][same])
    return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(rows)


def fit(examples: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over ``(distinct features, label)``; returns the features with weight, and the weights.

    Every coordinate has its own learning rate, and L1 keeps those at zero that never gather enough
    evidence. The last coordinate is the bias, which is always on and free of L1.
    """
    size = 1 << BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    l1 = np.full(size + 1, L1)
    l1[size] = 0.0

    def weight(i: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[i]) * np.maximum(np.abs(z[i]) - l1[i], 0.0)
        return -shrunk / ((BETA + np.sqrt(n[i])) / ALPHA + L2)

    for _ in range(epochs):
        for found, label in examples:
            i = np.append(found, size)
            w = weight(i)
            g = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / ALPHA * w
            n[i] += g * g
    used = np.append(np.flatnonzero(np.abs(z[:size]) > L1), size)
    return used, weight(used)


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples: list[tuple[np.ndarray, int]] = []
    for batch in batches:
        labels = batch.column(1).to_pylist()
        for first, last, letters, starts in letter_slices(batch.column(0)):
            found, rows = features(letters, starts)
            order = np.argsort(rows, kind="stable")
            cuts = np.searchsorted(rows[order], np.arange(1, last - first))
            for k, part in enumerate(np.split(found[order], cuts)):
                examples.append((np.unique(part).astype(np.int32), labels[first + k]))
    if len({label for _, label in examples}) == 2:
        used, weights = fit(examples)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights)], ["feature", "weight"])


def train(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> tuple[np.ndarray, np.ndarray]:
    """Fit on at most about ``max_examples`` documents, picked by a hash of their id.

    ``labels`` has ``doc_id, toxic``; of contradicting labels 1 wins, and null ones are left out. The weights
    that come back to the driver are bounded by the number of hash buckets.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    rate = min(1.0, max_examples / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < rate * 1_000_000)
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(sample, "doc_id")
    rows = rows.repartition(1).sortWithinPartitions(F.xxhash64(F.lit(1), "doc_id"), "text").select("text", "toxic")
    model = rows.mapInArrow(_fit_batches, "feature bigint, weight double").toPandas()
    return model["feature"].to_numpy(dtype=np.int64), model["weight"].to_numpy(dtype=np.float64)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted`` for every row, from its whole text and nothing else.

    Each distinct feature counts once, however long the text. Null and empty texts get the bias alone, and
    without a fitted model every score is 0. Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, weights = shared.value
        table = np.zeros((1 << BITS) + 1)
        table[used] = weights
        some = table != 0
        for batch in batches:
            total = np.full(batch.num_rows, table[-1])
            for first, _, letters, starts in letter_slices(batch.column(1)):
                found, rows = features(letters, starts)
                hit = some[found]
                pairs = np.unique((rows[hit] << BITS) | found[hit])
                np.add.at(total, first + (pairs >> BITS), table[pairs & ((1 << BITS) - 1)])
            scores = 1.0 / (1.0 + np.exp(-np.clip(total, -30, 30))) if len(used) else np.zeros(batch.num_rows)
            predicted = pa.array((scores >= threshold).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), predicted], ["doc_id", "score", "predicted"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, score double, predicted int")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all ``documents`` with a model fitted on two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out)
    scored = score(docs, train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
