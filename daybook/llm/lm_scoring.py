"""Score documents by the cross-entropy difference of two word bigram models.

Counts cover every document, and no task ever holds the whole model. Documents are dealt into groups;
each group sends its distinct words and word pairs, as sorted hashes with counts, to the tasks that own
these hashes. The owners add the counts up and answer every group with the totals for what it asked, in
the same order. So a pair crosses the network once per group and not once per token. Numbers travel byte plane by byte plane: sorted hashes
share their upper bytes and most counts are small, so Spark's compression shrinks them to what differs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.hashing import letter_slices, mix, words
from daybook.session import scratch_path

GROUP_BYTES = 7_000_000
OWNER_BYTES = 12_000_000
PRIOR = 20.0
ADDED = 0.1
ASKED = "owner int, part bigint, grams binary, target binary, background binary"
ANSWERED = "part bigint, owner int, target binary, background binary, words bigint, target_words bigint, background_words bigint"


def _planes(values: np.ndarray) -> bytes:
    """All first bytes of the numbers, then all second ones, and so on."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word of a column: its hash, the hash of the pair it ends (0 for a text's first) and its row.

    Hashes of words are odd and those of pairs even.
    """
    one, two, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, _, letters, starts in letter_slices(texts):
        word, row = words(letters, starts)
        pair = np.zeros(len(word), dtype=np.uint64)
        if len(word) > 1:
            pair[1:] = np.where(row[1:] == row[:-1], mix(word[:-1] * np.uint64(3) + word[1:]) & ~np.uint64(1), 0)
        one.append(word | np.uint64(1))
        two.append(pair)
        rows.append(row + first)
    return np.concatenate(one), np.concatenate(two), np.concatenate(rows)


def _asked(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A group's distinct hashes in order, and where among them each word and pair stands.

    0 stands for no pair and is always among them.
    """
    grams, at = np.unique(np.concatenate([np.zeros(1, np.uint64), one, two]), return_inverse=True)
    return grams, at[1 : len(one) + 1], at[len(one) + 1 :]


def _is_wanted(docs: pa.Table, wanted: pa.Table) -> np.ndarray:
    known = pc.is_in(docs["doc_id"], value_set=wanted["doc_id"].combine_chunks(), skip_nulls=True)
    return known.to_numpy().astype(bool)


def _ask(bits: int):
    def run(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return pa.table({"owner": pa.array([], pa.int32()), "part": pa.array([], pa.int64()), **{c: pa.array([], pa.binary()) for c in ("grams", "target", "background")}})
        one, two, rows = _tokens(docs["text"])
        grams, at1, at2 = _asked(one, two)
        good = _is_wanted(docs, wanted)[rows]
        counts = [np.bincount(np.concatenate([at1[side], at2[side]]), minlength=len(grams)).astype("<u4") for side in (good, ~good)]
        owner = (grams >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(grams), np.int64)
        cuts = np.r_[np.flatnonzero(np.diff(owner, prepend=-1)), len(grams)]
        spans = list(zip(cuts[:-1], cuts[1:]))
        pack = lambda a: pa.array([_planes(a[i:j]) for i, j in spans], pa.binary())
        part = pa.array([docs["part"][0].as_py()] * len(spans), pa.int64())
        return pa.table({"owner": pa.array(owner[cuts[:-1]], pa.int32()), "part": part, "grams": pack(grams), "target": pack(counts[0]), "background": pack(counts[1])})

    return run


def _answer(asked: pa.Table) -> pa.Table:
    grams = [_numbers(x, "<u8") for x in asked["grams"].to_pylist()]
    known, at = np.unique(np.concatenate(grams), return_inverse=True)
    word = (known & np.uint64(1)).astype(bool)
    ends = np.cumsum([len(g) for g in grams])[:-1]
    sums, answers = [], []
    for side in ("target", "background"):
        counts = np.concatenate([_numbers(x, "<u4") for x in asked[side].to_pylist()])
        total = np.bincount(at, weights=counts, minlength=len(known))
        sums.append(int(total[word].sum()))
        answers.append(pa.array([_planes(x) for x in np.split(total.astype("<f4")[at], ends)], pa.binary()))
    n = asked.num_rows
    once = lambda x: pa.array([x] + [0] * (n - 1), pa.int64())
    return pa.table({
        "part": asked["part"], "owner": asked["owner"], "target": answers[0], "background": answers[1],
        "words": once(int(word.sum())), "target_words": once(sums[0]), "background_words": once(sums[1]),
    })


def _losses(vocabulary: int, sizes: tuple[int, int]):
    """Mean loss per word under both models, each document's own counts taken out of the model it belongs to.

    A word's probability after another blends the pair's count with the word's own frequency.
    """

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        one, two, rows = _tokens(docs["text"])
        grams, at1, at2 = _asked(one, two)
        good = _is_wanted(docs, answers)
        answers = answers.filter(pc.is_valid(answers["owner"])) if docs.num_rows else answers.slice(0, 0)
        order = np.argsort(answers["owner"].to_numpy())
        own1, own2 = (np.unique(rows * len(grams) + at, return_inverse=True, return_counts=True)[1:] for at in (at1, at2))
        own1, own2 = own1[1][own1[0]], own2[1][own2[0]]
        length = np.bincount(rows, minlength=len(good))
        follows = two > 0
        losses = []
        for side, size, member in zip(("target", "background"), sizes, (good, ~good)):
            blobs = answers[side].to_pylist()
            total = np.concatenate([np.zeros(0, "<f4"), *(_numbers(blobs[i], "<f4") for i in order)]).astype(np.float64)
            mine = member[rows]
            word = total[at1] - mine * own1
            pair = np.where(follows, total[at2] - mine * own2, 0)
            before = np.where(follows, np.roll(word, 1), 0)
            alone = (word + ADDED) / (size - mine * length[rows] + ADDED * vocabulary)
            chance = (np.maximum(pair, 0) + PRIOR * alone) / (np.maximum(before, pair) + PRIOR)
            losses.append(np.bincount(rows, weights=-np.log(chance), minlength=len(good)) / np.maximum(length, 1))
        return pa.table({"doc_id": docs["doc_id"], "n_words": length, "target_loss": losses[0], "background_loss": losses[1], "score": losses[0] - losses[1]})

    return run


def cross_entropy_difference(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``doc_id, n_words, target_loss, background_loss, score`` for every row.

    Documents whose ``doc_id`` is in ``wanted`` are the target; all others, and those without an id, are the background. Both models use the same words, smoothing and order. The score is the
    difference of the losses in nats per word; the lower it is, the more a text is like the target. No document vouches for itself: its own
    counts are left out. Texts that are null or without words score 0. Repeated rows are scored each, and count each.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // GROUP_BYTES))
    bits = max(0, (size // OWNER_BYTES).bit_length())
    # A document and its mark as wanted meet in the same group, so texts need no join of their own.
    rows = rows.withColumn("part", F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(parts)))
    ids = wanted.select(F.col("doc_id").cast("bigint").alias("doc_id")).where("doc_id is not null").distinct()
    ids = ids.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    path = scratch_path(spark, "ngram-counts")
    asked = rows.groupBy("part").cogroup(ids.groupBy("part")).applyInArrow(_ask(bits), ASKED)
    asked.groupBy("owner").applyInArrow(_answer, ANSWERED).write.parquet(path)
    answers = spark.read.schema(ANSWERED).parquet(path)
    vocabulary, *sizes = (x or 0 for x in answers.agg(F.sum("words"), F.sum("target_words"), F.sum("background_words")).first())
    schema = "doc_id bigint, n_words bigint, target_loss double, background_loss double, score double"
    known = answers.select("part", "owner", "target", "background").unionByName(ids, allowMissingColumns=True)
    return rows.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(_losses(max(1, vocabulary), tuple(sizes)), schema)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all ``documents`` against those labelled as good."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return cross_entropy_difference(spark.read.parquet(f"{sf_dir}/documents.parquet"), good)
