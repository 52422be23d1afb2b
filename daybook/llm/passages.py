"""Remove passages that stand in several places, by a compacted De Bruijn graph of word windows.

Every window of ``window`` words is an edge of the graph. Windows are never sent one by one: neighbours that agree on their
smallest word group (of ``GROUP`` words, by hash) form one piece of a path, and equal passages are cut into equal pieces, except at
their ends. So most repeated edges are found by counting pieces, about one row for a dozen words. Only where
different pieces share their smallest group are they opened, one of each kind, and their windows counted singly.

A join gives every piece the number of its copies. Where that changes from one piece to the next, some copies go another way and the
path branches; between such places pieces are compacted into one span, by their coordinates in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.llm.hashing import UNBROKEN, letter_slices, prefix_sums, stretch_hashes, words
from daybook.llm.joins import join_split
from daybook.session import cut_lineage, scratch_path

GROUP = 8
BROADCAST_PIECES = 1_000_000
PIECE = "mark bigint, start int, size int, word_group bigint, sign bigint"
OPENED = "mark bigint, start int, copies bigint, sign bigint, other int"


def _texts(docs: DataFrame) -> DataFrame:
    """``mark, text``; texts are told apart by their mark, a 64-bit hash, so equal ones share all that is found out about them."""
    return docs.select(F.xxhash64("text").alias("mark"), F.col("text").cast("binary").alias("text"))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of every ``width`` neighbours stands, the first one among equals."""
    low = np.uint64(0xFFFFFFFF)
    least = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: span - width], least[width - span :])
    return (least & low).astype(np.int64)


def _pieces(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, letters, starts in letter_slices(batch.column(1), UNBROKEN):
                hashes, row = words(letters, starts)
                if len(hashes) < window:
                    continue
                sums = prefix_sums(hashes)
                at = np.arange(len(hashes) - GROUP + 1)
                groups = stretch_hashes(sums, at, at + GROUP)
                place = _smallest(groups, window - GROUP + 1)
                whole = row[: len(place)] == row[window - 1 :]
                begin = np.flatnonzero(whole & np.r_[True, (place[1:] != place[:-1]) | ~whole[:-1]])
                ends = np.flatnonzero(whole & np.r_[(place[1:] != place[:-1]) | ~whole[1:], True]) + 1
                sign = stretch_hashes(sums, begin, ends + window - 1).view(np.int64)
                marks = batch.column(0).slice(first, last - first).take(pa.array(row[begin]))
                yield pa.RecordBatch.from_arrays([
                    marks, pa.array((begin - np.searchsorted(row, row[begin])).astype(np.int32)), pa.array((ends - begin).astype(np.int32)),
                    pa.array(groups[place[begin]].view(np.int64)), pa.array(sign),
                ], ["mark", "start", "size", "word_group", "sign"])

    return run


def _windows(window: int):
    """The single windows of given pieces; ``sign`` and ``other`` are two hashes of a window's words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = batch.column(2)
            for first, last, letters, starts in letter_slices(batch.column(1), UNBROKEN):
                hashes, row = words(letters, starts)
                own = pieces.slice(first, last - first)
                doc = np.repeat(np.arange(last - first), np.diff(own.offsets.to_numpy()))
                fields = own.flatten()
                start, size, copies = (fields.field(i).to_numpy() for i in range(3))
                begin = np.repeat(np.searchsorted(row, doc) + start, size)
                step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                at = begin + step
                sign = stretch_hashes(prefix_sums(hashes), at, at + window).view(np.int64)
                other = stretch_hashes(prefix_sums(hashes ^ (hashes >> np.uint64(7))), at, at + window).astype(np.uint32).view(np.int32)
                marks = batch.column(0).slice(first, last - first).take(pa.array(np.repeat(doc, size)))
                yield pa.RecordBatch.from_arrays([
                    marks, pa.array((np.repeat(start, size) + step).astype(np.int32)), pa.array(np.repeat(copies, size)),
                    pa.array(sign), pa.array(other),
                ], ["mark", "start", "copies", "sign", "other"])

    return run


def _repeated_pieces(pieces: DataFrame) -> DataFrame:
    """Pieces whose word group stands elsewhere too: once per text and place, with the number of ``rows`` holding it, and whether the group is ``mixed``."""
    groups = pieces.groupBy("word_group").agg(F.count("*").alias("n"), F.min("sign").alias("least"), F.max("sign").alias("most")).where("n > 1")
    found = join_split(pieces, groups.select("word_group", (F.col("least") != F.col("most")).alias("mixed"), "n"), "word_group")
    return found.groupBy("mark", "start", "size", "word_group", "sign", "mixed", "n").agg(F.count("*").alias("rows"))


def _repeated_windows(docs: DataFrame, kinds: DataFrame, window: int) -> DataFrame:
    """Repeated windows of pieces that stand once: these differ from the other pieces around the same words, but not everywhere.

    One piece of each kind is opened. Few pieces are sent to the texts; beyond ``BROADCAST_PIECES`` both are shuffled.
    """
    spark = docs.sparkSession
    one_row = docs.groupBy(F.xxhash64("text").alias("mark")).agg(F.min("doc_id").alias("id"))
    opened = kinds.groupBy("first.mark").agg(F.collect_list(F.struct("first.start", "first.size", "copies")).alias("pieces"))
    opened = join_split(one_row, opened, "mark")
    texts = docs.select(F.xxhash64("text").alias("mark"), F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text"))
    if kinds.count() <= BROADCAST_PIECES:
        opened = F.broadcast(opened)
    same = (texts["mark"] == opened["mark"]) & texts["id"].eqNullSafe(opened["id"])
    path = scratch_path(spark, "windows")
    texts.join(opened, same).select(texts["mark"], "text", "pieces").mapInArrow(_windows(window), OPENED).write.parquet(path)
    windows = spark.read.schema(OPENED).parquet(path)
    total = windows.groupBy("sign", "other").agg(F.sum("copies").alias("n")).where("n > 1").withColumnRenamed("other", "same")
    return join_split(windows.where("copies = 1"), total, "sign").where("other = same").select("mark", "start", F.lit(1).alias("size"), "n")


def _spans(docs: DataFrame, window: int) -> DataFrame:
    """``mark, first_word, end_word, copies``: the compacted paths where they stand in the texts."""
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    _texts(docs).mapInArrow(_pieces(window), PIECE).write.parquet(path)
    found = cut_lineage(_repeated_pieces(spark.read.schema(PIECE).parquet(path)))
    whole = found.where("not mixed").select("mark", "start", "size", "n")
    kinds = cut_lineage(found.where("mixed").groupBy("word_group", "sign").agg(F.sum("rows").alias("copies"), F.min(F.struct("mark", "start", "size")).alias("first")))
    several = kinds.where("copies > 1").select("sign", F.col("word_group").alias("same"), "copies")
    partly = join_split(found.where("mixed"), several, "sign").where("word_group = same").select("mark", "start", "size", F.col("copies").alias("n"))
    edges = whole.union(partly).union(_repeated_windows(docs, kinds, window))
    order = Window.partitionBy("mark").orderBy("start")
    goes_on = (F.lag(F.col("start") + F.col("size")).over(order) == F.col("start")) & (F.lag("n").over(order) == F.col("n"))
    numbered = edges.withColumn("opens", F.when(goes_on, 0).otherwise(1)).withColumn("span", F.sum("opens").over(order))
    return numbered.groupBy("mark", "span").agg(
        F.min("start").alias("first_word"), (F.max(F.col("start") + F.col("size")) + (window - 1)).alias("end_word"), F.max("n").alias("copies"),
    ).drop("span")


def repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Where passages of ``window`` words or more stand that also stand elsewhere: ``doc_id, first_word, end_word, copies``.

    Words are numbered from 0 and ``end_word`` is the first one after the passage. A passage ends where the number of its copies changes, so
    passages may overlap by less than ``window`` words. ``copies`` says in how many places it stands.
    """
    ids = docs.select("doc_id", F.xxhash64("text").alias("mark"))
    return join_split(ids, _spans(docs, window), "mark").select("doc_id", "first_word", "end_word", "copies")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text by its words outside the spans, joined by spaces."""
    for batch in batches:
        texts, words_of, removed = [], [], []
        for text, spans in zip(batch.column("_text").to_pylist(), batch.column("_spans").to_pylist()):
            found = (text or b"").split()
            kept, at = [], 0
            for span in sorted((s["first_word"], s["end_word"]) for s in spans or ()):
                kept += found[at : span[0]]
                at = max(at, span[1])
            kept += found[at:]
            texts.append(None if text is None else b" ".join(kept).decode())
            words_of.append(len(found))
            removed.append(len(found) - len(kept))
        rest = [(n, c) for n, c in zip(batch.schema.names, batch.columns) if n not in ("_text", "_spans")]
        yield pa.RecordBatch.from_arrays(
            [*(c for _, c in rest), pa.array(texts, pa.string()), pa.array(words_of, pa.int64()), pa.array(removed, pa.int64())],
            [*(n for n, _ in rest), "text", "n_words", "n_removed"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Delete every word that lies in a stretch of ``window`` words standing anywhere else too, all copies alike.

    Words are what stands between ASCII blanks, compared exactly. Texts come back as their remaining words with one space between; a null text stays null.
    Copies within one document count, and so do repeated rows, which are documents of their own. Texts of fewer words than the window, and empty ones, lose nothing.
    Adds ``n_words``, the words before, and ``n_removed``, replacing columns of these names; all others are kept.
    """
    spans = _spans(docs, window).groupBy("mark").agg(F.collect_list(F.struct("first_word", "end_word")).alias("_spans"))
    kept = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.xxhash64("text").alias("mark"), F.col("text").cast("binary").alias("_text"))
    joined = join_split(rows, spans, "mark", "left").select("row", "_text", "_spans")
    schema = StructType([joined.schema["row"], *StructType.fromDDL("text string, n_words bigint, n_removed bigint")])
    found = joined.mapInArrow(_cut, schema)
    order = [F.col(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c not in ("n_words", "n_removed")]
    return found.select(*order, "n_words", "n_removed")


def documents_without_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of all ``documents`` after passages of 35 words or more that repeat are gone."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs, 35).select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
