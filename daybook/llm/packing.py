"""Pack documents into fixed windows of tokens with every source in proportion."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.joins import broadcast_small, running_sum
from daybook.llm.tokens import encoder, slices
from daybook.session import cut_lineage

WINDOW = 2048
MIN_PIECE = 256
GROUP_BYTES = 8_000_000
SCHEMA = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint, source string"


def fill_windows(queues: dict[str, list[tuple[int, int]]], credit: dict[str, float], window: int = WINDOW, min_piece: int = MIN_PIECE) -> Iterator[tuple[int, int, int, int, int]]:
    """Deficit round-robin over source queues of ``(document, tokens)``.

    Every window grants each source its share of the window as credit, the share being what it holds of all queued tokens.
    The source with most credit is served next, for as long as its credit lasts but in pieces of at least ``min_piece`` tokens where its document
    has them, so the credit may turn into debt that later windows settle. ``credit`` holds what earlier partitions owe.
    Yields ``(document, start, length, window number, offset)``; all windows but the last are full.
    """
    left = {s: sum(n for _, n in q) for s, q in queues.items()}
    total = sum(left.values())
    share = {s: n / total for s, n in left.items() if n}
    credit = {s: credit.get(s, 0.0) for s in share}
    at = {s: [0, 0] for s in share}
    number = 0
    while credit:
        for s in credit:
            credit[s] += share[s] * window
        room = window
        while room and credit:
            s = max(credit, key=credit.__getitem__)
            grant = min(room, max(min_piece, int(credit[s])), left[s])
            credit[s] -= grant
            left[s] -= grant
            place = at[s]
            while grant:
                doc, size = queues[s][place[0]]
                length = min(grant, size - place[1])
                yield doc, place[1], length, number, window - room
                grant, room = grant - length, room - length
                place[1] += length
                if place[1] == size:
                    place[:] = [place[0] + 1, 0]
            if not left[s]:
                del credit[s]
        number += 1


def _pack(tokenizer: str, end_id: int, spaced: bool):
    def run(docs: pa.Table, owed: pa.Table) -> pa.Table:
        encode = encoder(tokenizer, end_id, spaced).encode
        if "place" in docs.column_names:
            docs = docs.sort_by("place")
        ids, counts = [], []
        for part in slices(docs["text"]):
            flat, count = encode(part)
            ids.append(flat.astype("<u4", copy=False))
            counts.append(count)
        flat = np.concatenate(ids) if ids else np.zeros(0, "<u4")
        count = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        begin = np.cumsum(count) - count
        queues: dict[str, list[tuple[int, int]]] = {}
        sources = docs["s"].to_pylist()
        size: dict[str, int] = {}
        for i, (s, n, b) in enumerate(zip(sources, count.tolist(), docs["bytes"].to_pylist())):
            queues.setdefault(s, []).append((i, n))
            size[s] = size.get(s, 0) + b
        rate = {s: sum(n for _, n in q) / max(1, size[s]) for s, q in queues.items()}
        credit = {s: b * rate.get(s, 0.0) for s, b in zip(owed["s"].to_pylist(), owed["owed"].to_pylist())}
        pieces = np.array(list(fill_windows(queues, credit)), dtype=np.int64).reshape(-1, 5)
        doc, start, length, number, offset = pieces.T
        a = begin[doc] + start
        crc = [zlib.crc32(flat[i:j]) for i, j in zip(a.tolist(), (a + length).tolist())]
        group = docs["part"][0].as_py() if len(docs) else 0
        return pa.table({
            "doc_id": docs["doc_id"].take(pa.array(doc)), "start": start, "length": length, "ids_crc32": pa.array(crc, pa.int64()),
            "doc_tokens": count[doc], "sequence_id": number + (group << 32), "offset": offset, "source": docs["source"].take(pa.array(doc)),
        })

    return run


def pack_documents(docs: DataFrame, tokenizer: str = "byte_bpe_50k.json", end_id: int = 1, spaced: bool = True, stored_order: bool = False) -> DataFrame:
    """Cut documents into pieces that fill windows of 2048 tokens, sources mixed evenly.

    Returns one row per piece: ``doc_id``, ``start`` within the document's ids, ``length``, ``ids_crc32`` of the ids as little-endian
    32-bit integers, ``doc_tokens``, ``sequence_id``, ``offset`` in the window, and ``source``. A document's ids are its
    text's and ``end_id``; null and empty texts have just that one. Repeated rows, and rows with a null id, are packed each on
    its own; a null source is a source of its own; other columns are ignored.

    Documents are dealt by hash into partitions of about ``GROUP_BYTES`` of text, each packed in one
    task. With ``stored_order``, for ``docs`` just read from Parquet files, partitions are stretches of the rows as stored (files by
    name) and each source is packed in that order. What a partition holds too little of a source, compared with its share of all text, is carried to the next one as a deficit.
    Only the last window of a partition may fall short of 2048.
    """
    text = F.coalesce("text", F.lit(""))
    stored = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")] if stored_order else []
    rows = docs.select(
        *stored,
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), text.alias("text"),
        F.coalesce(F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("-")).alias("s"), (F.octet_length(text) + 1).cast("bigint").alias("bytes"),
    )
    parts = max(1, -(-(rows.agg(F.sum("bytes")).first()[0] or 0) // GROUP_BYTES))
    rows = _stretches(rows, parts) if stored_order else rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)))
    held = cut_lineage(rows.groupBy("part", "s").agg(F.sum("bytes").alias("bytes")))
    owed = _deficits(held)
    return rows.groupBy("part").cogroup(owed.groupBy("part")).applyInArrow(_pack(tokenizer, end_id, spaced), SCHEMA)


def _stretches(rows: DataFrame, parts: int) -> DataFrame:
    """Replace ``file`` and ``row`` by ``place``, the row's number over all files, and ``part``, its stretch of about equal bytes."""
    files = rows.groupBy("file").agg(F.count("*").alias("rows"), F.sum("bytes").alias("held"))
    before = "coalesce(sum({}) over (order by file rows between unbounded preceding and 1 preceding), 0)"
    files = cut_lineage(files.select("file", "rows", "held", F.expr(before.format("rows")).alias("first"), F.expr(before.format("held")).alias("begin")))
    total = files.agg(F.sum("held")).first()[0] or 1
    reached = F.col("begin") + F.col("held") * (F.col("row") / F.col("rows"))
    placed = rows.join(broadcast_small(files), "file").withColumn("place", F.col("first") + F.col("row"))
    part = F.least(F.floor(reached * F.lit(parts / total)), F.lit(parts - 1)).cast("bigint")
    return placed.withColumn("part", part).drop("file", "row", "rows", "held", "first", "begin")


def _deficits(held: DataFrame) -> DataFrame:
    """``part, s, owed``: how many bytes of a source the partitions before ``part`` fell short of its share of all text."""
    total = F.lit(float(held.agg(F.sum("bytes")).first()[0] or 1))
    shares = held.groupBy("s").agg((F.sum("bytes") / total).alias("share"))
    sizes = held.groupBy("part").agg(F.sum("bytes").alias("size")).withColumn("every", F.lit(0))
    due = running_sum(sizes, ["every"], "size", "due").drop("every")
    given = running_sum(held, ["s"], "bytes", "given")
    return given.join(due, "part").join(shares, "s").select("part", "s", (F.col("due") * F.col("share") - F.col("given")).alias("owed"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` packed into windows of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
