"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.joins import components, join_split
from daybook.session import cut_lineage

SEED = 42
BAND_REFERENCES = 8
WHOLE_REFERENCES = 8


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of one text as an unsigned 64-bit integer.

    Words are runs of non-blank bytes after lower-casing A-Z. A bit is 1 when it
    is set in more than half of the hashes of all word shingles, repeats
    included. A text shorter than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255 * 256):
        part = hashes[at : at + 255 * 256]
        padded = np.zeros(-(-len(part) // 255) * 255, dtype="<u8")
        padded[: len(part)] = part
        bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
        counts += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fp`` for every row; ``fp`` holds the 64 bits as a BIGINT."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, fp bigint")


def _references(count: int, salt: int) -> list[int]:
    """Reference fingerprints: fixed pseudo-random 64-bit values."""
    return [xxhash.xxh64_intdigest(f"reference {salt} {i}", SEED) for i in range(count)]


def _long(value: int) -> Column:
    return F.lit(value - (1 << 64) if value >> 63 else value).cast("bigint")


def _distances(fp: Column, references: list[int], mask: int, bits: int) -> Column:
    """Hamming distances to the references within ``mask``, packed ``bits`` apiece into a BIGINT."""
    packed = F.lit(0).cast("bigint")
    for i, ref in enumerate(references):
        near = F.bit_count(fp.bitwiseXOR(_long(ref)).bitwiseAND(_long(mask))).cast("bigint")
        packed = packed.bitwiseOR(F.shiftleft(near, i * bits))
    return packed


def near_pairs(fps: DataFrame, max_distance: int) -> DataFrame:
    """All pairs ``a < b`` of the distinct BIGINT column ``fp`` with at most ``max_distance`` differing bits.

    The 64 bits are cut into twice ``max_distance`` bands. Each fingerprint gets a
    table of its Hamming distances to reference fingerprints, band by band.
    Two fingerprints within ``max_distance`` bits agree in at least half of the bands,
    so their distance rows for those bands are equal: every choice of half the
    bands gives one join key, and no pair is missed. Of the pairs that meet,
    those whose distance to any reference over all 64 bits differs by more than
    ``max_distance`` are discarded by the triangle inequality; the rest are verified.
    """
    n = max(2, 2 * max_distance)
    edges = [64 * i // n for i in range(n + 1)]
    table = fps.select(
        "fp",
        _distances(F.col("fp"), _references(WHOLE_REFERENCES, -1), (1 << 64) - 1, 7).alias("far"),
        *[
            _distances(F.col("fp"), _references(BAND_REFERENCES, i), (1 << edges[i + 1]) - (1 << edges[i]), 6).alias(f"d{i}")
            for i in range(n)
        ],
    )
    keys = F.array(*[F.xxhash64(F.lit(k), *[F.col(f"d{i}") for i in chosen]) for k, chosen in enumerate(combinations(range(n), n - max_distance))])
    rows = table.select("fp", "far", F.explode(keys).alias("key"))
    coordinate = lambda side, i: F.shiftright(F.col(f"{side}.far"), 7 * i).bitwiseAND(F.lit(127))
    apart = reduce(F.greatest, [F.abs(coordinate("l", i) - coordinate("r", i)) for i in range(WHOLE_REFERENCES)])
    met = rows.alias("l").join(
        rows.alias("r"),
        (F.col("l.key") == F.col("r.key"))
        & (F.col("l.fp") < F.col("r.fp"))
        & (apart <= max_distance)
        & (F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= max_distance),
    )
    return met.select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b")).distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id in its group. Texts that are null or without words
    share fingerprint 0 and are linked like any other. Rows with a null id take
    part but never name a group, unless no row of the group has an id; then
    ``component_id`` is null. Repeated rows give repeated results; other columns are ignored.

    Equal fingerprints are folded into one node first, so large groups of copies
    never meet as pairs, and only fingerprints are compared and shuffled.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words, id_col, text_col))
    nodes = cut_lineage(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    linked = components(near_pairs(nodes.select("fp"), max_distance)).select(F.col("node").alias("fp"), "root")
    members = nodes.join(linked, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    names = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = join_split(members.drop("first_id"), names, "root").drop("root")
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0")
    return join_split(prints, named, "fp").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group, with all its columns.

    Documents are told apart by id and text, so one whose id another text also has is only dropped for its own near copies. Rows without an id are
    kept: nothing tells them apart. Of rows with equal id and text one stays. An empty table stays empty.
    """
    key = F.xxhash64("doc_id", "text")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"), F.col("doc_id").isNull().alias("unnamed"))
    ids = docs.where("doc_id is not null").select(key.alias("key"), F.col("doc_id").cast("bigint").alias("id")).distinct()
    groups = simhash_groups(docs.select(key.alias("key"), "text"), shingle_words, max_distance, id_col="key").select(F.col("doc_id").alias("key"), "component_id").distinct()
    first = join_split(groups, ids, "key").groupBy("component_id").agg(F.min(F.struct("id", "key")).alias("first")).select("first.key")
    kept = rows.where("not unnamed").join(first, "key", "left_semi").dropDuplicates(["key"])
    return kept.select("row.*").union(rows.where("unnamed").select("row.*"))


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles, at most three differing bits."""
    return simhash_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), shingle_words=3, max_distance=3)
