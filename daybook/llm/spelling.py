"""Group spelling variants: rare words that are one edit away from a far more frequent one.

Every word's neighbours are generated and looked up in Bloom filters of the whole vocabulary, which each task has at hand. The
filters are sharded by word length, so an edit is only looked up among words of its own length. What a filter may hold is
shuffled, as hashes, to a join with the vocabulary that removes its false alarms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.hashing import mix
from daybook.llm.joins import join_split
from daybook.session import cut_lineage

LONGEST_SHARD = 64
WORDS_PER_BLOCK = 32
BLOCK_BYTES = 64
SEGMENT_BLOCKS = 8192
FILTER_BYTES = 64_000_000
PROBES = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# One odd factor for each of a block's eight parts picks the bit that a word sets there.
_FACTORS = np.array([0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31], dtype=np.uint64)


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word, n``: words of at least ``min_length`` letters that all texts together hold ``min_count`` times.

    A word is a longest run of letters A-Z, a-z and of the characters from U+00C0 to U+00FF; only A-Z are lower-cased. Null texts hold none.
    """
    pattern = re.compile(rb"[a-z\xc0-\xff]{%d,}" % min_length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                found.update(pattern.findall((text or "").encode("latin-1", "replace").lower()))
            yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in found], pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    counts = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _powers(length: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(length, _BASE))])


def _same_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words by length: their places in the list and a table of code points, one row a word."""
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for length in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == length)
        text = "".join([words[i] for i in at])
        yield at, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(at), length).astype(np.uint64)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = np.zeros(batch.num_rows, dtype=np.uint64)
        for at, codes in _same_length(batch.column(0).to_pylist()):
            hashes[at] = mix((codes * _powers(codes.shape[1])[:-1]).sum(axis=1, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes.view(np.int64))], ["word", "n", "hash"])


def _bits(hashes: np.ndarray, part: int) -> np.ndarray:
    low = hashes & np.uint64(0xFFFFFFFF)
    return np.uint64(1) << ((low * _FACTORS[part] & np.uint64(0xFFFFFFFF)) >> np.uint64(26))


class _Layout:
    """Where each length's shard of the filter lies, in blocks of 64 bytes."""

    def __init__(self, sizes: dict[int, int]) -> None:
        self.blocks = np.ones(LONGEST_SHARD + 1, dtype=np.int64)
        for shard, words in sizes.items():
            self.blocks[shard] = max(1, -(-words // WORDS_PER_BLOCK))
        self.first = np.cumsum(self.blocks) - self.blocks
        self.total = int(self.blocks.sum())

    def column(self) -> Column:
        """The block of a word, from ``hash`` and ``shard``."""
        of_shard = lambda values: F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col("shard") + 1)
        return of_shard(self.first) + F.pmod(F.shiftright("hash", 24), of_shard(self.blocks))

    def block(self, hashes: np.ndarray, length: int) -> np.ndarray:
        shard = min(length, LONGEST_SHARD)
        return self.first[shard] + (hashes.view(np.int64) >> 24) % self.blocks[shard]


def _segment(words: pa.Table) -> pa.Table:
    """One stretch of the filter with the bits of all its words."""
    segment = words["segment"][0].as_py()
    bits = np.zeros((SEGMENT_BLOCKS, 8), dtype=np.uint64)
    hashes, block = words["hash"].to_numpy().view(np.uint64), words["block"].to_numpy() - segment * SEGMENT_BLOCKS
    for part in range(8):
        np.bitwise_or.at(bits[:, part], block, _bits(hashes, part))
    return pa.table({"segment": pa.array([segment], pa.int64()), "bits": pa.array([bits.tobytes()], pa.binary())})


def _bloom_filter(vocabulary: DataFrame, layout: _Layout) -> np.ndarray:
    """The filter of a vocabulary, built in stretches by Spark; its size is that of the layout."""
    placed = vocabulary.select("hash", F.least(F.length("word"), F.lit(LONGEST_SHARD)).alias("shard")).withColumn("block", layout.column().cast("bigint"))
    stretches = placed.select("hash", "block", F.floor(F.col("block") / SEGMENT_BLOCKS).alias("segment")).groupBy("segment").applyInArrow(_segment, "segment bigint, bits binary")
    out = np.zeros((-(-layout.total // SEGMENT_BLOCKS), SEGMENT_BLOCKS, 8), dtype=np.uint64)
    for row in stretches.toLocalIterator():
        out[row["segment"]] = np.frombuffer(row["bits"], dtype=np.uint64).reshape(SEGMENT_BLOCKS, 8)
    return out.reshape(-1, 8)


def _edits(codes: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the words' neighbours: their length, whose neighbour each is, and the hash.

    Each pair of neighbours is generated from one side only: the longer word, or the one with the smaller character where they differ.
    """
    n, length = codes.shape
    power = _powers(length)
    terms = codes * power[:length]
    sums = np.concatenate([np.zeros((n, 1), np.uint64), np.cumsum(terms, axis=1, dtype=np.uint64)], axis=1)
    if length > 1:
        distinct = np.concatenate([np.ones((n, 1), bool), codes[:, 1:] != codes[:, :-1]], axis=1)
        word, at = np.nonzero(distinct)
        yield length - 1, word, mix(sums[word, at] + (sums[word, length] - sums[word, at + 1]) * _INVERSE)
    step = max(1, PROBES // (n * max(1, len(alphabet))))
    for i in range(0, length, step):
        part = codes[:, i : i + step, None]
        word, at, letter = np.nonzero(alphabet > part)
        yield length, word, mix(sums[word, length] + (alphabet[letter] - part[word, at, 0]) * power[i + at])


def _probe(shared, layout: _Layout, alphabet: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            own = batch.column(1).to_numpy()
            for places, codes in _same_length(batch.column(0).to_pylist()):
                rows = max(1, PROBES // (codes.shape[1] * max(1, len(alphabet))))
                for a in range(0, len(codes), rows):
                    for length, word, hashes in _edits(codes[a : a + rows], alphabet):
                        block = layout.block(hashes, length)
                        for part in range(8):
                            bits = _bits(hashes, part)
                            held = np.flatnonzero(table[block, part] & bits)
                            word, hashes, block = word[held], hashes[held], block[held]
                        yield pa.RecordBatch.from_arrays([pa.array(own[places[a + word]]), pa.array(hashes.view(np.int64))], ["hash", "near"])

    return run


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character: ``a, a_n, b, b_n``, each pair once.

    ``vocabulary`` has distinct ``word`` and ``n``. The filter never exceeds ``FILTER_BYTES``: a larger vocabulary is dealt
    by hash into parts that are searched one after the other.
    """
    spark = vocabulary.sparkSession
    words = cut_lineage(vocabulary.where("word <> ''").select("word", F.col("n").cast("bigint").alias("n")).mapInArrow(_hashed, "word string, n bigint, hash bigint"))
    sizes = {r["shard"]: r["count"] for r in words.groupBy(F.least(F.length("word"), F.lit(LONGEST_SHARD)).alias("shard")).count().collect()}
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).where("letter <> ''").distinct()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters.collect()), dtype=np.uint64)
    parts = max(1, -(-sum(sizes.values()) * BLOCK_BYTES // (WORDS_PER_BLOCK * FILTER_BYTES)))
    layout = _Layout({shard: -(-count // parts) for shard, count in sizes.items()})
    found = []
    for part in range(parts):
        shared = spark.sparkContext.broadcast(_bloom_filter(words.where(F.pmod("hash", F.lit(parts)) == part), layout))
        found.append(cut_lineage(words.select("word", "hash").mapInArrow(_probe(shared, layout, alphabet), "hash bigint, near bigint")))
        shared.destroy()
    near = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("hash").alias("near"))
    own = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), "hash")
    pairs = join_split(join_split(reduce(DataFrame.union, found), near, "near"), own, "hash")
    return pairs.where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms that starts at each word ends. Chains are halved in each pass."""
    up = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        above = up.select(F.col("word").alias("root"), F.col("root").alias("top"))
        up = cut_lineage(up.join(above, "root", "left").select("word", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved")))
        if up.where("moved").isEmpty():
            return up.drop("moved")


def spelling_variants(vocabulary: DataFrame, times: int = 10) -> DataFrame:
    """Each word with the form that it is most likely a variant of: ``word, form, root, n, n_near, form_n``.

    ``vocabulary`` has distinct ``word`` and their counts ``n``; null and empty words are left out. Words are near if they differ by one inserted, deleted or replaced character.
    ``form`` is the most frequent near word, the first in code-point order among equals, if it is at least ``times`` as frequent; else
    null. ``root`` is where following forms ends, the word itself if it has none.
    """
    pairs = cut_lineage(near_words(vocabulary))
    both = pairs.union(pairs.select("b", "b_n", "a", "a_n"))
    best = F.min(F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form"))).alias("best")
    near = both.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best)
    words = vocabulary.where("word <> ''").select("word", F.col("n").cast("bigint").alias("n")).join(near, "word", "left")
    frequent = -F.col("best.less") >= times * F.col("n")
    named = cut_lineage(words.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n"),
    ))
    roots = _roots(named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of seven letters or more that ``docs`` hold at least twice."""
    return spelling_variants(cut_lineage(count_words(docs)))
