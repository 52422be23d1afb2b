"""Token files: ids packed by an adaptive context-mixing range coder.

A file is a Parquet table, so that Spark writes it atomically to any store. Each row is one segment of documents in
ascending id order: ``part``, ``doc_ids``, ``sizes`` (ids per document) and ``blocks``. A block codes up to
4,096 ids, starts from a fresh model and carries a checksum, so it can be read on its own. Its bytes are:

    2  magic "TC"         4  number of ids        4  CRC-32 of the ids as little-endian 32-bit integers
    2  number of words of the coder's output
    then that output in little-endian 16-bit words, and in further words the low bits of ids that no context predicted
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.joins import broadcast_small, running_sum
from daybook.llm.tokens import encoder, slices
from daybook.session import scratch_path

BLOCK = 4096
SLOTS = 4096
LANES = 1024
HEADER = struct.Struct("<2sIIH")
SEGMENT_BYTES = 12_000_000
SEGMENT = "part int, doc_ids array<bigint>, sizes array<int>, blocks array<binary>"
REFRESH = 32
UNITS = 512
_ONE = 1 << 16
# How often in a row a guess was right, by how often it was before; a wrong one starts anew.
_TRUST = np.array([1, 2, 3, 3, 0], dtype=np.int32)


class _Model:
    """Predictions for the next id of many blocks at once, one lane per block.

    Order 2 and order 1 each predict the id that last followed the same two ids or one id. Order 0 is an adaptive
    distribution over the ids' bit lengths, even within a length; vocabularies number frequent ids low.
    The three are mixed with weights learned from how often each was right at the same confidence. Weights and lengths
    are brought up to date every ``REFRESH`` ids.
    """

    def __init__(self, lanes: int) -> None:
        lane = np.arange(lanes)
        self.base, self.lane16, self.lane18, self.lane_units = (lane * n for n in (SLOTS, 16, 18, UNITS))
        # Order 2, then order 1: the guess for a context in the upper bits, how often in a row it was right (up to 3) in the lowest two.
        self.slots = np.zeros(2 * lanes * SLOTS, dtype=np.int32)
        self.right2, self.right1, self.tried = (np.full(lanes * 16, n, dtype=np.int64) for n in (2, 2, 16))
        self.lengths = np.ones((lanes, 17), dtype=np.int64)
        self.share = np.zeros((lanes, 18), dtype=np.int64)
        self._weigh()

    def _weigh(self) -> None:
        unit = (_ONE - 2048) // self.tried
        edge2 = self.right2 * unit
        edge1 = edge2 + self.right1 * unit
        self.edges = edge2, edge1, (_ONE - edge1) // UNITS
        total = np.cumsum(self.lengths, axis=1)
        self.share[:, 1:] = np.arange(1, 18) + total * (UNITS - 17) // total[:, -1:]
        self.length_at = np.repeat(np.tile(np.arange(17, dtype=np.uint8), len(self.lane16)), np.diff(self.share, axis=1).reshape(-1))

    def refresh(self, state: np.ndarray, right2: np.ndarray, right1: np.ndarray, length: np.ndarray) -> None:
        """Learn how good the guesses were, and the bit lengths of ids that nothing guessed."""
        for count, chosen in ((self.tried, state), (self.right2, state[right2]), (self.right1, state[right1 & ~right2])):
            count += 4 * np.bincount(chosen, minlength=len(count))
        missed = np.bincount(length[~(right2 | right1)], minlength=self.share.size)
        self.lengths += 24 * missed.reshape(-1, 18)[:, :17]
        self._weigh()

    def places(self, last1: np.ndarray, last2: np.ndarray) -> np.ndarray:
        """The slots of both contexts, in the last dimension but one."""
        out = np.empty((*last1.shape[:-1], 2, last1.shape[-1]), dtype=np.int64)
        mixed, base = last1 * 40503, self.base[: last1.shape[-1]]
        out[..., 0, :] = (mixed + last2 * 30011 + 977 >> 3 & SLOTS - 1) + base
        out[..., 1, :] = (mixed >> 4 & SLOTS - 1) + (base + len(self.slots) // 2)
        return out

    def learn(self, at: np.ndarray, slot: np.ndarray, fresh: np.ndarray) -> np.ndarray:
        """Put new guesses (``fresh`` is four times the id) into slots; returns what differs, which is below four where the old guess was right."""
        differs = slot ^ fresh
        self.slots[at] = _TRUST.take(differs, mode="clip") + fresh
        return differs

    def weights(self, slot: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each lane's state, where its order 1 and bit lengths begin in the code space, and the size of a unit of the latter."""
        trust = slot & 3
        state = (trust[..., 0, :] * 4 + trust[..., 1, :]) + self.lane16[: slot.shape[-1]]
        return state, *[edge.take(state) for edge in self.edges]

    def bounds(self, start1, start0, unit, right2: np.ndarray, right1: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the code space of each lane's id begins, and its size; ``length`` is the place of its bit length."""
        below = self.share.take(length)
        start, size = below * unit + start0, (self.share.take(length + 1) - below) * unit
        start = np.where(right2, 0, np.where(right1, start1, start))
        return start, np.where(right2, start1, np.where(right1, start0 - start1, size))


def _active(sizes: np.ndarray) -> np.ndarray:
    """How many blocks still have an id at each step; blocks are sorted by falling size."""
    return np.searchsorted(-sizes, -np.arange(int(sizes[0])), side="left") if len(sizes) else np.zeros(0, int)


def _groups(count: int) -> Iterator[slice]:
    """Cut ``count`` blocks into even groups of at most ``LANES``, which bounds the memory of a coder."""
    groups = -(-count // LANES)
    for i in range(groups):
        yield slice(count * i // groups, count * (i + 1) // groups)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Cut ids (each below 65,536) into blocks and code these, up to ``LANES`` side by side."""
    return [block for part in _groups(-(-len(ids) // BLOCK)) for block in _encode_group(ids[part.start * BLOCK : part.stop * BLOCK])]


def _low_bits(ids: np.ndarray, length: np.ndarray) -> bytes:
    """The lowest ``length`` bits of each id plus one, in a row."""
    end = np.cumsum(length)
    at = end - length
    field = (ids.astype(np.int64) + 1 & (1 << length) - 1) << 32 - (at & 15) - length
    size = int(end[-1]) // 16 + 2
    words = np.bincount(at >> 4, field >> 16, size) + np.bincount((at >> 4) + 1, field & 0xFFFF, size)
    return words[: -(-int(end[-1]) // 16)].astype("<u2").tobytes()


def _encode_group(ids: np.ndarray) -> list[bytes]:
    """Code all blocks of ``ids`` side by side.

    The coder keeps a 48-bit window: every symbol narrows the range to its share, and 16 bits leave the
    window when the range gets short. A carry leaves with the next word and is passed on at the end.
    """
    count = -(-len(ids) // BLOCK)
    sizes = np.full(count, BLOCK)
    sizes[-1] = len(ids) - BLOCK * (count - 1)
    padded = np.zeros(count * BLOCK, dtype=np.uint16)
    padded[: len(ids)] = ids
    grid = np.zeros((BLOCK + 2, count), dtype=np.int64)
    grid[2:] = padded.reshape(count, BLOCK).T
    lengths = np.zeros((BLOCK, count), dtype=np.uint8)
    model = _Model(count)
    low, span = np.zeros(count, dtype=np.int64), np.full(count, 1 << 48, dtype=np.int64)
    words, out = np.zeros((BLOCK + 3, count), dtype=np.int32), np.zeros((BLOCK + 3, count), dtype=bool)
    active = _active(sizes)
    for top in range(0, len(active), REFRESH):
        # All ids are known here, so only guesses and the coder itself go step by step.
        ids = grid[top + 2 : top + 2 + REFRESH]
        at, fresh = model.places(grid[top + 1 : top + 1 + len(ids)], grid[top : top + len(ids)]), (ids << 2).astype(np.int32)
        differs = np.empty(at.shape, dtype=np.int32)
        for step in range(len(ids)):
            differs[step] = model.learn(at[step], model.slots.take(at[step]), fresh[step])
        state, *edges = model.weights(differs ^ fresh[:, None])
        right2, right1 = differs[:, 0] < 4, differs[:, 1] < 4
        bits = np.frexp((ids + 1).astype(np.float32))[1] - 1
        length = model.lane18 + bits
        start, size = model.bounds(*edges, right2, right1, length)
        for step, n in enumerate(active[top : top + REFRESH]):
            unit = span[:n] >> 16
            base, width = low[:n] + unit * start[step, :n], unit * size[step, :n]
            short = width < 1 << 32
            words[top + step, :n], out[top + step, :n] = base >> 32, short
            low[:n] = np.where(short, (base & 0xFFFFFFFF) << 16, base)
            span[:n] = np.where(short, width << 16, width)
        lengths[top : top + REFRESH] = bits * ~(right2 | right1)
        model.refresh(state.reshape(-1), right2.reshape(-1), right1.reshape(-1), length.reshape(-1))
    words[BLOCK:] = low >> 32, low >> 16 & 0xFFFF, low & 0xFFFF
    out[BLOCK:] = True
    blocks = []
    for i in range(count):
        code, block = words[:, i][out[:, i]], padded[i * BLOCK : i * BLOCK + int(sizes[i])]
        carry = np.flatnonzero(code >> 16)
        while len(carry):
            code[carry] &= 0xFFFF
            carry = carry - 1
            code[carry] += 1
            carry = carry[code[carry] >> 16 > 0]
        head = HEADER.pack(b"TC", len(block), zlib.crc32(block.astype("<u4")), len(code))
        blocks.append(head + code.astype("<u2").tobytes() + _low_bits(block, lengths[: len(block), i].astype(np.int64)))
    return blocks


def decode_blocks(blocks: list[bytes]) -> np.ndarray:
    """The ids of blocks in a row; raises ``ValueError`` where a block is not whole."""
    return np.concatenate([np.zeros(0, "<u4"), *[_decode_group(blocks[part]) for part in _groups(len(blocks))]])


def _decode_group(blocks: list[bytes]) -> np.ndarray:
    heads = [HEADER.unpack_from(b) if len(b) >= HEADER.size else (b"", 0, 0, 0) for b in blocks]
    if any(magic != b"TC" or not 0 < n <= BLOCK or used < 3 for magic, n, _, used in heads):
        raise ValueError("not a token block")
    order = sorted(range(len(blocks)), key=lambda i: -heads[i][1])
    count, sizes = len(blocks), np.array([heads[i][1] for i in order], dtype=np.int64)
    bodies = [np.frombuffer(blocks[i][: len(blocks[i]) & ~1], dtype="<u2", offset=HEADER.size) for i in order]
    words = np.concatenate([*bodies, np.zeros(4, "<u2")])
    begin = np.cumsum([0, *map(len, bodies)])[:-1]
    pairs = words[:-1].astype(np.uint32) << 16 | words[1:]
    first = words.take(begin[:, None] + np.arange(3), mode="clip").astype(np.int64)
    code = first[:, 0] << 32 | first[:, 1] << 16 | first[:, 2]
    used, span = begin + 3, np.full(count, 1 << 48, dtype=np.int64)
    bit = (begin + np.array([heads[i][3] for i in order])) * 16
    model, seen = _Model(count), []
    last1, last2 = np.zeros(count, dtype=np.int64), np.zeros(count, dtype=np.int64)
    grid = np.zeros((BLOCK, count), dtype=np.uint16)
    for step, n in enumerate(_active(sizes)):
        if len(seen) == REFRESH:
            model.refresh(*[np.concatenate(x) for x in zip(*seen)])
            seen = []
        places = model.places(last1[:n], last2[:n])
        slot = model.slots.take(places)
        state, start1, start0, share = model.weights(slot)
        unit = span[:n] >> 16
        # Both are below 2 ** 48, so the quotient's whole part is exact.
        value = np.minimum((code[:n] / unit).astype(np.int64), _ONE - 1)
        in2, known = value < start1, value < start0
        part = np.minimum(((value - start0) / share).astype(np.int64), UNITS - 1)
        bits = model.length_at.take(model.lane_units[:n] + np.maximum(part, 0)).astype(np.int64)
        length = model.lane18[:n] + bits
        start, size = model.bounds(start1, start0, share, in2, known, length)
        bits *= ~known
        place, top = bit[:n], 1 << bits
        low = pairs.take(place >> 4, mode="clip") >> 32 - (place & 15) - bits
        guess = slot >> 2
        symbol = np.where(known, np.where(in2, guess[0], guess[1]), (low & top - 1) + top - 1)
        place += bits
        rest, width = code[:n] - unit * start, unit * size
        short = width < 1 << 32
        code[:n] = np.where(short, rest << 16 | words.take(used[:n], mode="clip"), rest)
        span[:n] = np.where(short, width << 16, width)
        used[:n] += short
        grid[step, :n] = symbol
        right = model.learn(places, slot, (symbol << 2).astype(np.int32)) < 4
        seen.append((state, right[0], right[1], length))
        last1, last2 = symbol, last1
    found: list[np.ndarray] = [np.zeros(0, "<u4")] * count
    for lane, i in enumerate(order):
        found[i] = grid[: sizes[lane], lane].astype("<u4")
        if zlib.crc32(found[i]) != heads[i][2]:
            raise ValueError("checksum of a token block does not match")
    return np.concatenate(found)


def _write(tokenizer: str, end_id: int, spaced: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, end_id, spaced).encode
        held = list(batches)
        if sum(map(len, held)):
            docs = pa.Table.from_batches(held)
            ids, counts = [], []
            for part in slices(docs.column(1)):
                flat, count = encode(part)
                ids.append(flat.astype(np.uint16))
                counts += count.tolist()
            row = {"part": TaskContext.get().partitionId(), "doc_ids": docs.column(0).to_pylist(), "sizes": counts, "blocks": encode_blocks(np.concatenate(ids))}
            schema = pa.schema({"part": pa.int32(), "doc_ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int32()), "blocks": pa.list_(pa.binary())})
            yield pa.RecordBatch.from_pylist([row], schema)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 1, spaced: bool = False) -> None:
    """Encode every text, add ``end_id``, and write the ids in ascending ``doc_id`` order.

    Null and empty texts have the end id alone; null ids come first; rows of equal id are ordered by a hash of their text. Documents are
    dealt by ranges into segments of about ``SEGMENT_BYTES`` of text, each coded by one task.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), F.xxhash64("text").alias("sign"))
    parts = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SEGMENT_BYTES))
    ordered = rows.repartitionByRange(parts, "doc_id", "sign").sortWithinPartitions("doc_id", "sign").select("doc_id", "text")
    ordered.mapInArrow(_write(tokenizer, end_id, spaced), SEGMENT).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, doc_ids, sizes = (batch.column(i)[row] for i in range(3))
            ids = decode_blocks(batch.column(3)[row].as_py())
            size = np.array(sizes.as_py(), dtype=np.int64)
            end = np.cumsum(size)
            if end[-1] != len(ids):
                raise ValueError("a segment's documents do not cover its ids")
            texts = [ids[a:b].tobytes() for a, b in zip((end - size).tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.as_py()] * len(size), pa.int32()), pa.array(doc_ids.as_py(), pa.int64()), pa.array(end - size), pa.array(size), pa.array(texts, pa.binary())],
                ["part", "doc_id", "at", "n_tokens", "ids"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id, start, n_tokens, ids``; ``start`` counts all ids before, ``ids`` are little-endian 32-bit integers."""
    files = spark.read.schema(SEGMENT).parquet(path)
    sizes = files.select("part", F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("size"), F.lit(0).alias("every"))
    before = running_sum(sizes, ["every"], "size", "before").drop("every")
    docs = files.mapInArrow(_read, "part int, doc_id bigint, at bigint, n_tokens bigint, ids binary")
    return docs.join(broadcast_small(before), "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")


def coded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all ``documents`` as token files, read them back and sum up each document's ids."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
