import os
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm import range_coder
from daybook.llm.range_coder import decode_blocks, encode_blocks, read_token_files, write_token_files
from odd_rows import ODD
from test_packing import plain_ids

RNG = np.random.default_rng(8)


@pytest.mark.parametrize("ids", [
    np.zeros(0, int), np.array([65535]), np.zeros(9000, int), np.full(5000, 65535), RNG.integers(0, 65536, 12_289),
    np.tile(RNG.integers(0, 50_000, 700), 30), np.minimum(RNG.zipf(1.3, 60_000), 49_407),
])
def test_blocks_round_trip(ids):
    blocks = encode_blocks(ids.astype(np.uint16))
    assert np.array_equal(decode_blocks(blocks), ids)
    for i, block in enumerate(blocks):
        assert np.array_equal(decode_blocks([block]), ids[4096 * i : 4096 * (i + 1)])


def test_predictable_ids_get_short():
    assert sum(map(len, encode_blocks(np.tile(np.arange(300, 400), 200)))) < 5_000


def test_coding_takes_little_memory():
    ids = np.minimum(RNG.zipf(1.3, 400_000), 49_407).astype(np.uint16)
    tracemalloc.start()
    try:
        blocks = encode_blocks(ids)
        written = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        decode_blocks(blocks)
        read = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert max(written, read) < 32 * len(ids)


def test_groups_of_blocks_read_as_one(monkeypatch):
    ids = np.minimum(RNG.zipf(1.3, 30_000), 49_407).astype(np.uint16)
    whole = encode_blocks(ids)
    monkeypatch.setattr(range_coder, "LANES", 3)
    assert encode_blocks(ids) == whole and np.array_equal(decode_blocks(whole), ids)


def test_blocks_of_any_length_read_side_by_side():
    parts = [np.minimum(RNG.zipf(1.3, n), 49_407).astype(np.uint16) for n in (5, 4096, 1, 900, 33, 4095, 32)]
    assert np.array_equal(decode_blocks([encode_blocks(p)[0] for p in parts]), np.concatenate(parts))


def test_damage_is_noticed():
    block = encode_blocks(RNG.integers(0, 50_000, 900).astype(np.uint16))[0]
    for at in (0, 3, 8, 40, 600):
        broken = bytearray(block)
        broken[at] ^= 16
        with pytest.raises(ValueError):
            decode_blocks([bytes(broken)])


def test_files_give_every_document_back_in_order(spark, docs, tmp_path):
    rows = ODD + [(i, f"Text {i} it's é " * (i % 40), "a") for i in range(200, 100, -1) if i not in (101, 102, 103, 104, 105, 106)]
    write_token_files(docs(rows), str(tmp_path / "files"))
    got = read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()
    want = {(i, zlib.crc32(np.array(x, "<u4"))) for (i, _, _), x in zip(rows, plain_ids("word_bpe_49k.json", [t for _, t, _ in rows]))}
    assert {(r.doc_id, zlib.crc32(r.ids)) for r in got} == want and len(got) == len(rows)
    assert [r.doc_id for r in got] == sorted((i for i, _, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]


def test_an_empty_table_round_trips(spark, docs, tmp_path):
    write_token_files(docs([]), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
