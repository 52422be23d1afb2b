import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from daybook.llm.packing import fill_windows, pack_documents
from daybook.llm.tokens import WordEncoder
from odd_rows import ODD

FILES = {"byte_bpe_50k.json": True, "word_bpe_49k.json": False}
TEXTS = [t for _, t, _ in ODD] + ["a b ", " a\n b\n\nc", " \x00x \x01 y", "don't  stop\t\tit's", "<|endoftext|> x", "a<|endoftext|>b  <|endoftext|> <|endoftext|>\n", "x <|startoftext|><|endoftext|>", "Ab 12 3 4", "a \n  b", "x   y"]


def plain_ids(file, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    return [e.ids + [1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_word_by_word_ids_equal_those_of_whole_texts():
    for file, spaced in FILES.items():
        own = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], file), 1, spaced)
        for _ in range(2):
            ids, counts = own.encode(TEXTS)
            assert [list(x) for x in np.split(ids, np.cumsum(counts)[:-1])] == plain_ids(file, TEXTS)


def test_a_word_is_encoded_once_whatever_mark_closes_it():
    class Recorder:
        def __init__(self, tokenizer):
            self.tokenizer, self.seen = tokenizer, []

        def encode(self, text, **options):
            self.seen += text.split() if isinstance(text, str) else [w for t in text for w in t.split()]
            return self.tokenizer.encode(text, **options)

    for file, spaced in FILES.items():
        own = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], file), 1, spaced)
        own._tokenizer = Recorder(own._tokenizer)
        texts = ["so zebras, lions; été. zebras? lions zebras", "so été, lions... zebras!"]
        ids, counts = own.encode(texts)
        assert [list(x) for x in np.split(ids, np.cumsum(counts)[:-1])] == plain_ids(file, texts)
        for word in ("zebras", "lions", "été"):
            assert sum(word in seen for seen in own._tokenizer.seen) == 1


def test_pieces_cover_every_document_and_fill_every_window(docs):
    rows = ODD + [(i, f"text number {i} " * (i % 90), "abc"[i % 3]) for i in range(90)]
    ids = plain_ids("byte_bpe_50k.json", [t for _, t, _ in rows])
    want = sorted((str(i), len(x), zlib.crc32(np.array(x, "<u4"))) for (i, _, _), x in zip(rows, ids))
    pieces = pack_documents(docs(rows)).collect()
    windows = defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append((p.offset, p.length))
    for number, held in windows.items():
        held.sort()
        assert [o for o, _ in held] == list(np.cumsum([0] + [n for _, n in held[:-1]]))
        assert sum(n for _, n in held) == 2048 or number == max(windows)
    whole = [(str(p.doc_id), p.length, p.ids_crc32) for p in pieces if p.length == p.doc_tokens]
    assert set(whole) <= set(want)
    assert sum(p.length for p in pieces) == sum(map(len, ids))
    by_doc = defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append((p.start, p.length, p.ids_crc32))
    for i in range(90):
        at = 0
        for start, length, crc in sorted(by_doc[i]):
            assert start == at and crc == zlib.crc32(np.array(ids[len(ODD) + i][start : start + length], "<u4"))
            at += length


def test_windows_keep_the_proportions():
    queues = {"big": [(i, 700) for i in range(300)], "small": [(1000 + i, 350) for i in range(200)]}
    given = defaultdict(lambda: defaultdict(int))
    for doc, _, length, number, _ in fill_windows(queues, {"small": 500.0, "big": -500.0}):
        given[number]["small" if doc >= 1000 else "big"] += length
    assert all(abs(w["small"] / 2048 - 0.25) < 0.3 for w in list(given.values())[:-2])
    first = sum(given[n]["small"] for n in range(20)) - 20 * 512
    assert 200 <= first <= 800


def test_an_empty_table_gives_no_pieces(docs):
    assert pack_documents(docs([])).count() == 0
