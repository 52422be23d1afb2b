"""Spelling variants, against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from daybook.llm import spelling
from daybook.llm.spelling import count_words, document_spelling_variants, spelling_variants
from odd_rows import ODD


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts, times=10):
    forms, out = {}, []
    for w, n in counts.items():
        found = [v for v in counts if near(v, w)]
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= times * n else None
        out.append((w, forms[w], n, len(found)))
    def root(w):
        return root(forms[w]) if forms[w] else w
    return sorted((w, f, root(w), n, k, counts[f] if f else None) for w, f, n, k in out)


def invented(rng, count):
    words = {"".join(rng.choice("abcdé") for _ in range(rng.randrange(1, 7))) for _ in range(count)}
    return {w: rng.choice([2, 3, 20, 30, 200, 2000, 30_000]) for w in words}


def found(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3)
    return sorted(tuple(r) for r in spelling_variants(rows).collect())


def test_variants_equal_those_of_all_pairs(spark):
    counts = invented(random.Random(1), 700) | {"😀x": 5, "😀": 500, "ÿ" * 3000: 4, "ÿ" * 2999 + "a": 400, "long" * 40: 3, "long" * 40 + "s": 90}
    assert found(spark, counts) == plain_variants(counts)


def test_a_vocabulary_too_large_for_one_filter(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FILTER_BYTES", 300)
    counts = invented(random.Random(2), 400)
    assert found(spark, counts) == plain_variants(counts)


def test_words_of_documents(docs):
    rows = [*ODD, (1, "Receive, RECEIVE×÷ recieve\0receive Émigrés émigrés émigrés naïvely日naïvely", "a"), (2, "receive " * 30 + "receiv receiv", None)]
    counts = Counter()
    for _, text, _ in rows:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        counts.update("".join(c.lower() if c.isascii() else c for c in run) for run in runs)
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    assert dict(map(tuple, count_words(docs(rows)).collect())) == counts


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, "single words only", "a")]])
def test_nothing_to_compare(docs, rows):
    assert document_spelling_variants(docs(rows)).collect() == []
