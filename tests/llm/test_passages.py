"""Repeated passages, against a count of all windows."""

import random
from collections import Counter

from daybook.llm.passages import remove_repeated_passages, repeated_passages
from odd_rows import ODD


def plain_cut(rows, window):
    """Each row's kept words when every window of every text is counted."""
    texts = [((t or "").encode().split(), i, t) for i, t, _ in rows]
    seen = Counter(tuple(w[a : a + window]) for w, _, _ in texts for a in range(len(w) - window + 1))
    out = []
    for words, i, text in texts:
        gone = {k for a in range(len(words) - window + 1) if seen[tuple(words[a : a + window])] > 1 for k in range(a, a + window)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((i, None if text is None else kept, len(words), len(gone)))
    return sorted(out, key=str)


def check(docs, rows, window):
    got = remove_repeated_passages(docs(rows), window)
    assert got.columns == [*docs([]).columns, "n_words", "n_removed"]
    assert sorted(((r.doc_id, r.text, r.n_words, r.n_removed) for r in got.collect()), key=str) == plain_cut(rows, window)


def test_removed_words_equal_those_of_all_windows(docs):
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghijklmnop") * rng.randrange(1, 4)
    passages = [[word() for _ in range(rng.randrange(8, 90))] for _ in range(25)]
    rows = [r for r in ODD if len(r[1] or "") < 1000] + [(200, "same again " * 60, "a"), (201, "\0 nul\0 \x1c " * 20, "a"), (202, "\0 nul\0 \x1c " * 20, "b")]
    for i in range(150):
        words = [word() for _ in range(rng.randrange(0, 20))]
        for _ in range(rng.randrange(0, 4)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            words += p[a : a + rng.randrange(1, 70)] + [word() for _ in range(rng.randrange(0, 12))]
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words), "a"))
    check(docs, rows, 12)
    check(docs, rows, 35)


def test_copies_near_copies_and_long_texts(docs):
    body = [f"w{i}" for i in range(3000)]
    near = body[:1500] + ["changed"] + body[1501:]
    rows = [(i, " ".join(body), "a") for i in range(20)] + [(30 + i, " ".join(near), "a") for i in range(3)]
    rows += [(40, " ".join(body[100:134]), "a"), (41, "x " + " ".join(body[100:135]) + " y", "a"), (42, " ".join(near[1490:1520] + ["end"] * 9), "a"), *ODD]
    check(docs, rows, 35)


def test_passages_are_cut_where_copies_part(docs):
    shared, left, right = ([f"{x}{i}" for i in range(60)] for x in "slr")
    rows = [(1, " ".join(shared + left), "a"), (2, " ".join(shared + left), "a"), (3, " ".join(["own"] * 5 + shared + right), "a")]
    found = {(r.doc_id, r.first_word, r.end_word) for r in repeated_passages(docs(rows), 35).collect()}
    assert min(f for i, f, _ in found if i == 3) == 5 and max(e for i, _, e in found if i == 3) == 65
    assert min(f for i, f, _ in found if i == 1) == 0 and max(e for i, _, e in found if i == 1) == 120
    assert len(found) < 20


def test_an_empty_table(docs):
    assert remove_repeated_passages(docs([])).count() == 0
    assert repeated_passages(docs([])).count() == 0
