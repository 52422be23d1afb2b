import random

from daybook.llm.line_dedup import remove_repeated_lines
from odd_rows import ODD


def plain_dedup(rows, min_words):
    """Delete every line inside a run of enough words that also starts earlier, comparing all runs."""
    texts = sorted({(i is not None, i or 0, t) for i, t, _ in rows if t is not None})
    kept, earlier = {}, set()
    spans = []
    for d, (_, _, text) in enumerate(texts):
        lines = [(k, x) for k, x in enumerate(text.split("\n")) if x.split()]
        for a in range(len(lines)):
            words = 0
            for b in range(a, len(lines)):
                words += len(lines[b][1].split())
                if words >= min_words:
                    spans.append((d, a, lines[a][0], lines[b][0], tuple(x for _, x in lines[a : b + 1])))
    gone = {d: set() for d in range(len(texts))}
    for d, _, first, last, run in sorted(spans, key=lambda s: s[:2]):
        if run in earlier:
            gone[d].update(range(first, last + 1))
        earlier.add(run)
    for d, (known, i, text) in enumerate(texts):
        kept[(i if known else None, text)] = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone[d])
    return sorted(((i, kept.get((i, t))) for i, t, _ in rows), key=str)


def check(docs, rows, min_words):
    got = remove_repeated_lines(docs(rows), min_words)
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == plain_dedup(rows, min_words)


def test_runs_equal_those_of_all_pairs(docs):
    rng = random.Random(2)
    lines = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(rng.randrange(0, 7))) for _ in range(12)]
    rows = list(ODD)
    for i in range(40):
        rows.append((i, "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 14))), "a"))
    check(docs, rows, 10)


def test_copies_long_runs_and_common_headings(docs):
    body = [f"line {i} with a few words of its own" for i in range(40)]
    rows = [
        (1, "\n".join(body), "a"), (2, "\n".join(body), "a"), (3, "\n".join(["Heading", *body[5:20], "", "unlike any other"]), "a"),
        (4, "Heading\nsomething new", "a"), (5, "again and again\n" * 30, "a"), (6, "\n".join(body[:3] + ["between"] + body[3:6]), "a"),
    ]
    check(docs, rows, 50)
    got = {r.doc_id: r for r in remove_repeated_lines(docs(rows), 50).collect()}
    assert got[1].text == "\n".join(body) and got[2].text == ""
    assert got[3].text == "Heading\n\nunlike any other" and got[3].removed_lines == 15
    assert got[4].text == "Heading\nsomething new" and got[6].removed_lines == 0


def test_an_empty_table_keeps_its_columns(docs):
    assert remove_repeated_lines(docs([])).columns == [*docs([]).columns, "removed_lines"]
    assert remove_repeated_lines(docs([])).count() == 0
