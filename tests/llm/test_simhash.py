import random

import xxhash

from daybook.llm.simhash import drop_near_duplicates, near_pairs, simhash_groups
from odd_rows import ODD


def plain_fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    names = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], f"{p:016x}", names[g]) for r, p, g in zip(rows, prints, group)), key=str)


def test_groups_equal_those_of_all_pairs(docs):
    rng = random.Random(5)
    rows = list(ODD)
    for i in range(60):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(1, 300))]
        rows.append((i, " ".join(words), "a"))
        if i % 3 == 0:
            words[len(words) // 2] = "changed"
            rows += [(1000 + i, " ".join(words), "b"), (2000 + i, "\n".join(words).upper(), "b")]
    got = [tuple(r) for r in simhash_groups(docs(rows)).collect()]
    want = plain_groups(rows)
    assert sorted(got, key=str) == want
    assert len({w[2] for w in want}) < len(rows) - 20


def test_pairs_within_the_distance_are_all_found(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(150)}
    for v in list(values):
        for flips in (1, 2, 3, 4, 5):
            x = v
            for b in rng.sample(range(64), flips):
                x ^= 1 << b
            values.add(x)
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    fps = spark.createDataFrame([(v,) for v in signed], "fp bigint")
    for distance in (1, 3, 4):
        want = {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= distance}
        assert {tuple(r) for r in near_pairs(fps, distance).collect()} == want


def test_one_document_of_each_group_stays(docs):
    text = " ".join(f"word{i}" for i in range(200))
    rows = [(5, text, "a"), (5, text, "a"), (7, text, "b"), (9, text + " more", "b"), (11, "something else entirely", "a")]
    kept = drop_near_duplicates(docs(rows))
    assert sorted(r.doc_id for r in kept.collect()) == [5, 11]
    assert kept.columns == docs(rows).columns


def test_texts_that_share_an_id_are_told_apart(docs):
    first, second = (" ".join(f"{x}{i}" for i in range(200)) for x in ("one", "two"))
    rows = [(1, first, "a"), (2, second, "a"), (2, first, "a"), (3, second, "a"), (3, "unlike the others in every word", "a"), (None, first, "a"), (None, first, "b")]
    kept = sorted(((r.doc_id, r.text) for r in drop_near_duplicates(docs(rows)).collect()), key=str)
    assert kept == sorted([(1, first), (2, second), (3, rows[4][1]), (None, first), (None, first)], key=str)


def test_an_empty_table_gives_no_rows(docs):
    assert simhash_groups(docs([])).count() == 0
    assert drop_near_duplicates(docs([])).count() == 0
