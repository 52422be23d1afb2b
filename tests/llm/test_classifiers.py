import random

import numpy as np
import pytest

from daybook.llm import language, lm_scoring, toxicity
from daybook.llm.hashing import letter_slices, words
from odd_rows import ODD
from pyspark.sql import functions as F

RNG = random.Random(6)
NEUTRAL = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me") for b in ("ra", "sti", "no", "vel", "to", "gu")]
# Made-up words that stand for insults.
INSULTS = ["grobnak", "zwuffel", "prikkaz"]


def sentence(pool, n=40):
    return " ".join(RNG.choice(pool) for _ in range(n))


def test_equal_words_hash_alike_whatever_their_place_and_case():
    import pyarrow as pa

    [(_, _, letters, starts)] = letter_slices(pa.array([b"One two, ONE!", None, b"", "two été".encode()]))
    hashes, rows = words(letters, starts)
    assert rows.tolist() == [0, 0, 0, 3, 3]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 3


@pytest.fixture(scope="module")
def comments(docs, spark):
    rows, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        rows.append((i + 1000, sentence(NEUTRAL) + (f" {RNG.choice(INSULTS)}, " if toxic else " ") + sentence(NEUTRAL), "a"))
        labels.append((i + 1000, int(toxic)))
    return docs(rows + ODD), spark.createDataFrame(labels + [(1000, None), (None, 1)], "doc_id bigint, toxic int")


def test_toxic_texts_are_told_apart_on_unseen_rows(comments):
    docs, labels = comments
    model = toxicity.train(docs, labels.where("doc_id % 3 > 0 or doc_id is null"))
    scores = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    unseen = [r for r in labels.where("doc_id % 3 = 0 and toxic is not null").collect()]
    assert np.mean([scores[r.doc_id].predicted == r.toxic for r in unseen]) > 0.97
    assert all(0 <= r.score <= 1 for r in scores.values()) and scores[101].predicted == 0
    assert len(model[0]) < 2_000


def test_without_labels_nothing_is_toxic(docs, comments):
    model = toxicity.train(docs([]), comments[1])
    assert {r.score for r in toxicity.score(docs(ODD), model).collect()} == {0.0}
    assert toxicity.score(docs([]), model).count() == 0


# Invented languages: the first two are related, the third is not.
TONGUES = {"aa": ["kalo", "mirosa", "tenavi", "solaro"], "ab": ["kalu", "mirusa", "tenavu", "soluru"], "zz": ["schgrt", "pfwzk", "thrmbx", "gnkst"]}


def test_languages_are_told_apart_on_unseen_rows(spark):
    rows = [(i, sentence(TONGUES[k], 12), k) for i, k in enumerate(list(TONGUES) * 80)]
    table = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34 !", "aa"), (902, "", "zz"), (903, "kalo mirosa tenavi", None)], "doc_id bigint, text string, lang string")
    model = language.train(table.where("doc_id % 4 > 0"))
    assert model.families[0] == model.families[1] != model.families[2] and list(model.machines) == [(0, 1)]
    found = {r.doc_id: r for r in language.identify(table, model).collect()}
    assert np.mean([found[i].lang_pred == k for i, _, k in rows if i % 4 == 0]) > 0.97
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language.identify(table, language.train(table.where("false"))).collect()} == {"und"}


def test_loss_difference_equals_a_plain_recount(docs):
    rows = [(i, sentence(NEUTRAL[:12] if i % 2 else NEUTRAL[8:], 15), "ab"[i % 2]) for i in range(60)]
    table = docs(rows + ODD[1:4]).withColumn("good", F.lit(1))
    got = {r.doc_id: r for r in lm_scoring.cross_entropy_difference(table, table.where("source = 'b'").select("doc_id")).collect()}
    texts = {i: (t or "").split() for i, t, _ in rows + ODD[1:4]}
    vocabulary = len({w for t in texts.values() for w in t})

    def loss(doc, corpus):
        one, two, total = {}, {}, 0
        for i in corpus:
            if i != doc:
                total += len(texts[i])
                for a, b in zip([None, *texts[i]], texts[i]):
                    one[b] = one.get(b, 0) + 1
                    two[a, b] = two.get((a, b), 0) + (a is not None)
        out = 0.0
        for a, b in zip([None, *texts[doc]], texts[doc]):
            alone = (one.get(b, 0) + 0.1) / (total + 0.1 * vocabulary)
            pair, before = (two.get((a, b), 0), one.get(a, 0)) if a else (0, 0)
            out -= np.log((pair + 20 * alone) / (max(before, pair) + 20))
        return out / len(texts[doc])

    target = [i for i, _, s in rows + ODD[1:4] if s == "b"]
    rest = [i for i in texts if i not in target]
    for i in range(0, 60, 7):
        assert got[i].target_loss == pytest.approx(loss(i, target)) and got[i].background_loss == pytest.approx(loss(i, rest))
    assert got[101].score == 0 and np.mean([got[i].score < 0 for i in range(1, 60, 2)]) > 0.9
    assert lm_scoring.cross_entropy_difference(docs([]), docs([])).count() == 0
