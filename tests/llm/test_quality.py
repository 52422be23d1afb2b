import re
from collections import Counter

from daybook.llm.quality import keep_good, quality_verdicts
from odd_rows import ODD

PROSE = "The house on the hill was old and the garden behind it had grown wild since the summer of the storm"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_equal_a_plain_recount(docs):
    rows = ODD + [
        (1, PROSE, "a"), (2, f"{PROSE}\n{PROSE}\n\n{PROSE[:40]}", "a"), (3, "a b c d e a b c d e", "a"), (4, "a a a a a a", "a"),
        (5, "one two three four five six one two three four five x y z two three four five six", "b"), (6, "# * | <b> 100% 𝒳 é", "b"),
    ]
    got = sorted((tuple(r)[:6] for r in quality_verdicts(docs(rows)).collect()), key=str)
    assert got == sorted(((i, *plain_counts(t)) for i, t, _ in rows), key=str)


def test_prose_stays_and_junk_goes(docs):
    rows = [
        (1, PROSE, "a"), (2, "too short", "a"), (3, None, "a"), (4, " ".join(w + "***" for w in PROSE.split()), "a"),
        (5, " ".join(w + "!!" for w in PROSE.split()), "a"), (6, "buy " * 50, "a"), (7, " ".join(f"zq{i}" for i in range(60)), "a"), (8, " ".join(PROSE), "a"),
    ]
    verdicts = {r.doc_id: r for r in quality_verdicts(docs(rows)).collect()}
    assert [i for i, r in verdicts.items() if r.kept] == [1]
    assert "symbols" in verdicts[4].failed_rules and verdicts[7].failed_rules == ["stop_words"]
    assert verdicts[6].base_failed and verdicts[2].base_failed
    kept = keep_good(docs(rows))
    assert kept.collect() == docs(rows).where("doc_id = 1").collect()


def test_prose_in_other_languages_stays(docs):
    rows = [
        (1, "Старый дом стоял на холме, и сад за ним давно зарос травой, потому что никто не жил там с прошлого лета " * 2, "a"),
        (2, "La vecchia casa sulla collina era vuota e il giardino che la circonda non è più curato da quando sono partiti", "a"),
        (3, "Stary dom stał na wzgórzu, ale nikt w nim nie mieszkał i ogród się zapuścił po zimie, która była długa", "a"),
    ]
    texts = [(i, "".join(dict.fromkeys(t.partition("лета")[:2])) if i == 1 else t, s) for i, t, s in rows]
    assert sorted(r.doc_id for r in keep_good(docs(texts)).collect()) == [1, 2, 3]


def test_an_empty_table(docs):
    assert quality_verdicts(docs([])).count() == 0 and keep_good(docs([])).columns == docs([]).columns


def test_the_plan_is_one_projection(docs):
    plan = quality_verdicts(docs([(1, PROSE, "a")]).coalesce(1))._jdf.queryExecution().optimizedPlan().toString()
    assert "UDF" not in plan and "Aggregate" not in plan and "Join" not in plan
