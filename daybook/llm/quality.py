"""Quality rules: a table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANK = r"[ \t-\r]"
WORD = r"[^ \t-\r]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Common function words of English, French, German and Spanish, then of Italian, Portuguese, Dutch, Swedish, Danish and Norwegian, Polish,
# Czech, Romanian, Hungarian, Finnish, Turkish and Indonesian.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au avec ce dans de des du elle en est et il la le les ou par pas pour que qui sur un une "
    "auf das dem den der die ein eine er es ist mit nicht sich sie und von zu im für "
    "con del el las los no o para por se su una y lo "
    "al anche che come da della delle di gli ha i nel non più questo sono "
    "ao como da dos e em mais mas na não os pela são uma um "
    "aan dat een en er het niet op te van voor wordt zijn "
    "att av det den ett för han inte och om på som är af at ikke jeg og til ved "
    "ale czy do i jest jak na nie po się to w z że "
    "být je jako na se pro že ve "
    "ca cu este în mai nu și sau din pe "
    "az egy és hogy nem van volt "
    "että hän ja joka mutta oli on ovat "
    "bir bu da de gibi için ile ve çok "
    "dan dengan di ini itu tidak untuk yang"
).split()
# Letters of other scripts than Latin: there the list above says nothing.
OTHER_LETTERS = r"[\p{L}&&[^\x00-\u024F]]"


class Rule(NamedTuple):
    """A text passes when ``low <= measure <= high``; ``None`` leaves a side open."""

    name: str
    measure: str
    low: float | None
    high: float | None


# Ratios are per word, except those of lines. Prose in the languages above keeps well inside them, and so does text in other scripts, whose letters
# count as if they were stop words.
RULES = (
    Rule("word_length", "word_chars / n_words", 2.0, 20.0),
    Rule("symbols", "n_symbols / n_words", None, 0.25),
    Rule("exclamations", "n_exclamations / n_words", None, 0.3),
    Rule("stop_words", "(n_stop_words + n_other_letters + 1) / n_words", 0.02, None),
    Rule("repeated_lines", "n_dup_lines / n_lines", None, 0.5),
)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also when the body uses it in a lambda."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """How many words lie in a five-word window that the text holds more than once.

    Windows are compared by 64-bit hashes. Sorting them with their positions
    puts equal ones side by side, so the work is n log n for any text.
    """

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0).cast("bigint"), lambda total, x: total + x)

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twins = lambda s: F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))
        return _let(placed, lambda s: _let(F.sort_array(F.transform(twins(s), lambda x: x["i"])), covered))

    def windows(hashes: Column) -> Column:
        whole = F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(whole, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))

    none = F.lit(0).cast("bigint")
    count = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), repeated(w)).otherwise(none)
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(windows(h), count))


def measures(text: Column) -> Column:
    """A struct of counts of one text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    long = lambda c: c.cast("bigint")

    def of_lines(lines: Column) -> Column:
        return F.struct(long(F.size(lines)).alias("n_lines"), long(F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    def of_words(words: Column) -> Column:
        return F.struct(
            long(F.size(words)).alias("n_words"),
            long(F.length(F.array_join(words, ""))).alias("word_chars"),
            long(F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS)))).alias("n_stop_words"),
            _repeat_words(words).alias("n_repeat_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return F.struct(
        _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of_words).alias("words"),
        _let(lines, of_lines).alias("lines"),
        long(F.regexp_count(text, F.lit(SYMBOLS))).alias("n_symbols"),
        long(F.regexp_count(text, F.lit("!"))).alias("n_exclamations"),
        long(F.regexp_count(text, F.lit(OTHER_LETTERS))).alias("n_other_letters"),
    )


def _passes(rule: Rule) -> Column:
    value = F.expr("try_divide({}, {})".format(*rule.measure.split(" / ")))
    checks = [value >= rule.low] if rule.low is not None else []
    checks += [value <= rule.high] if rule.high is not None else []
    return F.coalesce(reduce(lambda a, b: a & b, checks), F.lit(False))


def quality_verdicts(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every text and judge it by the threshold table.

    Returns per input row ``doc_id``, the counts, ``base_failed`` (under ten words, or more than
    a fifth of the words in repeated five-word windows), ``failed_rules`` and ``kept``. Null
    and blank texts have zero counts and fail. Repeated rows give repeated results, rows with a
    null id are judged like others, and other columns are ignored.
    """
    m = docs.select(F.col(id_col).alias("doc_id"), measures(F.col(text_col)).alias("m"))
    flat = m.select("doc_id", "m.words.*", "m.lines.*", "m.n_symbols", "m.n_exclamations", "m.n_other_letters")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    failed = F.filter(F.array(*[F.when(~_passes(r), F.lit(r.name)) for r in rules]), lambda name: name.isNotNull())
    return flat.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base.alias("base_failed"), (~base & (F.size(failed) == 0)).alias("kept"),
        failed.alias("failed_rules"), "n_lines", "n_stop_words", "n_exclamations", "n_other_letters",
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with all their columns; one pass over the texts, no shuffle."""
    packed = docs.select(F.struct("*").alias("row"))
    judged = packed.select("row", measures(F.col("row.text")).alias("m")).select("row", "m.words.*", "m.lines.*", "m.n_symbols", "m.n_exclamations", "m.n_other_letters")
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.where(~base & reduce(lambda a, b: a & b, [_passes(r) for r in rules])).select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every text of ``documents``."""
    return quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
