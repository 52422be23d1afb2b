"""Remove line runs that repeat across or within documents, by a suffix array of lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.joins import join_split
from daybook.session import cut_lineage

WORD = r"[^ \t-\r]+"
DOC = ("doc_id", "sign")
NO_ID = -(2**63)


def _id(column: str) -> Column:
    """The id, with null as the smallest BIGINT, so that it joins and sorts first."""
    return F.coalesce(F.col(column).cast("bigint"), F.lit(NO_ID))


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with words: their place ``pos`` among these, line number, two hashes and word count."""
    lines = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(
            i.alias("line"), F.xxhash64(line).alias("h1"), F.xxhash64(F.lit(1), line).alias("h2"),
            F.regexp_count(line, F.lit(WORD)).alias("words"),
        ),
    )
    rows = docs.select(_id("doc_id").alias("doc_id"), F.xxhash64("text").alias("sign"), "text").dropDuplicates(list(DOC))
    return rows.select(*DOC, F.posexplode(F.filter(lines, lambda x: x["words"] > 0)).alias("pos", "x")).select(*DOC, "pos", "x.*")


def _ranked(keys: DataFrame, by: list[str]) -> DataFrame:
    """Number the keys found more than once in sorted order: equal keys share a rank, order is kept.

    Keys are counted before they are sorted, so a frequent one is a single row.
    """
    repeated = keys.groupBy(*by).count().where("count > 1").select(*by)
    return repeated.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("rank", F.monotonically_increasing_id())


def suffix_ranks(lines: DataFrame, depth: int) -> tuple[DataFrame, int]:
    """Suffix array over line sequences, by prefix doubling.

    ``r0`` ranks each repeated line, and ``r{j+1}`` ranks the suffix by its first ``2 ** (j + 1)``
    lines, from the pair of ranks half that length apart. A rank is null where the
    prefix runs past the document or occurs only once: no longer prefix can repeat
    there, so such suffixes drop out of later rounds. Suffixes of equal rank form
    the interval of the array whose common prefix has at least that length.
    Returns the suffixes with a repeated first line and the last round's number.
    """
    first = _ranked(lines, ["h1", "h2"]).withColumnsRenamed({"h2": "other", "rank": "r0"})
    suffixes = cut_lineage(join_split(lines, first, "h1").where("h2 = other").drop("h1", "h2", "other"))
    level = 0
    while 2 ** (level + 1) <= depth:
        step = 2**level
        ahead = suffixes.where(f"r{level} is not null").select(*DOC, (F.col("pos") - step).alias("pos"), F.col(f"r{level}").alias("next"))
        pairs = suffixes.where(f"r{level} is not null").select(*DOC, "pos", F.col(f"r{level}").alias("head")).join(ahead, [*DOC, "pos"])
        pairs = cut_lineage(pairs)
        ranks = _ranked(pairs, ["head", "next"]).withColumnsRenamed({"next": "tail", "rank": f"r{level + 1}"})
        longer = join_split(pairs, ranks, "head").where("next = tail").select(*DOC, "pos", f"r{level + 1}")
        suffixes = cut_lineage(suffixes.join(longer, [*DOC, "pos"], "left"))
        level += 1
        if suffixes.where(f"r{level} is not null").isEmpty():
            break
    return suffixes, level


def _runs(min_words: int, levels: int):
    """Shortest runs of at least ``min_words`` words that start or end at each repeated line."""
    columns = ["doc_id", "sign", "start", "size", "first_line", "last_line", "left", "right"]

    def of(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        words, pos = rows["words"].to_numpy(), rows["pos"].to_numpy()
        doc = rows[["doc_id", "sign"]].to_numpy()
        breaks = np.r_[True, (doc[1:] != doc[:-1]).any(axis=1) | (pos[1:] != pos[:-1] + 1)]
        segment = np.cumsum(breaks)
        total = np.r_[0, np.cumsum(words)]
        at = np.arange(len(rows))
        end = np.searchsorted(total, total[at] + min_words) - 1
        begin = np.searchsorted(total, total[at + 1] - min_words, side="right") - 1
        runs = np.unique(np.r_[np.c_[at, end], np.c_[begin, at]], axis=0)
        runs = runs[(runs[:, 0] >= 0) & (runs[:, 1] < len(rows))]
        a, b = runs[segment[runs[:, 0]] == segment[runs[:, 1]]].T
        size = b - a + 1
        level = np.frexp(size)[1] - 1
        ranks = rows[[f"r{j}" for j in range(levels + 1)]].to_numpy()
        known = level <= levels
        a, b, size, level = a[known], b[known], size[known], level[known]
        left, right = ranks[a, level], ranks[b + 1 - 2**level, level]
        out = rows.loc[a, ["doc_id", "sign"]].reset_index(drop=True)
        line = rows["line"].to_numpy()
        out = out.assign(start=pos[a], size=size, first_line=line[a], last_line=line[b], left=left, right=right)
        return out[(left >= 0) & (right >= 0)][columns]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows.empty:
                continue
            last = rows.iloc[-1]
            open_doc = (rows["sign"] == last["sign"]) & (rows["doc_id"] == last["doc_id"])
            held = rows[open_doc]
            if not open_doc.all():
                yield of(rows[~open_doc])
        if held is not None and len(held):
            yield of(held)

    return run


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Later copies of repeated line runs: ``doc_id, sign, first_line, last_line``.

    ``sign`` is a hash of the text, and a null id comes out as the smallest BIGINT.


    A run counts when it has at least ``min_words`` words and the same lines stand earlier, in the
    order of ``doc_id`` and then of lines. Every such run is the union of its shortest sub-runs that still have
    ``min_words`` words, and these have at most ``min_words`` lines. So the suffix array is needed to that depth only,
    however long the copied passages are; overlapping sub-runs make up the maximal runs again.
    """
    suffixes, level = suffix_ranks(_lines(docs), min_words)
    known = suffixes.fillna(-1, [f"r{j}" for j in range(level + 1)])
    sorted_rows = known.repartition(*DOC).sortWithinPartitions(*DOC, "pos")
    runs = cut_lineage(sorted_rows.mapInPandas(
        _runs(min_words, level),
        "doc_id bigint, sign bigint, start int, size int, first_line int, last_line int, left bigint, right bigint",
    ))
    place = F.struct(*DOC, "start")
    first = runs.groupBy("left", "right", "size").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = first.select("left", F.col("right").alias("right2"), F.col("size").alias("size2"), "first")
    copies = join_split(runs, first, "left").where("right = right2 and size = size2")
    return copies.where(place > F.col("first")).select(*DOC, "first_line", "last_line")


def _merged(runs: DataFrame) -> DataFrame:
    """Runs that overlap or touch as one, so that no line of a document is listed twice."""
    longest = runs.groupBy(*DOC, "first_line").agg(F.max("last_line").alias("last_line"))
    order = Window.partitionBy(*DOC).orderBy("first_line")
    reached = F.max("last_line").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first_line") <= reached + 1, 0).otherwise(1)
    numbered = longest.withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
    return numbered.groupBy(*DOC, "run").agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")).drop("run")


def remove_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete later copies of repeated line runs from ``text``, leaving every other column as it is.

    The first copy, in the order of ``doc_id`` and lines, stays; so do runs under ``min_words`` words, such as common
    headings. Lines without words don't count, and go when the run around them goes. A document may be left with an empty text.
    Rows with equal id and text count as one document and get the same result; a null id sorts
    first; null texts stay null. Adds ``removed_lines``, replacing a column of that name.
    """
    gone = F.flatten(F.collect_list(F.sequence("first_line", "last_line")))
    cuts = _merged(repeated_runs(docs, min_words)).groupBy(*DOC).agg(gone.alias("gone"))
    cuts = cuts.select(F.col("doc_id").alias("_cut_id"), F.col("sign").alias("_cut_sign"), "gone")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = rows.join(cuts, (_id("row.doc_id") == F.col("_cut_id")) & (F.xxhash64("row.text") == F.col("_cut_sign")), "left")
    lines = F.split("row.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    text = F.transform(F.array(lines), lambda all_lines: F.array_join(F.transform(left, lambda i: F.get(all_lines, i)), "\n"))[0]
    out = joined.select("row", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(text).alias("_text"), F.coalesce(F.size("gone"), F.lit(0)).alias("_removed"))
    columns = [F.col("_text").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_lines"]
    return out.select(*columns, F.greatest("_removed", F.lit(0)).alias("removed_lines"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``documents`` without the later copies of line runs of 50 words or more."""
    return remove_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
