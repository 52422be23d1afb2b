"""The whole pipeline, from raw documents to packed pieces."""

import random

import pytest

import corpus_pipeline
from odd_rows import ODD


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "and", "was"]) if i % 3 == 0 else f"{rng.choice('bdfgk')}{rng.randrange(5000)}a" for i in range(n))


@pytest.mark.parametrize("rows", [[], ODD], ids=["empty", "odd"])
def test_rows_that_tend_to_break_jobs(spark, docs, tmp_path, rows):
    docs(rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_good_documents_arrive_whole(spark, docs, tmp_path):
    rng = random.Random(4)
    rows = [(i, prose(rng, 120), "small" if i % 5 == 0 else "large") for i in range(60)]
    copies = [(100 + i, rows[i][1], "large") for i in range(1, 9)]
    docs(rows + copies + ODD + [(200, "buy now " * 80, "large")]).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    # The copies lose their passages, and one of the documents left empty stands for them all.
    assert set(pieces["doc_id"]) == {i for i, _, _ in rows} | {101} and pieces.loc[pieces["doc_id"] == 101, "doc_tokens"].tolist() == [1]
    once = pieces.drop_duplicates(["doc_id", "start", "length"])
    assert (once.groupby("doc_id")["doc_tokens"].nunique() == 1).all()
    assert pieces.groupby("sequence_id")["length"].sum().max() == 2048
