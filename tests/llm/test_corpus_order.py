"""Packing keeps the order in which mixing deals out documents."""


import corpus_pipeline


def test_packing_follows_the_mixed_order(spark, tmp_path):
    rows = [(i, "small" if i % 6 == 0 else "large", f"document {i} " + "some plain words " * 40) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string")
    path = str(tmp_path / "mixed")
    corpus_pipeline.mixing(spark, docs, "").write.parquet(path)
    mixed = spark.read.parquet(path)
    stored = mixed.orderBy("_metadata.file_path", "_metadata.row_index").select("doc_id", "source").toPandas()
    pieces = corpus_pipeline.packing(spark, mixed, "").where("start = 0").orderBy("sequence_id", "offset").toPandas()
    assert len(stored) > stored["doc_id"].nunique() == 600
    for source in ("small", "large"):
        assert pieces.loc[pieces["source"] == source, "doc_id"].tolist() == stored.loc[stored["source"] == source, "doc_id"].tolist()
    assert (pieces["doc_id"] != pieces["doc_id"].shift()).all()
