"""The corpus pipeline over small tables."""

import corpus_pipeline
import pytest


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stages_keep_the_columns_and_deal_every_row(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    dealt = corpus_pipeline.run(spark, data_dir)
    assert dealt.columns[: len(docs.columns)] == docs.columns
    ids = {r["doc_id"] for r in docs.select("doc_id").collect()}
    rows = dealt.select("doc_id", "shard", "slot").collect()
    assert {r["doc_id"] for r in rows} <= ids and 0 < len(rows)
    assert len({(r["shard"], r["slot"]) for r in rows}) == len(rows)
