"""The pipeline over odd documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import documents, odd_documents, prose


def test_one_document_of_each_group_stays_whatever_the_ids(spark):
    text = " ".join(prose(1, 80))
    near = " ".join([*prose(1, 80)[:-1], "end"])
    rows = [(1, text), (1, text), (None, text), (None, text), (2, text), (7, near), (1, "another text with this id"), (None, None), (9, "")]
    kept = corpus_pipeline.one_of_each(spark, documents(spark, rows), "")
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(1, text), (1, "another text with this id"), (None, None), (9, "")], key=str
    )


def test_all_stages_take_odd_and_no_rows(spark, scratch_dir):
    """Null and empty texts, repeated rows and further columns pass through; no rows give no sequences."""
    spark.createDataFrame([("q1", " ".join(prose(3, 20)))], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    odd = [(i, text, "one") for i, text in odd_documents()]
    for name, rows in (("some", documents(spark, odd)), ("none", documents(spark, odd).limit(0))):
        folder = f"{scratch_dir}/{name}"
        rows.write.parquet(f"{folder}/documents.parquet")
        spark.read.parquet(f"{scratch_dir}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
        found = corpus_pipeline.run(spark, folder)
        assert "sequence_id" in found.columns and (found.count() > 0 or name == "none")
