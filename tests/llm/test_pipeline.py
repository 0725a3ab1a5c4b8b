"""The whole way from odd documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_odd_documents_pass_all_stages(docs, no_docs, spark, tmp_path):
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    no_docs.write.parquet(f"{tmp_path}/none/documents.parquet")
    rows = corpus_pipeline.run(spark, f"{tmp_path}/some").collect()
    assert {1, 8} <= {r.doc_id for r in rows} and 2 not in {r.doc_id for r in rows}  # 2 is a copy of 1
    assert all(len(r.ids) == r.length for r in rows)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
