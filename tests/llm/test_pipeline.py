"""The corpus pipeline and the named corpus queries on small and odd tables."""

from __future__ import annotations

import random

import pytest
from costscope.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, bucket string"
PER_DOCUMENT = [queries.repeated_lines, queries.repeated_bytes, queries.repeated_passages, queries.similar_documents,
                queries.benchmark_passages, queries.toxicity_scores, queries.masked_token_counts]


def _write(spark, folder, documents, labels, benchmark) -> str:
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", PER_DOCUMENT, ids=[query.__name__ for query in PER_DOCUMENT])
def test_every_odd_document_gets_a_result(spark, odd_dir, query):
    ids = lambda df: sorted(row.doc_id for row in df.select("doc_id").collect() if row.doc_id is not None)
    assert ids(query(spark, odd_dir)) == ids(spark.read.parquet(f"{odd_dir}/documents.parquet"))
