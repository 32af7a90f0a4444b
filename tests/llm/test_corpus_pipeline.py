"""The corpus pipeline keeps clean documents and packs every one that is left."""

import corpus_pipeline
from conftest import data_root

from carestar.llm.queries import read_table


def test_pipeline(spark):
    folder = str(data_root() / "sf0.001")
    docs = read_table(spark, folder, "documents")
    pieces = corpus_pipeline.run(spark, folder)
    left = {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()}
    assert 0.6 * docs.count() < len(left) < docs.count()
    assert left <= {r["doc_id"] for r in docs.select("doc_id").collect()}
