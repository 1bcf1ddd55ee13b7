"""The corpus pipeline on the given tables and on odd rows."""

from __future__ import annotations

import corpus_pipeline
from eventide.sources.tables import read_table


def test_stages_keep_the_columns_and_good_documents(spark, data_root, tokenizer_dir):
    folder = f"{data_root}/sf0.01"
    raw = docs = read_table(spark, folder, "documents")
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.schema == raw.schema
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    good = {i for i, quality in labels.items() if quality == 1}
    assert len(kept["quality"] & good) >= 0.98 * len(good)
    assert len(kept["quality"]) < len(kept["language_id"]) <= 1000
    assert len(kept["near_dedup"]) < len(kept["exact_dedup"]) < len(kept["quality"])
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == kept["near_dedup"]


def test_stages_take_odd_and_empty_tables(spark, data_root, odd_docs, tokenizer_dir):
    for docs in (odd_docs, odd_docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, docs, f"{data_root}/odd")
            assert left.schema == odd_docs.schema
            assert left.count() <= docs.count()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_root}/odd").where("piece = 0").count() == docs.count()
