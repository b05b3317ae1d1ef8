"""The pipeline over a test folder: each stage keeps columns and passes on what it kept."""

import corpus_pipeline
from popsynth.llm.jobs import table


def test_stages_hand_on_documents(spark, medium_dir):
    docs = table(spark, medium_dir, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, medium_dir), "test")
        assert docs.columns == columns
        assert 0 < docs.count() <= left, name
        left = docs.count()
    packed = corpus_pipeline.run(spark, medium_dir)
    assert packed.select("doc_id").distinct().count() == left
