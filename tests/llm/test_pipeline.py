"""The corpus pipeline from documents to token ids, on the smallest tables."""

import corpus_pipeline
from paylens.llm.tables import read_documents


def test_every_stage_works_on_what_the_one_before_kept(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs = read_documents(spark, tables)
    columns, sizes = docs.columns, [docs.count()]
    for name, step in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stage(step(spark, docs, tables), name.replace(" ", "_"))
        sizes.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns, name
    assert sizes[0] > sizes[1] >= sizes[2] >= sizes[3] > 0 and sizes[4] == sizes[5]
    assert docs.columns == ["doc_id", "token_ids"] and docs.where("size(token_ids) = 0").isEmpty()
