"""The whole preparation on the sample corpus and on the tables with odd rows."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stages_keep_the_columns_and_take_effect(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, path).checkpoint()
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 2
    assert counts[1] > 0.97 * counts[0] and counts[2] < counts[1] and counts[4] < counts[3]


def test_run_returns_the_mixed_documents(spark, data_root):
    mixed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert {"doc_id", "text", "source", "mix_block", "mix_order"} <= set(mixed.columns)
    assert mixed.count() > 100 and mixed.where("text IS NULL OR text = ''").count() == 0
