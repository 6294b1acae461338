"""The ordinal model on made-up graded texts, and its accuracy on held-out labels."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from touchline.llm import toxicity


def graded_texts(n, seed):
    """Made up for the test: neutral words, with more invented rude words at higher grades."""
    rng = random.Random(seed)
    grades = [rng.randrange(4) for _ in range(n)]
    texts = [" ".join(rng.choices([f"plain{k}" for k in range(200)], k=60) + rng.choices(["gorbfle", "snarkwit"], k=3 * g)) for g in grades]
    return texts, np.array(grades)


def test_severity_follows_four_ordered_grades():
    texts, grades = graded_texts(800, 1)
    model = toxicity.fit(*toxicity.text_features(pa.array(texts)), grades)
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    texts, grades = graded_texts(200, 2)
    rows, buckets, values = toxicity.text_features(pa.array(texts))
    severity = model.above(np.bincount(rows, model.weights[buckets] * values, minlength=200)).sum(axis=1)
    assert np.abs(severity - grades).mean() < 0.35


def test_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").withColumnRenamed("toxic", "grade")
    model = toxicity.fit_severity(docs, labels.where("doc_id % 5 != 0"))
    found = toxicity.score_severity(docs, model).join(labels.where("doc_id % 5 = 0"), "doc_id")
    counts = {(r.toxic, r.grade): r["count"] for r in found.groupBy("toxic", "grade").count().collect()}
    assert counts[True, 1] >= 0.95 * (counts[True, 1] + counts.get((False, 1), 0))
    assert counts.get((True, 0), 0) <= 0.01 * counts[False, 0]


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (2, "word", None)], "doc_id long, text string, severity double")
    none = spark.createDataFrame([], "doc_id long, grade int")
    scored = toxicity.score_severity(docs, toxicity.fit_severity(docs, none))
    assert [(r.severity, r.toxic) for r in scored.collect()] == [(0.0, False)] * 3
    assert toxicity.score_severity(docs.where(F.lit(False)), toxicity.fit_severity(docs, none)).count() == 0
