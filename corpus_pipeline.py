"""Prepare a training corpus from raw documents, one written table after the other.

Documents whose language can't be told are dropped, one of each group of near
duplicates stays, passages that earlier documents hold are cut out, documents
with benchmark items are dropped, and the sources are mixed for training.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.llm import decontamination, language_id, mixing, repeats, simhash
from touchline.session import state_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("language_id", language_id.keep_identified),
    ("near_duplicates", simhash.keep_one_of_each),
    ("repeated_passages", repeats.without_repeats),
    ("decontamination", decontamination.drop_leaked),
    ("source_mixing", mixing.mixed_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``; each stage's table is written and read again."""
    folder = state_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
