"""Severity of toxic language by cumulative-link ordinal regression on sparse word features.

One weight vector scores a text, and ordered thresholds cut that score into
grades: the chance of a grade above ``k`` is ``sigmoid(score - threshold[k])``.
All thresholds share the weights, so a few examples of a severe grade still
profit from the milder ones. The result is the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.text_bytes import as_bytes, map_texts, mix, prefix_hash, span_hash, spans_of

FEATURE_BITS = 20
# Beside whole words, their beginnings of these lengths in bytes are features: inflected and compound words share them.
PREFIX_BYTES = (5, 6, 7, 8, 9)
# Bound of the labelled sample that the model is fitted on: whole texts of each grade.
SAMPLE_TEXTS = 1500
# Features of fewer sampled texts teach nothing.
MIN_TEXTS = 5

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass(frozen=True)
class SeverityModel:
    """Weight of each word bucket and ascending thresholds between ``len(thresholds) + 1`` grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, one column for each."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def text_features(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value of the sparse features of each text, ordered by row.

    A value is the square root of how many of a hundred words have the
    feature. With ``wanted``, only buckets marked there are returned.
    """
    data, offsets = as_bytes(column)
    starts, ends, rows = spans_of(data, offsets, _WORD)
    words = np.bincount(rows, minlength=len(column))
    prefix = prefix_hash(data, lower=True)
    pairs = []
    for size in (0, *PREFIX_BYTES):
        held = ends - starts > size
        hashes = span_hash(prefix, starts[held], starts[held] + size if size else ends[held])
        buckets = (mix(hashes + np.uint64(size)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
        pair = rows[held] << FEATURE_BITS | buckets
        pairs.append(pair if wanted is None else pair[wanted[buckets]])
    pairs, counts = np.unique(np.concatenate(pairs), return_counts=True)
    rows = pairs >> FEATURE_BITS
    # Twenty words more keep one word of a very short text from weighing all.
    return rows, pairs & ((1 << FEATURE_BITS) - 1), np.sqrt(np.minimum(100 * counts / (words[rows] + 20), 10))


def fit(
    rows: np.ndarray, buckets: np.ndarray, values: np.ndarray, grades: np.ndarray, steps: int = 300, penalty: float = 1e-3
) -> SeverityModel:
    """Fit weights and thresholds to ``grades`` (0, 1, ...) by penalised likelihood.

    Adaptive gradient steps, each followed by shrinking the weights towards
    zero, leave only the features that tell grades apart.
    """
    table, n, levels = np.zeros(1 << FEATURE_BITS), len(grades), int(grades.max(initial=0))
    if not levels:
        return SeverityModel(table, np.zeros(0))
    held = (np.bincount(buckets, minlength=len(table)) >= MIN_TEXTS)[buckets]
    rows, values = rows[held], values[held]
    used, feature = np.unique(buckets[held], return_inverse=True)
    reached = np.clip((grades[:, None] > np.arange(levels)).mean(axis=0), 1e-3, 1 - 1e-3)
    start = np.log(1 - reached) - np.log(reached)
    # The first threshold and the logarithms of the gaps, so that thresholds stay in order.
    cuts = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-2))])
    weights, seen, cuts_seen = np.zeros(len(used)), np.full(len(used), 1e-8), np.full(levels, 1e-8)
    at = np.arange(n)
    for _ in range(steps):
        scores = np.bincount(rows, weights[feature] * values, minlength=n)
        above = np.hstack([np.ones((n, 1)), _sigmoid(scores[:, None] - _thresholds(cuts)), np.zeros((n, 1))])
        slope = above * (1 - above)
        chance = np.maximum(above[at, grades] - above[at, grades + 1], 1e-12)
        lower, upper = slope[at, grades] / chance / n, slope[at, grades + 1] / chance / n
        by_threshold = np.bincount(grades, lower, levels + 1)[1:] - np.bincount(grades, upper, levels + 1)[:-1]
        by_cut = np.cumsum(by_threshold[::-1])[::-1] * np.concatenate([[1.0], np.exp(cuts[1:])])
        by_weight = np.bincount(feature, (upper - lower)[rows] * values, minlength=len(used))
        seen += by_weight**2
        cuts_seen += by_cut**2
        step = 0.5 / np.sqrt(seen)
        weights -= step * by_weight
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        cuts = cuts - 0.5 / np.sqrt(cuts_seen) * by_cut
    table[used] = weights
    return SeverityModel(table, _thresholds(cuts))


def _thresholds(cuts: np.ndarray) -> np.ndarray:
    return cuts[0] + np.concatenate([[0.0], np.cumsum(np.exp(cuts[1:]))])


def fit_severity(docs: DataFrame, grades: DataFrame, texts: int = SAMPLE_TEXTS) -> SeverityModel:
    """Fit on about ``texts`` documents of each grade, drawn by a hash of ``doc_id``.

    ``grades`` has ``doc_id`` and ``grade`` (0 for harmless, then 1, 2, ...).
    Rows without either are left out; with fewer than two grades every
    severity is 0.
    """
    usable = grades.where("doc_id IS NOT NULL AND grade >= 0").select("doc_id", F.col("grade").cast("int").alias("grade"))
    counts = {r["grade"]: r["count"] for r in usable.groupBy("grade").count().collect()}
    if not counts:
        return SeverityModel(np.zeros(1 << FEATURE_BITS), np.zeros(0))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts / n))]), F.col("grade"))
    # The draw is bounded, so only it is sent around and the texts stay where they are.
    drawn = usable.where(draw < share).limit(2 * texts * len(counts))
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")

    def build():
        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            rows, buckets, values = text_features(part["text"])
            cuts = np.searchsorted(rows, np.arange(len(part) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (buckets.astype(np.int32), values.astype(np.float32))]
            return pa.record_batch({"grade": part["grade"], "buckets": lists[0], "parts": lists[1]})

        return work

    found = map_texts(sample, ["grade", "text"], build, "grade int, buckets array<int>, parts array<float>")
    held = found.toArrow()
    buckets, parts = held["buckets"].combine_chunks(), held["parts"].combine_chunks()
    sizes = np.diff(buckets.offsets.to_numpy())
    return fit(np.repeat(np.arange(len(sizes)), sizes), buckets.flatten().to_numpy(), parts.flatten().to_numpy(), held["grade"].to_numpy())


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, ``severity`` (the expected grade) and ``toxic`` (severity of 0.5 or more) of every row of ``docs``.

    Whole texts are read. A null or empty text has no words and severity 0.
    Repeated rows are scored each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def build():
        wanted = shared.value.weights != 0

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            rows, buckets, values = text_features(part["text"], wanted)
            scores = np.bincount(rows, shared.value.weights[buckets] * values, minlength=len(part))
            severity = shared.value.above(scores).sum(axis=1)
            severity[np.diff(as_bytes(part["text"])[1]) == 0] = 0.0
            return pa.record_batch({"doc_id": part["doc_id"], "severity": severity, "toxic": severity >= 0.5})

        return work

    return map_texts(docs, ["doc_id", "text"], build, "doc_id long, severity double, toxic boolean")


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document; ``labels`` grades documents as harmless (0) or toxic (1)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_severity(docs, fit_severity(docs, labels.select("doc_id", F.col("toxic").alias("grade"))))
