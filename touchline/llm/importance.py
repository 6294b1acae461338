"""Draw the documents that look most like a target collection, by importance of their word n-grams.

Every n-gram falls in one of a fixed number of buckets. A bucket's gain is the
logarithm of how much more frequent it is in the target than in the corpus, and
a document's weight is the sum of its n-grams' gains. Gumbel noise, fixed by a
seed and the document's id, turns the ranking by weight into a draw without
replacement.

N-grams repeat a lot within a batch of texts, so each batch interns them in an
open-addressed table of NumPy arrays: an n-gram's bytes are read for its bucket
only once, and all its occurrences share the slot that holds it.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.text_bytes import as_bytes, map_texts, slices, spans_of
from touchline.session import checkpoint_ready

MOST_WORDS = 1
BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
DRAWN_PERCENT = 10

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = bytes(k + 32 if 65 <= k <= 90 else k for k in range(256))
# Words up to this length are compared eight bytes at a time for all occurrences at once, longer ones singly.
_SHORT = 64


def text_grams(column: pa.Array, most_words: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of 1 to ``most_words`` lower-cased words.

    Returns the words of all texts joined by single spaces, start, end and row
    of each n-gram in them, and the number of words of each row.
    """
    data, offsets = as_bytes(column)
    starts, ends, rows = spans_of(data, offsets, _LETTERS)
    plain = data.tobytes().translate(_LOWER)
    joined = b" ".join([plain[a:b] for a, b in zip(starts.tolist(), ends.tolist())])
    sizes = ends - starts
    begin = np.cumsum(sizes + 1) - sizes - 1
    end = begin + sizes
    spans = []
    for k in range(most_words):
        first = np.flatnonzero(rows[k:] == rows[: len(rows) - k])
        spans.append((begin[first], end[first + k], rows[first]))
    return joined, *(np.concatenate(x) for x in zip(*spans)), np.bincount(rows, minlength=len(column))


def _equal(text: bytes, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Whether the spans of ``size`` bytes at ``a`` and ``b`` hold the same bytes."""
    padded = np.frombuffer(text + bytes(8), np.uint8)
    eights = np.ndarray(len(padded) - 7, np.uint64, padded, strides=(1,))
    same = np.ones(len(a), bool)
    left = np.flatnonzero(a != b)
    for at in range(0, _SHORT, 8):
        left = left[size[left] > at]
        if not len(left):
            break
        spare = np.maximum(0, at + 8 - size[left]).astype(np.uint64) * np.uint64(8)
        # Bytes are in little-endian order: those past the end are the highest.
        apart = ((eights[a[left] + at] ^ eights[b[left] + at]) << spare) != 0
        same[left[apart]] = False
        left = left[~apart]
    for k in left[size[left] > _SHORT].tolist():
        same[k] = text[a[k] : a[k] + size[k]] == text[b[k] : b[k] + size[k]]
    return same


class GramTable:
    """The n-grams of one batch, each in a slot of its own with its ``bucket`` and its ``count``.

    ``slots`` holds the slot of every occurrence. A slot is found from the
    n-gram's hash by linear probing, all occurrences at a time; where hashes
    agree, the bytes are compared.
    """

    def __init__(self, text: bytes, starts: np.ndarray, ends: np.ndarray, buckets: int):
        keys = np.fromiter((xxhash.xxh64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())), np.uint64, len(starts))
        capacity = 1 << max(4, (2 * len(starts)).bit_length())
        holder = np.full(capacity, -1)
        self.slots = (keys & np.uint64(capacity - 1)).astype(np.int64)
        sizes = ends - starts
        left = np.arange(len(starts))
        while len(left):
            slot = self.slots[left]
            free = holder[slot] < 0
            # Where several occurrences claim a free slot, one of them gets it and the others compare with it.
            holder[slot[free]] = left[free]
            owner = holder[slot]
            match = (keys[owner] == keys[left]) & (sizes[owner] == sizes[left])
            alike = np.flatnonzero(match)
            match[alike] = _equal(text, starts[owner[alike]], starts[left[alike]], sizes[left[alike]])
            left = left[~match]
            self.slots[left] = (self.slots[left] + 1) & (capacity - 1)
        used = np.flatnonzero(holder >= 0)
        first = holder[used]
        spans = zip(starts[first].tolist(), ends[first].tolist())
        self.bucket = np.zeros(capacity, np.int64)
        self.bucket[used] = np.fromiter((zlib.crc32(text[a:b]) % buckets for a, b in spans), np.int64, len(used))
        self.count = np.bincount(self.slots, minlength=capacity)


def bucket_counts(texts: DataFrame, most_words: int = MOST_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of the column ``text`` fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for part in slices(batches, "text"):
            text, starts, ends, _, _ = text_grams(part["text"], most_words)
            table = GramTable(text, starts, ends, buckets)
            np.add.at(held, table.bucket, table.count)
        used = np.flatnonzero(held)
        yield pa.record_batch({"bucket": used, "n": held[used]})

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's frequency in the target over that in the corpus, one added to each count."""
    buckets = len(corpus)
    s_all, t_all = float(corpus.sum() + buckets), float(target.sum() + buckets)
    pairs = zip(corpus.tolist(), target.tolist())
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in pairs], np.int64)


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel value that depends on the seed and the id alone (no id: an empty one)."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def importance_scores(docs: DataFrame, gains: np.ndarray, most_words: int = MOST_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def build():
        held = shared.value

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            text, starts, ends, rows, words = text_grams(part["text"], most_words)
            table = GramTable(text, starts, ends, len(held))
            weight = np.zeros(part.num_rows, np.int64)
            np.add.at(weight, rows, held[table.bucket][table.slots])
            noise = np.array([gumbel_noise(k, seed) for k in part["doc_id"].to_pylist()], np.int64)
            features = np.bincount(rows, minlength=part.num_rows)
            return pa.record_batch(
                {"doc_id": part["doc_id"], "n_words": words, "n_features": features, "weight": weight, "score": weight + noise}
            )

        return work

    return map_texts(docs, ["doc_id", "text"], build, "doc_id long, n_words long, n_features long, weight long, score long")


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = DRAWN_PERCENT,
    min_words: int = MIN_WORDS,
    most_words: int = MOST_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, by similarity to ``target``.

    Returns every row of ``docs`` as ``doc_id``, ``n_features``, ``weight``,
    ``score`` and ``rank``, which counts the drawn from 1 in order of falling
    score, ties to the smaller id, and is null for the rest. Null and empty
    texts have no features and weight 0, and an empty target only ranks by how
    rare a document's words are. Repeated rows are drawn each; rows without an
    id come last among ties. Other columns of both tables are ignored.
    """
    checkpoint_ready(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, most_words, buckets), bucket_counts(target, most_words, buckets))
    scored = importance_scores(docs, gains, most_words, seed).withColumn("able", F.col("n_words") >= min_words)
    order = [F.desc("able"), F.desc("score"), F.asc_nulls_last("doc_id")]
    # The parts of a range partition follow each other, so a row's rank is its place in its part after all earlier parts.
    placed = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33).alias("part")
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("rows"), F.count_if("able").alias("able_rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    sizes = sizes.select(
        F.col("part").alias("of"), F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"), F.sum("able_rows").over(whole).alias("able_all")
    )
    rank = F.col("earlier") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    drawn = F.col("able") & (rank <= F.floor(percent * F.col("able_all") / 100))
    return placed.join(sizes, part == F.col("of")).select("doc_id", "n_features", "weight", "score", F.when(drawn, rank).alias("rank"))


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw towards the benchmark's texts."""
    return draw_like_target(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
