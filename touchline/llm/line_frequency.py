"""Quality rules that look at a document's own words and at lines its host repeats everywhere.

A document fails at once when it is very short or repeats its own eight-word
windows. For the others, every line is normalised and hashed, and the distinct
documents of the same host that hold it are counted. Lines of too many
documents (menus, notices, footers) are removed, and a document that is left
with too little of its text is rejected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.text_bytes import WORD_BYTES, as_bytes, map_texts, mix, prefix_hash, span_hash, spans_of
from touchline.session import checkpoint_ready

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
# A line is boilerplate when more documents of its host than this hold it.
MAX_LINE_DOCUMENTS = 100
# A document needs this share of its words on other lines.
MIN_WORDS_LEFT = 0.5

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_NOT_NEWLINE = np.ones(256, bool)
_NOT_NEWLINE[10] = False
_STEP = np.uint64(0xD6E8FEB86659FD93)

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "lines array<long>, line_words array<int>"
)


def _of_rows(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within a row."""
    return mix(hashes + mix(rows.astype(np.uint64) + np.uint64(1)))


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks every key that occurs twice or more, the first included."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def measure(part: pa.RecordBatch) -> dict[str, object]:
    """The word, symbol and repetition counts of each text of a slice, and its distinct normalised lines."""
    n = len(part)
    data, offsets = as_bytes(part["text"])
    starts, ends, row = spans_of(data, offsets, WORD_BYTES)
    prefix = prefix_hash(data)
    words = span_hash(prefix_hash(data, lower=True), starts, ends)

    def per_row(marks: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])

    exact = span_hash(prefix, starts, ends)
    count = max(0, len(exact) - WINDOW_WORDS + 1)
    window = np.zeros(count, np.uint64)
    for k in range(WINDOW_WORDS):
        window = window * _STEP + exact[k : k + count]
    inside = np.flatnonzero(row[:count] == row[WINDOW_WORDS - 1 :]) if count else np.zeros(0, int)
    again = inside[_repeats(_of_rows(row[inside], window[inside]))]
    cover = np.zeros(len(exact) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW_WORDS, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    line_starts, line_ends, line_row = spans_of(data, offsets, _NOT_NEWLINE)
    first_word, past_word = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    held = past_word > first_word
    line_starts, line_ends, line_row = line_starts[held], line_ends[held], line_row[held]
    first_word, past_word = first_word[held], past_word[held]
    raw = _of_rows(line_row, span_hash(prefix, line_starts, line_ends))
    new_lines = np.bincount(line_row[np.unique(raw, return_index=True)[1]], minlength=n)

    # A normalised line is its lower-case words in order, whatever stands between them.
    order = np.arange(len(words)) - np.repeat(first_word, past_word - first_word)
    spread = np.concatenate([[np.uint64(0)], np.cumsum(mix(words + order.astype(np.uint64) * _STEP), dtype=np.uint64)])
    line = mix(spread[past_word] - spread[first_word])
    _, example, which = np.unique(_of_rows(line_row, line), return_index=True, return_inverse=True)
    line_words = np.bincount(which, past_word - first_word, minlength=len(example)).astype(np.int32)
    in_order = np.argsort(example)
    distinct, line_words = example[in_order], line_words[in_order]
    cuts = np.searchsorted(line_row[distinct], np.arange(n + 1)).astype(np.int32)
    return {
        "n_words": np.bincount(row, minlength=n),
        "word_chars": per_row(WORD_BYTES[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": per_row(SYMBOLS[data]),
        "n_dup_lines": np.bincount(line_row, minlength=n) - new_lines,
        "n_repeat_words": np.bincount(row, repeated, minlength=n).astype(np.int64),
        "lines": pa.ListArray.from_arrays(cuts, pa.array(line[distinct].view(np.int64))),
        "line_words": pa.ListArray.from_arrays(cuts, pa.array(line_words)),
    }


def judge_documents(
    docs: DataFrame, host: str = "source", max_documents: int = MAX_LINE_DOCUMENTS, min_left: float = MIN_WORDS_LEFT
) -> DataFrame:
    """Counts and verdict of every row of ``docs``.

    ``words_removed`` are the words on lines that more than ``max_documents``
    documents of the same host hold. ``kept`` is false when the base rules
    fail or when less than ``min_left`` of the words are left. A null text has
    no words and fails. Rows without a host count as one host, and repeated
    rows count each. Other columns are ignored.
    """
    checkpoint_ready(docs.sparkSession)

    def build():
        return lambda part: pa.record_batch({"doc_id": part["doc_id"], "host": part["host"], **measure(part)})

    named = docs.select("doc_id", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), "text")
    measured = map_texts(named, ["doc_id", "host", "text"], build, f"doc_id long, host string, {MEASURES}")
    # The row number must not change when a lost task runs again, so it is stored.
    measured = measured.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    lines = measured.select("row", "host", F.explode(F.arrays_zip("lines", "line_words")).alias("line"))
    lines = lines.select("row", "host", F.col("line.lines").alias("hash"), F.col("line.line_words").alias("words"))
    common = lines.groupBy("host", "hash").count().where(F.col("count") > max_documents).drop("count")
    removed = lines.join(common, ["host", "hash"]).groupBy("row").agg(F.sum("words").alias("removed"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        measured.drop("host", "lines", "line_words")
        .join(removed, "row", "left")
        .withColumn("words_removed", F.coalesce("removed", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("n_words") - F.col("words_removed") >= min_left * F.col("n_words")))
        .drop("row", "removed")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document, with its source as the host."""
    judged = judge_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "words_removed"
    )
