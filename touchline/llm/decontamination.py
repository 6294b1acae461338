"""Find benchmark items that leaked into training texts.

The items form a BM25 index in blocks, and for every word the index knows its
highest weight in each block. Every passage of every text is a query. As in
block-max WAND, the frequent words that together can't reach a threshold are
left aside at first, blocks whose bound stays below their threshold are
skipped, and only the rest is scored. All items above their threshold are
retrieved and then verified: both the question and the answer must overlap
with the passage.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.text_bytes import as_bytes, map_texts, mix, prefix_hash, span_hash, spans_of

K1, B = 1.2, 0.75
# Blocks of an index. More blocks skip more items, and cost more to look through.
BLOCKS = 128
# An item is retrieved when a passage reaches this share of the score of the item itself.
MIN_SCORE = 0.5
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
# More items are indexed and searched in turns, so that an index stays small enough to send to every task.
INDEX_ITEMS = 50_000

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-case word of each text, and its row."""
    data, offsets = as_bytes(column)
    starts, ends, rows = spans_of(data, offsets, _WORD)
    return span_hash(prefix_hash(data, lower=True), starts, ends), rows


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges ``[first, last)`` and the range of each."""
    sizes = last - first
    owner = np.repeat(np.arange(len(first)), sizes)
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner], owner


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    found = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        found = mix(found + words[k : k + len(found)])
    return found


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's last sentence is its answer; an item of one sentence is all question."""
    parts = re.split(r"(?<=[.?!:])\s+|\n+", text.strip())
    return (text[: text.rindex(parts[-1])], parts[-1]) if len(parts) > 1 else (text, "")


class ItemIndex:
    """BM25 weights of benchmark items by word, with block maxima. Items without a word are left out."""

    def __init__(self, ids: list[int], texts: list[str]):
        held = [k for k, text in enumerate(texts) if len(_words(pa.array([text]))[0])]
        self.ids, texts = np.array([ids[k] for k in held], np.int64), [texts[k] for k in held]
        words, items = _words(pa.array(texts, pa.string()))
        lengths = np.bincount(items, minlength=len(texts))
        self.stride = int(lengths.max(initial=1))
        self.parts = []
        for text in texts:
            both = [_words(pa.array([part]))[0] for part in question_and_answer(text)]
            sizes = [max(1, min(SHINGLE_WORDS, len(part))) for part in both]
            self.parts.append([(size, np.unique(shingles(part, size))) for size, part in zip(sizes, both)])
        self.vocabulary, term = np.unique(words, return_inverse=True)
        pairs, counts = np.unique(term * max(1, len(texts)) + items, return_counts=True)
        self.post_item, post_term = pairs % max(1, len(texts)), pairs // max(1, len(texts))
        self.post_first = np.searchsorted(post_term, np.arange(len(self.vocabulary) + 1))
        found_in = np.diff(self.post_first)
        rarity = np.log(1 + (len(texts) - found_in + 0.5) / (found_in + 0.5))
        norm = K1 * (1 - B + B * lengths / max(1.0, lengths.mean() if len(lengths) else 1.0))
        self.post_weight = rarity[post_term] * counts * (K1 + 1) / (counts + norm[self.post_item])
        self.own_score = np.bincount(self.post_item, self.post_weight, minlength=len(texts))
        self.threshold = MIN_SCORE * self.own_score
        # Block maxima, by word and block.
        self.per_block = len(texts) // BLOCKS + 1
        blocks = len(texts) // self.per_block + 1
        keys, where = np.unique(post_term * blocks + self.post_item // self.per_block, return_inverse=True)
        self.max_weight = np.zeros(len(keys))
        np.maximum.at(self.max_weight, where, self.post_weight)
        self.max_block, self.blocks = keys % blocks, blocks
        self.max_first = np.searchsorted(keys // blocks, np.arange(len(self.vocabulary) + 1))
        self.block_threshold = np.full(blocks, np.inf)
        np.minimum.at(self.block_threshold, np.arange(len(texts)) // self.per_block, self.threshold)
        # Frequent words whose highest weights together stay below half of every threshold find nothing alone.
        highest = np.zeros(len(self.vocabulary))
        np.maximum.at(highest, post_term, self.post_weight)
        order = np.argsort(-found_in, kind="stable")
        spent = np.cumsum(highest[order])
        aside = spent <= self.threshold.min(initial=np.inf) / 2
        self.essential = np.ones(len(self.vocabulary), bool)
        self.essential[order[aside]] = False
        self.aside_weight = float(spent[aside].max(initial=0))

    def search(self, column: pa.Array) -> list[tuple[int, int, float, float, float]]:
        """Row, item id, score share, question overlap and answer overlap of every verified item of each text."""
        words, rows = _words(column)
        if not len(words) or not len(self.ids):
            return []
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words
        # Passages are two strides long and start at every stride, so one of them holds any item whole.
        first = np.searchsorted(rows, np.arange(len(column) + 1))
        strides = -(-np.diff(first) // self.stride)
        offset = np.cumsum(strides) - strides
        inside = (np.arange(len(words)) - first[rows]) // self.stride
        use = np.flatnonzero(known & self.essential[at])
        passage = offset[rows[use]] + inside[use]
        earlier = inside[use] > 0
        pairs = np.unique(np.concatenate([passage, passage[earlier] - 1]) * len(self.vocabulary) + np.concatenate([at[use], at[use[earlier]]]))
        passage, term = pairs // len(self.vocabulary), pairs % len(self.vocabulary)
        post, owner = _expand(self.max_first[term], self.max_first[term + 1])
        keys, where = np.unique(passage[owner] * self.blocks + self.max_block[post], return_inverse=True)
        bound = np.bincount(where, self.max_weight[post], minlength=len(keys)) + self.aside_weight
        keys = keys[bound >= self.block_threshold[keys % self.blocks]]
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        numbers, begin = np.unique(keys // self.blocks, return_index=True)
        for number, low, high in zip(numbers.tolist(), begin.tolist(), [*begin[1:].tolist(), len(keys)]):
            wanted = np.zeros(self.blocks, bool)
            wanted[keys[low:high] % self.blocks] = True
            row = int(np.searchsorted(offset, number, side="right") - 1)
            start = first[row] + (number - offset[row]) * self.stride
            span = slice(start, min(start + 2 * self.stride, first[row + 1]))
            terms = np.unique(at[span][known[span]])
            post, _ = _expand(self.post_first[terms], self.post_first[terms + 1])
            post = post[wanted[self.post_item[post] // self.per_block]]
            scores = np.bincount(self.post_item[post], self.post_weight[post], minlength=len(self.ids))
            for item in np.flatnonzero((scores >= self.threshold) & (scores > 0)):
                question, answer = (
                    float(np.isin(part, shingles(words[span], size)).mean()) if len(part) else 1.0 for size, part in self.parts[item]
                )
                if question >= MIN_OVERLAP and answer >= MIN_OVERLAP:
                    match = (float(scores[item] / self.own_score[item]), question, answer)
                    key = (row, int(self.ids[item]))
                    found[key] = max(match, found.get(key, match))
        return [(*key, *match) for key, match in found.items()]


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and both overlaps for every item of ``items`` found in a row of ``docs``.

    ``score`` is the share of the item's own BM25 score. Null and empty texts
    hold nothing, items without a word are never found, and repeated rows are
    reported each. Other columns are ignored.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    turns = max(1, -(-items.count() // INDEX_ITEMS))
    found = None
    for turn in range(turns):
        part = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
        held = part.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).distinct().toArrow()
        index = spark.sparkContext.broadcast(ItemIndex(held["item_id"].to_pylist(), held["text"].to_pylist()))

        def build(index=index):
            def work(batch: pa.RecordBatch) -> pa.RecordBatch:
                rows = list(zip(*index.value.search(batch["text"]))) or [()] * 5
                ids = batch["doc_id"].take(pa.array(rows[0], pa.int64()))
                columns = [pa.array(c, t) for c, t in zip(rows[1:], [pa.int64(), *[pa.float64()] * 3])]
                return pa.record_batch([ids, *columns], names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

            return work

        matches = map_texts(docs, ["doc_id", "text"], build, schema)
        found = matches if found is None else found.union(matches)
    return found


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents of the corpus."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item, unchanged."""
    leaked = find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)
