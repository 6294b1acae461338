"""Count the tokens of whole texts as a SentencePiece BPE model would.

Byte-pair merges never cross the start of a run of spaces, so a text is a bag
of short pre-tokens. Long ones, such as encoded data, are also cut between
characters that no piece of the model holds side by side, since no merge ever
joins these. The distinct pre-tokens of a slice are held as one ragged numpy array
of symbols. In each round every pre-token applies its lowest-rank
pair, all pre-tokens at once, until no pair is left; the symbols that survive
are the tokens.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.text_bytes import as_bytes, map_texts, prefix_hash, span_hash

CONTEXT_TOKENS = 4096
REMEMBERED_PRETOKENS = 1 << 20

_NO_RANK = np.int64(1 << 40)
_SPACE = ord("▁")


class MergeTable:
    """Symbols, merge pairs and ranks of a SentencePiece BPE model.

    A symbol is a character or a longer piece. Pieces with a higher score merge
    first; pieces of equal score share a rank, and the leftmost merges first.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        pieces = {
            sp.id_to_piece(i): sp.get_score(i)
            for i in ids
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))
        }
        rank_of = {score: rank for rank, score in enumerate(sorted(set(pieces.values()), reverse=True))}
        symbols = {text: k for k, text in enumerate(dict.fromkeys([*pieces, *(c for p in pieces for c in p)]))}
        self.size = len(symbols)
        merges = []
        for piece, score in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    merges.append((left * self.size + right, symbols[piece], rank_of[score]))
        table = np.array(sorted(merges), np.int64).reshape(-1, 3)
        self.keys, self.results, self.ranks = (np.ascontiguousarray(table[:, k]) for k in range(3))
        # Runs of one character repeat a merge many times. They may do so in one round
        # when no merge that the result takes part in comes before or beside it.
        earliest = np.full(self.size, _NO_RANK)
        for part in (self.keys // self.size, self.keys % self.size):
            np.minimum.at(earliest, part, self.ranks)
        self.repeatable = earliest[self.results] > self.ranks
        # Characters that stand side by side in some piece; merges never join others.
        beside = {symbols[p[k]] * self.size + symbols[p[k + 1]] for p in pieces for k in range(len(p) - 1)}
        self.beside = np.array(sorted(beside), np.int64)
        # The symbol of each character; unknown ones never merge and count as their bytes.
        self.symbol_of = np.full(0x110000, -1, np.int32)
        self.cost = np.ones(self.size + 5, np.int64)
        for text, k in symbols.items():
            if len(text) == 1:
                self.symbol_of[ord(text)] = k
                if text not in pieces:
                    self.cost[k] = len(text.encode())
        self.cost[self.size :] = range(5)
        missing = np.flatnonzero(self.symbol_of < 0)
        self.symbol_of[missing] = self.size + 1 + (missing >= 0x80) + (missing >= 0x800) + (missing >= 0x10000)

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row of the merge table and rank for each pair of neighbours."""
        wanted = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = (self.keys[at] == wanted) & (left < self.size) & (right < self.size)
        return at, np.where(found, self.ranks[at], _NO_RANK)

    def joinable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether some piece holds two characters side by side."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.beside, wanted), len(self.beside) - 1)
        return (self.beside[at] == wanted) & (left < self.size) & (right < self.size)

    def count(self, symbols: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        """Tokens of ``n`` sequences; ``owner`` (ascending) names the sequence of each symbol."""
        counts = np.zeros(n, np.int64)
        at, rank = self._neighbours(symbols, owner)
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(first, len(symbols)))
            lowest = np.minimum.reduceat(rank, first)
            live = lowest < _NO_RANK
            if not live.all():
                done = np.repeat(~live, sizes)
                np.add.at(counts, owner[done], self.cost[symbols[done]])
                symbols, owner, at, rank = (x[~done] for x in (symbols, owner, at, rank))
                lowest, sizes = lowest[live], sizes[live]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, sizes))
            follows = np.concatenate([[False], owner[hits[1:]] == owner[hits[:-1]]])
            if follows.any():
                # Of touching pairs every other one merges, from the left.
                chained = follows & np.concatenate([[False], np.diff(hits) == 1])
                start = np.maximum.accumulate(np.where(chained, 0, np.arange(len(hits))))
                alternate = (np.arange(len(hits)) - start) % 2 == 0
                together = self.repeatable[at[hits]]
                all_safe = np.minimum.reduceat(together, np.flatnonzero(~follows))
                safe = np.repeat(all_safe, np.diff(np.append(np.flatnonzero(~follows), len(hits))))
                hits = hits[np.where(safe, alternate, ~follows)]
            symbols[hits] = self.results[at[hits]]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            place = np.cumsum(keep) - 1
            symbols, owner, at, rank = symbols[keep], owner[keep], at[keep], rank[keep]
            changed = place[hits]
            changed = np.unique(np.concatenate([changed, changed[changed > 0] - 1]))
            after = np.minimum(changed + 1, len(symbols) - 1)
            at[changed], fresh = self.pairs(symbols[changed], symbols[after])
            rank[changed] = np.where((changed < len(symbols) - 1) & (owner[changed] == owner[after]), fresh, _NO_RANK)
        return counts

    def _neighbours(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(symbols):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, rank = self.pairs(symbols, np.append(symbols[1:], 0))
        rank[np.append(owner[1:] != owner[:-1], True)] = _NO_RANK
        return at, rank


@lru_cache(maxsize=2)
def merge_table(model: bytes) -> MergeTable:
    return MergeTable(model)


class TextTokenCounter:
    """Counts tokens of the texts of Arrow columns, remembering pre-tokens it has met."""

    def __init__(self, model: bytes):
        self.table = merge_table(model)
        self.known = np.zeros(0, np.uint64)
        self.known_counts = np.zeros(0, np.int64)

    def __call__(self, column: pa.Array) -> np.ndarray:
        # The model writes a space as U+2581, so that character in a text is a space too,
        # and it puts one space before every text that isn't empty.
        data, offsets = as_bytes(pc.replace_substring(column, "\u2581", " "))
        filled = np.flatnonzero(np.diff(offsets) > 0)
        data = np.insert(data, offsets[filled], 32)
        starts_of_text = offsets[filled] + np.arange(len(filled))
        if not len(data):
            return np.zeros(len(column), np.int64)
        space = data == 32
        first = space & ~np.concatenate([[False], space[:-1]])
        first[starts_of_text] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        text_of = filled[np.searchsorted(starts_of_text, starts, side="right") - 1]
        hashes, example, which = np.unique(
            span_hash(prefix_hash(data), starts, ends), return_index=True, return_inverse=True
        )
        counts = self._counts(hashes, data, starts[example], ends[example])
        return np.bincount(text_of, counts[which], minlength=len(column)).astype(np.int64)

    def _counts(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.known, hashes)
        met = np.zeros(len(hashes), bool)
        inside = at < len(self.known)
        met[inside] = self.known[at[inside]] == hashes[inside]
        counts = np.zeros(len(hashes), np.int64)
        counts[met] = self.known_counts[at[met]]
        new = np.flatnonzero(~met)
        if len(new):
            counts[new] = self._merged(data, starts[new], ends[new])
            if len(self.known) + len(new) > REMEMBERED_PRETOKENS:
                self.known, self.known_counts = hashes, counts
            else:
                where = np.searchsorted(self.known, hashes[new])
                self.known = np.insert(self.known, where, hashes[new])
                self.known_counts = np.insert(self.known_counts, where, counts[new])
        return counts

    def _merged(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sizes = ends - starts
        picked = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        held = data[picked]
        owner = np.repeat(np.arange(len(starts)), sizes)[(held & 0xC0) != 0x80]
        points = np.frombuffer(held.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
        symbols = self.table.symbol_of[np.where(points == 32, _SPACE, points)].astype(np.int64)
        apart = np.append(True, (owner[1:] != owner[:-1]) | ~self.table.joinable(symbols[:-1], symbols[1:]))[: len(owner)]
        part = np.cumsum(apart) - 1
        counts = self.table.count(symbols, part, int(apart.sum()))
        return np.bincount(owner[apart], counts, minlength=len(starts)).astype(np.int64)


def count_tokens(docs: DataFrame, model_path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``docs``.

    ``model_path`` is a SentencePiece BPE model with the identity normaliser,
    read once where the job is submitted. No begin or end tokens are added. A
    null or empty text has no bytes and no tokens; repeated rows are counted
    each; other columns are ignored.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def build():
        counter = TextTokenCounter(model.value)

        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            return pa.record_batch(
                {"doc_id": part["doc_id"], "n_tokens": counter(part["text"]), "n_bytes": np.diff(as_bytes(part["text"])[1])}
            )

        return work

    counted = map_texts(docs, ["doc_id", "text"], build, "doc_id long, n_tokens long, n_bytes long")
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the corpus for the model in the folder that ``TOKENIZER_DIR`` names."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), model_path)
