"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints that differ in at most three bits agree on two of five bit
blocks, so candidates meet under those ten keys. Where they meet, a table of
Hamming distances to reference fingerprints (pivots) discards most pairs: by
the triangle inequality, two fingerprints within ``d`` bits differ by at most
``d`` in their distance to every pivot. The survivors are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.text_bytes import as_bytes, map_texts
from touchline.session import checkpoint_ready

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Two of five blocks stay equal when three bits differ; the keys have 25 or 26 bits.
BLOCKS = ((0, 13), (13, 26), (26, 39), (39, 52), (52, 64))
SHARED_BLOCKS = 2
PIVOTS = np.random.default_rng(11).integers(0, 1 << 63, 16, dtype=np.uint64) * np.uint64(2) + np.arange(16, dtype=np.uint64) % 2
# Larger groups under one key are split in tiles of about this many fingerprints, compared tile by tile.
TILE = 1024

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit ``i`` is set when it is set in over half of the shingles' hashes."""
    found = text.lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def build():
        def work(part: pa.RecordBatch) -> pa.RecordBatch:
            data, offsets = as_bytes(part["text"])
            held = data.tobytes()
            found = [fingerprint(held[a:b], words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            return pa.record_batch({"doc_id": part["doc_id"], "fingerprint": np.array(found, np.uint64).view(np.int64)})

        return work

    return map_texts(docs, ["doc_id", "text"], build, "doc_id long, fingerprint long")


def _roots(parent: np.ndarray) -> np.ndarray:
    while True:
        up = parent[parent]
        if (up == parent).all():
            return parent
        parent = up


def link_groups(groups: np.ndarray, prints: np.ndarray, sides: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the close fingerprints of each group, at most one less than its members.

    ``groups`` is ascending. Fingerprints of a group are compared with the
    members at distance 1, 2, 3 ... in the array until every group is
    exhausted. Members of the same non-zero side are compared elsewhere.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS[None, :]).astype(np.int8)
    parent = np.arange(len(prints))
    step, left = 1, np.arange(len(prints))
    while True:
        left = left[left + step < len(prints)]
        left = left[groups[left] == groups[left + step]]
        if not len(left):
            break
        a, b = left, left + step
        crossing = (sides[a] == 0) | (sides[a] != sides[b])
        a, b = a[crossing], b[crossing]
        for pivot in range(len(PIVOTS)):
            near = np.abs(table[a, pivot] - table[b, pivot]) <= max_bits
            a, b = a[near], b[near]
        close = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        a, b = a[close], b[close]
        while len(a):
            top, low = np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
            apart = top != low
            a, b, top, low = a[apart], b[apart], top[apart], low[apart]
            np.minimum.at(parent, top, low)
            parent = _roots(parent)
        step += 1
    child = np.flatnonzero(parent != np.arange(len(parent)))
    return prints[child], prints[parent[child]]


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` (at most 3) of each other."""
    if max_bits > len(BLOCKS) - SHARED_BLOCKS:
        raise ValueError(f"{len(BLOCKS)} blocks find at most {len(BLOCKS) - SHARED_BLOCKS} differing bits")
    keys = []
    for k, blocks in enumerate(combinations(BLOCKS, SHARED_BLOCKS)):
        mask = sum((1 << end) - (1 << start) for start, end in blocks)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(F.lit(signed))))
    keyed = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE)
    own = F.pmod(F.xxhash64("fingerprint"), tiles)
    met = keyed.join(sizes, "key").select("key", "fingerprint", tiles.alias("tiles"), own.alias("own"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    # In a pair of different tiles only members of different tiles are compared.
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    low, high = F.least("own", "other"), F.greatest("own", "other")
    gathered = (
        met.groupBy("key", low.alias("low"), high.alias("high"))
        .agg(F.collect_list("fingerprint").alias("prints"), F.collect_list(side).alias("sides"))
        .where(F.size("prints") > 1)
        .select("prints", "sides")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["prints"]
            groups = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            prints = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            sides = batch["sides"].flatten().to_numpy(zero_copy_only=False)
            a, b = link_groups(groups, prints, sides, max_bits)
            yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})

    return gathered.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of every row of ``docs``.

    Documents are in one component when a chain of fingerprints, each within
    ``max_bits`` of the next, leads from one to the other; its id is the
    smallest ``doc_id``. Null and empty texts have fingerprint zero and link
    like any other. Repeated rows are returned each. Other columns are ignored.
    """
    checkpoint_ready(docs.sparkSession)
    marked = fingerprints(docs, words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_pairs(distinct.select("fingerprint"), max_bits))
    roots = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    roots = roots.withColumn("root", F.coalesce("root", "fingerprint")).checkpoint()
    ids = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = roots.join(ids, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate component, unchanged.

    Rows that repeat a kept id stay, and so do rows without an id.
    """
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
