"""Fingerprints and components against a plain all-pairs version."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from touchline.llm import simhash
from touchline.llm.components import connected_components


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, links):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(a)] = find(b)
    return {p: find(p) for p in prints}


def partition(component):
    groups = {}
    for member, name in component.items():
        groups.setdefault(name, set()).add(member)
    return {frozenset(g) for g in groups.values()}


def test_documents_match_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", "  \n", "One two", "one TWO", "ÄB c", "äb c"]
    for _ in range(40):
        base = rng.choices(words, k=400)
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(400)] = rng.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(k + 7, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {k + 7: plain_fingerprint(t) for k, t in enumerate(texts)}
    assert {k: r.fingerprint for k, r in got.items()} == {k: f"{p:016x}" for k, p in prints.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = partition(plain_components(prints, links))
    assert partition({k: r.component_id for k, r in got.items()}) == want and len(want) < len(texts)
    assert {r.component_id for r in got.values()} == {min(g) for g in want}


@pytest.mark.parametrize("tile", [8, 1024])
def test_no_link_is_lost_in_a_crowded_neighbourhood(spark, monkeypatch, tile):
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 6)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for c in centres for k in (0, 1, 2, 3, 5, 9) for _ in range(12)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.close_pairs(frame).collect()]
    links = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    assert partition(plain_components(prints, found)) == partition(plain_components(prints, links))


def test_more_bits_than_the_blocks_find_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.close_pairs(spark.createDataFrame([(1,)], "fingerprint long"), 4)


def test_long_chains_and_stars_end_at_their_smallest_node(spark):
    chain = [(k, k + 1) for k in range(50, 90)]
    star = [(1000, k) for k in range(200, 240)]
    links = spark.createDataFrame([*chain, *star, (7, 7)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{k: 50 for k in range(50, 91)}, **{k: 200 for k in [1000, *range(200, 240)]}}


def test_empty_and_single_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).count() == 0
    one = spark.createDataFrame([(3, "a b c d")], "doc_id long, text string")
    assert simhash.near_duplicates(one).first().component_id == 3


def test_one_document_of_each_group_stays(spark):
    rows = [(4, "same text here now", "de"), (2, "same text here now", None), (9, "another text, quite different", "en"), (None, "same text here now", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = simhash.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.select(F.col("doc_id")).collect()} == {2, 9, None}
