"""The similarity join against a comparison of all pairs."""

import random

import pytest
from compare import norm
from pyspark.sql import functions as F

from touchline.llm import similar_sets


def plain_set(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    return {b" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def plain_components(texts):
    sets = {k: plain_set(t) for k, t in texts.items()}
    root = {k: k for k in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k)) for k in texts}


def edited_copies(rng, words):
    """Groups of texts of many sizes, each a base text with a few words changed, added or cut."""
    texts = [None, "", "  \n", "One two", "one TWO", "ÄB c d e f g", "äb c d e f g", "a a a a a a a a a a a", "a a a a a"]
    for size in (3, 8, 9, 10, 14, 25, 40, 90, 200, 500, 900):
        base = rng.choices(words, k=size)
        for k in range(12):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 25 + k % 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy + rng.choices(words, k=rng.randrange(1 + size // 12))))
    return texts


@pytest.mark.parametrize("tile, small", [(1024, 400), (5, 400), (1024, 0)])
def test_components_match_all_pairs(spark, monkeypatch, tile, small):
    monkeypatch.setattr(similar_sets, "TILE", tile)
    monkeypatch.setattr(similar_sets, "MOST_SMALL", small)
    rng = random.Random(tile + small)
    texts = dict(enumerate(edited_copies(rng, [f"w{k}" for k in range(3000)]), start=5))
    rows = [(k, t, "x", 1) for k, t in texts.items()]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, component_id long")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(docs).collect()}
    want = plain_components(texts)
    assert got == want
    assert 20 < len({c for _, c in want.values()}) < len(want) - 20


def test_every_boundary_gives_the_same_links(spark, monkeypatch):
    rng = random.Random(3)
    texts = dict(enumerate(edited_copies(rng, [f"w{k}" for k in range(500)])))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    want = plain_components(texts)
    for limit in (12, 60):
        monkeypatch.setattr(similar_sets, "small_set_limit", lambda sizes, percent: limit)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(docs).collect()} == want


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    text = "one two three four five six seven eight"
    rows = [(None, text), (4, text), (4, text), (9, text + " "), (2, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(norm(tuple(r)) for r in similar_sets.similar_documents(docs.where("doc_id > 0")).collect())
    assert got == [(2, 1, 2), (4, 5, 4), (4, 5, 4), (9, 5, 4)]
    assert [tuple(r) for r in similar_sets.similar_documents(docs.where(F.col("doc_id").isNull())).collect()] == [(None, 5, None)]
    assert similar_sets.similar_documents(docs.where("doc_id < 0")).count() == 0


def test_crowded_lists_favour_pairs_of_shingles():
    quiet = [(size, 100, 0) for size in range(6, 300)]
    crowded = [(size, 100, 10_000_000) for size in range(6, 300)]
    assert similar_sets.small_set_limit(quiet, 85) < similar_sets.small_set_limit(crowded, 85)


def test_near_copies_below_the_limit_are_not_listed_pair_by_pair(spark, monkeypatch):
    rng = random.Random(8)
    base = [f"w{k}" for k in range(500)]
    texts = {}
    for doc in range(60):
        copy = list(base)
        for k, place in enumerate(rng.sample(range(5, 495, 5), 6)):
            copy[place] = f"own{doc}x{k}"
        texts[doc] = " ".join(copy)
    listed = []
    candidate_pairs = similar_sets.candidate_pairs

    def counted(*args):
        pairs = candidate_pairs(*args)
        listed.append(pairs.count())
        return pairs

    monkeypatch.setattr(similar_sets, "candidate_pairs", counted)
    monkeypatch.setattr(similar_sets, "TILE_SHINGLES", 10_000)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(docs).collect()}
    assert got == plain_components(texts)
    assert 0 < sum(listed) < 10 * len(texts)
