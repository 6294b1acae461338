"""Leaks against a brute-force search, and the cases that must not count as leaks."""

import random

import pyarrow as pa
import pytest

from touchline.llm import decontamination as d


def sentence(rng, n):
    return " ".join(rng.choices([f"w{k}" for k in range(3000)] + ["the", "of"] * 400, k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    items = {k: f"{sentence(rng, 25)} {sentence(rng, 8)}" for k in range(150)}
    texts, planted = [], set()
    for row in range(300):
        parts = [sentence(rng, 30) for _ in range(rng.randint(0, 12))]
        if row % 3 == 0:
            item = rng.randrange(150)
            parts.insert(rng.randint(0, len(parts)), items[item].upper() if row % 2 else items[item])
            planted.add((row, item))
        texts.append("\n".join(parts))
    return items, texts, planted


@pytest.mark.parametrize("blocks", [3, 128])
def test_every_planted_item_is_found_and_nothing_else(corpus, monkeypatch, blocks):
    monkeypatch.setattr(d, "BLOCKS", blocks)
    items, texts, planted = corpus
    found = d.ItemIndex(list(items), list(items.values())).search(pa.array(texts))
    assert {(row, item) for row, item, *_ in found} == planted


def test_skipping_blocks_loses_no_item_above_its_threshold(corpus, monkeypatch):
    items, texts, _ = corpus
    monkeypatch.setattr(d, "MIN_OVERLAP", 0.0)
    monkeypatch.setattr(d, "MIN_SCORE", 0.12)
    index = d.ItemIndex(list(items), list(items.values()))
    found = {(row, item): score for row, item, score, *_ in index.search(pa.array(texts))}
    want = {}
    for row, text in enumerate(texts):
        words = d._words(pa.array([text]))[0]
        for start in range(0, len(words), index.stride):
            held = set(words[start : start + 2 * index.stride].tolist())
            for item in items:
                share = sum(
                    index.post_weight[p]
                    for t, word in enumerate(index.vocabulary.tolist()) if word in held
                    for p in range(index.post_first[t], index.post_first[t + 1]) if index.post_item[p] == item
                ) / index.own_score[item] if row < 12 else 0
                if share >= 0.12:
                    want[row, item] = max(share, want.get((row, item), 0))
    assert len(want) > 12
    assert {k: round(v, 9) for k, v in found.items() if k[0] < 12} == {k: round(v, 9) for k, v in want.items()}


def test_question_without_its_answer_is_no_leak():
    item = "What is the tallest mountain on the whole wide earth today? Mount Everest of Nepal."
    index = d.ItemIndex([5], [item])
    texts = ["What is the tallest mountain on the whole wide earth today? Nobody here knows.", f"He asked: {item}", "Mount Everest of Nepal."]
    assert [(row, i) for row, i, *_ in index.search(pa.array(texts))] == [(1, 5)]


def test_a_leak_without_its_rare_words_is_found():
    # A made-up item whose first eight words are in no other item; all others are frequent.
    rest = [f"word{k}" for k in range(50)]
    told = f"{' '.join(rest[:40])}. {' '.join(rest[40:])}."
    items = [f"{' '.join(f'rare{k}' for k in range(8))} {told}"]
    items += [f"{' '.join(rest)} other{k}" for k in range(40)] + [f"filler{k} thing{k}" for k in range(60)]
    found = d.ItemIndex(list(range(len(items))), items).search(pa.array([told]))
    assert 0 in {item for _, item, *_ in found}


def test_odd_rows_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(d, "INDEX_ITEMS", 2)
    items = spark.createDataFrame([(1, "alpha beta gamma delta epsilon"), (1, "zeta eta theta iota kappa"), (2, ""), (3, None), (None, "x y")], "item_id long, text string")
    docs = spark.createDataFrame([(7, "so ALPHA beta gamma, delta epsilon!", 1), (7, None, 1), (8, "", 2), (9, "zeta eta theta iota kappa", 3)], "doc_id long, text string, item_id int")
    assert sorted((r.doc_id, r.item_id) for r in d.find_leaks(docs, items).collect()) == [(7, 1), (9, 1)]
    assert d.find_leaks(docs, items.limit(0)).count() == 0 and d.find_leaks(docs.limit(0), items).count() == 0
