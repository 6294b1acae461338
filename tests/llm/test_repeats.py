"""Removed passages against a brute-force search, and suffix arrays against plain sorting."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from touchline.llm import repeats
from touchline.llm.suffix_sorting import suffix_array


def plain_cut(docs):
    """What is left of each text, and how many runs went, with every window looked up."""
    first = {}
    for key, text in docs:
        for k in range(len(text) - 49):
            first[text[k : k + 50]] = min(key, first.get(text[k : k + 50], key))
    result = []
    for key, text in docs:
        gone = [False] * len(text)
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < key:
                gone[k : k + 50] = [True] * 50
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        result.append((key, bytes(b for b, g in zip(text, gone) if not g), runs))
    return result


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(rng.randint(4, 40))) for _ in range(12)]
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 50, "a" * 300, "ab" * 90, "ba" * 90, "🎉" * 40, "x" + "🎉" * 40]
    for _ in range(90):
        parts = [rng.choice(passages) if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randint(1, 12))) for _ in range(rng.randint(1, 6))]
        text = rng.choice(["", "\n", " "]).join(parts)
        if rng.random() < 0.3:
            place = rng.randrange(len(text))
            text = text[:place] + "#" + text[place + 1 :]
        texts.append(text)
        if rng.random() < 0.2:
            texts.append(text)
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize("seed, crowded, block", [(1, 20_000, 4 << 20), (2, 20_000, 3000), (3, 5, 3000)])
def test_matches_brute_force(spark, monkeypatch, seed, crowded, block):
    rows = corpus(seed)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", block)
    # Tasks import the module anew, so the limit travels with a function of the test.
    plain = repeats._repeated_anchors

    def limited(anchors):
        repeats.CROWDED = crowded
        return plain(anchors)

    monkeypatch.setattr(repeats, "_repeated_anchors", limited)
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, block int").repartition(3)
    got = sorted((r.doc_id, bytes(r.kept), r.n_spans) for r in repeats.remove_repeats(docs).collect())
    want = sorted(plain_cut([(k, (t or "").encode()) for k, t in rows]))
    assert got == want and sum(n for *_, n in want) > 40


def test_whole_characters_stay_readable(spark):
    shared = "é" * 30
    docs = spark.createDataFrame([(1, "x" + shared, "en", 31), (2, "y" + shared + "end", "de", 34), (3, "x" + shared, None, 31), (4, None, None, None), (None, "x" + shared, None, 31)], "doc_id long, text string, lang string, n_chars int")
    left = repeats.without_repeats(spark, docs, "")
    assert left.columns == docs.columns
    assert {r.doc_id: (r.text, r.n_chars) for r in left.collect()} == {1: ("x" + shared, 31), 2: ("yend", 4), 4: ("", 0), None: ("x" + shared, 31)}


def test_an_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_suffix_array_matches_sorting():
    rng = random.Random(6)
    for _ in range(3000):
        text = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 40))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda k: text[k:])


def test_texts_with_one_id_and_clashing_columns_survive(spark):
    rows = [(1, "a first text", 0, 12), (1, "quite another text", 1, 18), (2, None, 2, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cut_id int, n_bytes int")
    got = repeats.without_repeats(spark, docs, "")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([*rows[:2], (2, "", 2, 0)], key=str)


def test_a_long_run_of_one_character_takes_bounded_memory():
    def block(key, text):
        return pa.table({"doc_id": pa.array([key], pa.int64()), "text": [text], "block": pa.array([key], pa.int64())})

    blocks = [block(0, "-" * 1_000_000), block(1, "start" + "-" * 400_000 + "end")]
    tracemalloc.start()
    anchors = repeats._repeated_anchors(pa.concat_tables(repeats._block_anchors(b, 1) for b in blocks))
    held = [anchors.filter(pa.compute.equal(anchors["block"], k)) for k in range(2)]
    spans = repeats._covered(pa.concat_tables(repeats._block_strings(b, a, 1) for b, a in zip(blocks, held)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    second = spans.filter(pa.compute.equal(spans["block"], 1))
    assert repeats._cut(blocks[1], second, False)["kept"].to_pylist() == [b"startend"]
    assert peak < 400 << 20
