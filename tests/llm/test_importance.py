"""The draw towards a target against a plain version, and its n-gram table on awkward words."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from touchline.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_grams(text, most=1):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    return len(words), [" ".join(words[k : k + n]) for n in range(1, most + 1) for k in range(len(words) - n + 1)]


def plain_draw(docs, target, most, buckets, percent, min_words):
    def bucket(g):
        return zlib.crc32(g.encode()) % buckets

    s = Counter(bucket(g) for _, t in docs for g in plain_grams(t, most)[1])
    t = Counter(bucket(g) for x in target for g in plain_grams(x, most)[1])
    s_all, t_all = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in range(buckets)]
    out = {}
    for k, text in docs:
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        n, grams = plain_grams(text, most)
        weight = sum(gain[bucket(g)] for g in grams)
        out[k] = [len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n]
    able = sorted((-v[2], k) for k, v in out.items() if v[3] >= min_words)
    rank = {k: n for n, (_, k) in enumerate(able[: percent * len(able) // 100], start=1)}
    return {k: (v[0], v[1], v[2], rank.get(k)) for k, v in out.items()}


@pytest.mark.parametrize("most", [1, 3])
def test_draw_matches_a_plain_version(spark, most):
    rng = random.Random(most)
    words = ["der", "Haus", "ñandú", "Ünder", "x" * 70 + "a", "x" * 70 + "b", "b2b", "7", "ABC", "Ab", *[f"w{k}" for k in range(300)]]
    docs = [(k, " ".join(rng.choices(words[: rng.choice([12, 300])], k=rng.randrange(60))) + rng.choice(["", ".", "\n--"])) for k in range(300)]
    docs += [(1000, None), (1001, ""), (1002, "... ?"), (1003, "we're_here;" * 30)]
    target = [" ".join(words[:12] * 3), None, "w1 w2"]
    table = spark.createDataFrame([(*d, 5, "x") for d in docs], "doc_id long, text string, rank int, bucket string")
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.draw_like_target(table, aim, percent=30, most_words=most, buckets=97).collect()
    want = plain_draw(docs, target, most, 97, 30, 20)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == want
    assert sum(r["rank"] is not None for r in got) > 40


def test_table_tells_words_with_equal_hashes_apart(monkeypatch):
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda word: len(word) % 2)
    words = ["a", "b", "ab", "ba", "a", "abcdefgh", "abcdefgi", "abcdefghi", "x" * 80, "x" * 79 + "y", "x" * 80, "b"]
    text = " ".join(words).encode()
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = ends - [len(w) for w in words]
    table = importance.GramTable(text, starts, ends, 1000)
    assert len(set(table.slots.tolist())) == len(set(words))
    for word, slot in zip(words, table.slots):
        assert table.bucket[slot] == zlib.crc32(word.encode()) % 1000 and table.count[slot] == words.count(word)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "word " * 20
    table = spark.createDataFrame([(None, text), (3, text), (3, text), (2, text), (1, "word")], "doc_id long, text string")
    got = importance.draw_like_target(table, table.select("text"), percent=100).collect()
    assert sorted((r["rank"] or 0) for r in got) == [0, 1, 2, 3, 4]
    assert importance.draw_like_target(table.where("doc_id > 9"), table.where("doc_id > 9"), percent=100).count() == 0
