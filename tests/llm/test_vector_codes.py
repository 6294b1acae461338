"""Vector codes against a plain version of the same rounds in Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from touchline.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, part int"


def plain_codes(rows, entries=256, rounds=4):
    kept = {k: [math.floor(1024 * float(np.float32(x))) for x in v] for k, v, *_ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // 4
    cut = {k: [tuple(v[p * width : (p + 1) * width]) for p in range(4)] for k, v in kept.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), n) for n, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(m) for c in zip(*m)) if m else e for e, m in zip(book, members)]
    found = {k: [nearest(v[p], books[p]) for p in range(4)] for k, v in cut.items()}
    text = ",".join(str(c) for book in books for e in book for c in e)
    codes = {k: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for k, f in found.items()}
    return codes, hashlib.sha256(text.encode()).hexdigest()


def test_codes_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "ENTRIES", 16)
    rng = random.Random(8)
    rows = []
    for k in range(400):
        middle = rng.randrange(5)
        rows.append((k, [rng.gauss(middle, 0.7) for _ in range(8)], rng.choice([None, 0, 1]), "x", 1))
    rows += [(1000 + k, rows[7][1], 1, "x", 1) for k in range(150)]
    rows += [(2000, None, 1, "x", 1), (2001, [1.0, None] * 4, 1, "x", 1), (2002, [math.inf] * 8, 0, "x", 1), (-5, [math.nan] * 8, 0, "x", 1), (2003, [], 0, "x", 1)]
    rng.shuffle(rows)
    want, digest = plain_codes(rows, 16)
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and len(got) == len(want) == 550
    assert {r.codebooks_sha256 for r in got} == {digest}
    label = {k: lab for k, _, lab, *_ in rows}
    for r in got:
        assert r.label_error == sum(e for k, (_, e) in want.items() if label[k] == label[r.vec_id])


@pytest.mark.parametrize("size", [3, 1 << 24])
def test_distances_are_exact_for_small_and_large_components(size):
    rng = np.random.default_rng(1)
    parts, book = rng.integers(-size, size, (300, 5)), rng.integers(-size, size, (40, 5))
    entry, distance = vector_codes.nearest(parts, book)
    apart = [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, e)) for e in book] for p in parts]
    assert distance.tolist() == [min(row) for row in apart]
    assert entry.tolist() == [row.index(min(row)) for row in apart]


def test_few_repeated_and_no_vectors(spark):
    rows = [(3, [0.5, 1.0, -0.0001, 2.0], None, "", 0)] * 2 + [(None, [0.5, 1.0, 1e9, 2.0], 4, "", 0), (9, [1.0] * 8, 4, "", 0)]
    got = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or 0, r.error) for r in got) == [(0, 0), (3, 0), (3, 0)]
    assert vector_codes.compress_vectors(spark.createDataFrame(rows[:0], SCHEMA)).count() == 0
