"""Weights against plain arithmetic, budgets, and blocks that hold every source."""

import math
from collections import Counter, defaultdict

import pytest

from touchline.llm.mixing import find_exponent, mix_sources

SIZES = {"a": 4000, "b": 900, "c": 150, "d": 30, None: 20}


def weights(sizes, exponent):
    raised = [t**exponent for t in sizes]
    return [x / sum(raised) for x in raised]


@pytest.fixture(scope="module")
def docs(spark):
    rows, k = [], 0
    for source, n in SIZES.items():
        for _ in range(n):
            k += 1
            rows.append((k, " ".join(["w"] * (1 + k % 9)), source, 1))
    rows += [(k + 1, None, "a", 1), (k + 2, " \n", "e", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mix_pass int").repartition(3)


@pytest.mark.parametrize("evenness, passes", [(0.8, 1e9), (0.99, 4.0), (0.0, 4.0), (1.0, 1e9)])
def test_exponent_meets_the_tighter_limit(spark, evenness, passes):
    sizes = [5_000_000, 700_000, 90_000, 1_000]
    mix = find_exponent(spark.createDataFrame([(t,) for t in sizes], "tokens long"), sum(sizes), evenness, passes)
    share = weights(sizes, mix.exponent)
    entropy = -sum(w * math.log(w) for w in share)
    most = max(w * sum(sizes) / t for w, t in zip(share, sizes))
    assert entropy == pytest.approx(mix.entropy) and most == pytest.approx(mix.most_passes)
    assert most <= passes * 1.001
    reached = entropy >= evenness * math.log(4) - 1e-4
    assert reached or most == pytest.approx(passes, rel=1e-3)
    assert mix.exponent == 1.0 or reached and entropy <= evenness * math.log(4) + 1e-4 or most == pytest.approx(passes, rel=1e-3)


def test_every_source_fills_its_part_in_whole_passes(docs):
    found = mix_sources(docs, evenness=0.95, max_passes=6.0, block_tokens=2000).collect()
    tokens, held, seen = Counter(), Counter(), defaultdict(Counter)
    for row in docs.collect():
        held[row.source] += len((row.text or "").split())
    for row in found:
        tokens[row.source] += row.n_tokens
        seen[row.source][row.doc_id, row.mix_pass] += 1
    assert set(tokens) == set(SIZES) and all(n == 1 for c in seen.values() for n in c.values())
    budget, sizes = sum(held.values()), {s: held[s] for s in SIZES}
    exponent = math.log(tokens["a"] / tokens["b"]) / math.log(sizes["a"] / sizes["b"])
    for source, share in zip(sizes, weights(sizes.values(), exponent)):
        assert abs(tokens[source] - share * budget) <= 9 + 0.01 * share * budget
        assert tokens[source] <= 6.0 * sizes[source] + 9
        whole = tokens[source] // sizes[source]
        times = Counter(doc for doc, _ in seen[source])
        assert len(times) == SIZES[source] or whole == 0
        assert set(times.values()) <= {whole, whole + 1} or whole == 0


def test_blocks_hold_the_same_mix(docs):
    blocks = defaultdict(Counter)
    for row in mix_sources(docs, evenness=0.95, block_tokens=5000).collect():
        blocks[row.mix_block][row.source] += row.n_tokens
    assert set(blocks) == set(range(len(blocks))) and len(blocks) == 6
    for source in ("a", "b"):
        counts = [block[source] for block in blocks.values()]
        assert max(counts) - min(counts) <= 20


def test_empty_single_and_python_free(spark, docs):
    assert mix_sources(docs.limit(0)).count() == 0
    one = mix_sources(docs.where("source = 'd'"))
    assert one.count() == 30 and one.where("mix_pass > 0").count() == 0
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
