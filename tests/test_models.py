"""Models: exact credit rules against brute force, and prediction quality on held-out months."""

import itertools
import math
import os
import tracemalloc

import pandas as pd
import pytest
from pyspark.sql import functions as F

from touchline.operators import journeys, prediction
from touchline.operators.touches import select_touches
from touchline.params import chain_params
from touchline.plans import standard

PATHS = [["A", "B"], ["C"], ["B", "C", "A"], ["C", "C"], ["A", "B", "B"]]


def shapley_by_definition(paths):
    """Average marginal gain over every order of the players."""
    players = sorted({c for p in paths for c in p})

    def v(coalition):
        return sum(1 for p in paths if set(p) <= coalition)

    value = dict.fromkeys(players, 0.0)
    orders = list(itertools.permutations(players))
    for order in orders:
        have = set()
        for c in order:
            value[c] += v(have | {c}) - v(have)
            have.add(c)
    return {c: x / len(orders) for c, x in value.items()}


def auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y]
    neg = [s for y, s in zip(labels, scores) if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_context_tree_beats_the_last_channel_on_held_out_visitors(spark, data_root):
    hits = standard.read_current(spark, os.path.join(data_root, "sf0.1"))
    p = chain_params()
    numbered = journeys.number_journeys(select_touches(hits, p, "lookback"), p.start_ms, p.finish_ms, cohort_only=False)
    contexts = prediction.channel_contexts(numbered).withColumn("held_out", F.crc32(F.col("ClientID").cast("binary")) % 5 == 0).persist()
    known, held = contexts.where("NOT held_out"), contexts.where("held_out AND next IS NOT NULL")

    def right(tree):
        found = prediction.predict_next(held, tree)
        return found.agg(F.count_if(F.col("next") == F.col("next_channel"))).first()[0]

    last_channel = prediction.context_tree(known.where("size(context) < 2"), min_seen=1)
    assert right(prediction.context_tree(known)) > 1.05 * right(last_channel)
    contexts.unpersist()


def test_contexts_cross_the_borders_between_stretches(spark, monkeypatch):
    monkeypatch.setattr(prediction, "_STRETCH", 4)
    letters = "ABCDEFGHIJKLM"
    rows = [(c, k, x) for c in "uv" for k, x in enumerate(letters, start=1)]
    got = prediction.channel_contexts(spark.createDataFrame(rows, "ClientID string, step long, channel string"), longest=3).collect()
    want = {(c, k, letters[k - n : k], letters[k] if k < len(letters) else None) for c, k, _ in rows for n in range(min(3, k) + 1)}
    assert {(r.ClientID, r.step, "".join(r.context), r.next) for r in got} == want and len(got) == len(want)
