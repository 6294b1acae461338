"""Predicting a journey's next channel from its latest ones, by a context tree.

A context is the last few channels of a journey, up to a greatest length. For
every context that was seen often enough the tree holds the channel that most
often came next. A journey is predicted by its longest context in the tree; rare
histories thus fall back to shorter ones and in the end to the most frequent
channel of all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 2
MIN_SEEN = 50
# Consecutive steps of a journey that are put in order together.
_STRETCH = 10_000


def channel_contexts(numbered: DataFrame, longest: int = LONGEST) -> DataFrame:
    """One row per touch and context that ends with it: ``ClientID``, ``step``, ``context`` and the ``next`` channel, null at a journey's end."""
    step = F.col("step")
    # The steps around a border are in both stretches, so every touch sees its neighbours in its own.
    stretches = F.array_distinct(F.array(*[F.floor((step + k) / _STRETCH) for k in (0, longest - 1, -1)]))
    dealt = numbered.select("ClientID", "step", "channel", F.explode(stretches).alias("_stretch"))
    order = Window.partitionBy("ClientID", "_stretch").orderBy("step")
    before = [F.lag("channel", k).over(order) for k in range(longest - 1, 0, -1)]
    seen = dealt.select(
        "ClientID", "step", "_stretch", F.array_compact(F.array(*before, F.col("channel"))).alias("_last"), F.lead("channel").over(order).alias("next")
    ).where(F.col("_stretch") == F.floor(step / _STRETCH))
    sizes = F.sequence(F.lit(0), F.size("_last"))
    contexts = F.transform(sizes, lambda n: F.slice("_last", F.size("_last") - n + 1, n))
    return seen.select("ClientID", "step", "next", F.explode(contexts).alias("context"))


def context_tree(contexts: DataFrame, min_seen: int = MIN_SEEN) -> DataFrame:
    """``context``, its most frequent ``next_channel`` and that channel's share as ``probability``, for contexts seen ``min_seen`` times."""
    counts = contexts.where(F.col("next").isNotNull()).groupBy("context", "next").agg(F.count(F.lit(1)).alias("n"))
    seen = counts.groupBy("context").agg(
        F.max_by("next", F.struct("n", "next")).alias("next_channel"), (F.max("n") / F.sum("n")).alias("probability"), F.sum("n").alias("_seen")
    )
    return seen.where((F.col("_seen") >= min_seen) | (F.size("context") == 0)).drop("_seen")


def predict_next(contexts: DataFrame, tree: DataFrame) -> DataFrame:
    """For each touch, the prediction of its longest context in the tree."""
    best = F.max_by(F.struct("context", "next_channel", "probability"), F.size("context")).alias("_p")
    found = contexts.join(tree, "context").groupBy("ClientID", "step").agg(best, F.first("next").alias("next"))
    return found.select("ClientID", "step", "next", "_p.*")
