"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources equal) and 1 (as found), and normalised. The exponent is searched
so that the mix is as even as asked for without repeating a small source too
often. Every source then fills its part of the token budget with whole passes
over its documents, each in an order of its own, and the start of one more. The
result is dealt into blocks that all hold the sources at their weights.

All steps are DataFrame operations. Running totals are taken in two levels, of
about the square root of a source's documents each, so a large source is never
sorted in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.session import checkpoint_ready

# How even the mix shall be: its entropy as a share of that of equal weights.
TARGET_EVENNESS = 0.97
# No source is read more often than this for one budget.
MAX_PASSES = 4.0
BLOCK_TOKENS = 1_000_000

_POINTS = 16
_ROUNDS = 7


@dataclass(frozen=True)
class Mix:
    """An exponent and what follows from it for a table of sources."""

    exponent: float
    entropy: float
    most_passes: float
    log_scale: float


def _measure(sources: DataFrame, exponents: list[float], budget: float) -> list[Mix]:
    """Entropy and highest number of passes at each exponent, in one aggregation over the sources."""
    size = F.log("tokens")
    largest, smallest = sources.agg(F.max(size), F.min(size)).first()
    near = size - F.lit(largest)
    sums = [x for a in exponents for x in (F.sum(F.exp(near * a)), F.sum(F.exp(near * a) * near))]
    found = sources.agg(*[x.alias(f"s{k}") for k, x in enumerate(sums)]).first()
    mixes = []
    for k, a in enumerate(exponents):
        total, weighted = found[2 * k], found[2 * k + 1]
        log_scale = math.log(total) + a * largest
        most = budget * math.exp(max((a - 1) * smallest, (a - 1) * largest) - log_scale)
        mixes.append(Mix(a, math.log(total) - a * weighted / total, most, log_scale))
    return mixes


def find_exponent(sources: DataFrame, budget: float, evenness: float = TARGET_EVENNESS, max_passes: float = MAX_PASSES) -> Mix:
    """The largest exponent that reaches ``evenness``, raised as far as ``max_passes`` demands.

    Entropy and passes both fall as the exponent grows, so both limits are
    found by bisection, with four halvings in each pass over the sources. A
    budget that needs more than ``max_passes`` even at exponent 1 keeps 1.
    """
    target = evenness * math.log(max(1, sources.count()))

    def search(holds) -> float:
        """The smallest exponent at which ``holds`` is true, which stays true above it; 1 if there is none."""
        low, high = 0.0, 1.0
        for _ in range(_ROUNDS):
            points = [low + (high - low) * k / _POINTS for k in range(_POINTS + 1)]
            true = [m.exponent for m in _measure(sources, points, budget) if holds(m)]
            if not true:
                return 1.0
            high = true[0]
            low = max([p for p in points if p < high], default=high)
        return high

    even = search(lambda m: m.entropy <= target + 1e-12)
    few = search(lambda m: m.most_passes <= max_passes)
    return _measure(sources, [max(even, few)], budget)[0]


def mix_sources(
    docs: DataFrame,
    budget: int | None = None,
    evenness: float = TARGET_EVENNESS,
    max_passes: float = MAX_PASSES,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """The documents to read, in order of ``mix_block`` and ``mix_order``.

    ``budget`` counts tokens (words between white space) and is the size of
    ``docs`` unless given. A document comes once in every ``mix_pass`` that
    reaches it; each source meets its part of the budget with less than one
    document too many. Texts without a word are left out. Rows without a
    source are one source, and repeated rows count each. Returns ``doc_id``,
    ``source``, ``n_tokens``, ``mix_pass``, ``mix_block`` and ``mix_order``.
    """
    checkpoint_ready(docs.sparkSession)
    sized = docs.select("doc_id", "source", F.regexp_count("text", F.lit(r"\S+")).cast("long").alias("n_tokens"))
    sized = sized.where("n_tokens > 0").checkpoint()
    sources = sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("n_docs")).checkpoint()
    found = sources.agg(F.sum("tokens")).first()[0] or 0
    empty = found == 0
    budget = float(found if budget is None else budget)
    mix = Mix(1.0, 0.0, 1.0, 0.0) if empty else find_exponent(sources, budget, evenness, max_passes)
    part = budget * F.exp(mix.exponent * F.log("tokens") - mix.log_scale)
    plan = sources.select(F.col("source").alias("from"), "tokens", "n_docs", part.alias("part"))
    plan = plan.withColumn("passes", F.floor((F.col("part") - 1e-6) / F.col("tokens")))

    # One row for each document and pass, in an order that differs by pass.
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("from"))).drop("from")
    rows = rows.withColumn("mix_pass", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passes"))))
    rows = rows.withColumn("draw", F.xxhash64("doc_id", "mix_pass"))
    rows = rows.withColumn("shelf", F.pmod("draw", F.ceil(F.sqrt("n_docs"))))
    # The draw's remainder chose the shelf; another hash orders it.
    rows = rows.withColumn("mix_order", F.xxhash64("draw"))
    shelf = ["source", "mix_pass", "shelf"]
    totals = rows.groupBy(*shelf).agg(F.sum("n_tokens").alias("held"))
    before = Window.partitionBy("source", "mix_pass").orderBy("shelf").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(c).alias(f"_{c}") for c in shelf], F.coalesce(F.sum("held").over(before), F.lit(0)).alias("shelf_start"))
    within = Window.partitionBy(*shelf).orderBy("mix_order", "doc_id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("start", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("mix_pass") == F.col("_mix_pass")) & (F.col("shelf") == F.col("_shelf"))
    placed = rows.join(totals, same)
    place = F.col("mix_pass") * F.col("tokens") + F.col("shelf_start") + F.col("start")
    blocks = max(1, math.ceil(budget / block_tokens))
    return (
        placed.withColumn("place", place)
        .where("place < part")
        .select(
            "doc_id", "source", "n_tokens", "mix_pass", F.floor(F.col("place") / F.col("part") * blocks).alias("mix_block"), "mix_order"
        )
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training order of the corpus with its sources mixed."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))


def mixed_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents of the mix with all their columns, once for each pass of the mix that reads them.

    Columns of ``docs`` that are named like those of the mix are replaced by them.
    """
    order = mix_sources(docs).select(F.col("doc_id").alias("mix_doc_id"), "mix_pass", "mix_block", "mix_order")
    order = order.dropDuplicates(["mix_doc_id", "mix_pass"])
    docs = docs.drop("mix_doc_id", "mix_pass", "mix_block", "mix_order")
    return docs.join(order, F.col("doc_id").eqNullSafe(F.col("mix_doc_id"))).drop("mix_doc_id")
