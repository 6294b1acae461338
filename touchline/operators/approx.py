"""Cheap estimates: distinct visitors, quantiles and the most frequent paths.

Distinct counts use Spark's DataSketches HLL sketches (``hll_sketch_agg``):
they merge map-side, so a hot key costs no more than any other, and small
groups stay in the sketch's list and set modes, which are exact up to rare
hash coincidences, while large groups switch to HLL registers of fixed
size (relative error about 1.04 / sqrt(2^lg_k)).
Quantiles use ``percentile_approx`` (a mergeable Greenwald-Khanna summary).
The most frequent paths come from a Misra-Gries summary: every partition
keeps at most ``k`` counters over its rows in bounded memory, summaries are
merged by adding counters, and each estimate is below the true count by at
most N / (k + 1) for N rows in total.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_estimate(col: str, lg_k: int = 14) -> Column:
    """HLL sketch estimate of distinct non-null values, as a double.

    The sketch skips empty text, so every value gets a letter in front.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("v"), F.col(col).cast("string")), lg_k)).cast("double")


def quantiles(values: DataFrame, col: str, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``col``: one row per q with ``value_ms``.

    With ``accuracy`` a, the returned value's rank is within n / a of q * n.
    """
    est = values.agg(F.percentile_approx(col, list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))
    return est.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.v").cast("double").alias("value_ms")
    )


def _misra_gries(batches: Iterator[pd.DataFrame], col: str, k: int) -> Iterator[pd.DataFrame]:
    counters: dict = {}
    for pdf in batches:
        for value, n in pdf[col].value_counts(dropna=False).items():
            counters[value] = counters.get(value, 0) + int(n)
        if len(counters) > k:
            cut = sorted(counters.values(), reverse=True)[k]
            counters = {v: n - cut for v, n in counters.items() if n > cut}
    yield pd.DataFrame({col: pd.Series(list(counters.keys()), dtype="object"), "count_estimate": pd.Series(list(counters.values()), dtype="int64")})


def heavy_hitters(rows: DataFrame, col: str, top: int = 20, k: int = 2_000) -> DataFrame:
    """The ``top`` most frequent values of ``col`` with their estimated counts.

    Each estimate is at most N / (k + 1) below the true count; the top is a
    bounded top-k over the merged counters.
    """
    schema = f"{col} string, count_estimate long"
    summaries = rows.select(col).mapInPandas(lambda it: _misra_gries(it, col, k), schema)
    merged = summaries.groupBy(col).agg(F.sum("count_estimate").alias("count_estimate"))
    return merged.orderBy(F.desc("count_estimate"), F.asc(col)).limit(top).select(
        col, F.col("count_estimate").cast("double").alias("count_estimate")
    )
