"""Approximate, bounded-memory statistics.

* distinct counts: HyperLogLog++ (``approx_count_distinct``);
* quantiles: Greenwald-Khanna style sketches (``percentile_approx``), whose
  answers are actual values of the group with a rank error of at most
  ``n / accuracy``;
* heavy hitters: Misra-Gries summaries of ``k`` counters per partition,
  merged by summing and subtracting the (k+1)-th largest counter (the
  mergeable-summaries rule), so every estimate is at most ``N / (k + 1)``
  below the true count and memory per task is O(k).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, key: str, value: Column, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``value`` count per ``key`` (relative standard deviation ``rsd``)."""
    return df.where(value.isNotNull()).groupBy(key).agg(
        F.approx_count_distinct(value, rsd).cast("bigint").alias("est")
    )


def approx_quantiles(
    df: DataFrame,
    keys: list[str],
    value: Column,
    quantiles: list[float],
    names: list[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """``n`` and approximate quantiles of ``value`` (as doubles) per key."""
    q = F.percentile_approx(value, quantiles, accuracy)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(
        *keys, "n", *[F.col("__q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def heavy_hitters(df: DataFrame, item: Column, k: int = 100) -> DataFrame:
    """Misra-Gries estimates (``item``, ``est``) of the frequent items of ``item``.

    Each partition folds its Arrow batches into ``k`` counters; the
    summaries are summed per item and reduced by the (k+1)-th largest sum.
    Items with estimate 0 are dropped. Estimates are never above the true
    count and at most ``N / (k + 1)`` below it.
    """

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Defined here so that it is shipped to the Python workers by value.
        counters: dict[str, int] = {}
        for pdf in batches:
            for value, n in pdf["item"].value_counts(dropna=True).items():
                counters[value] = counters.get(value, 0) + int(n)
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {v: c - cut for v, c in counters.items() if c > cut}
        yield pd.DataFrame(
            {"item": pd.Series(list(counters.keys()), dtype=object),
             "count": pd.Series(list(counters.values()), dtype="int64")}
        )

    per_part = df.select(item.alias("item")).where(F.col("item").isNotNull()).mapInPandas(
        fold, "item string, count long"
    )
    merged = per_part.groupBy("item").agg(F.sum("count").alias("count"))
    kth = merged.orderBy(F.desc("count")).limit(k + 1).agg(
        F.when(F.count(F.lit(1)) > k, F.min("count")).otherwise(F.lit(0))
    ).scalar()
    return merged.select("item", (F.col("count") - kth).alias("est")).where(F.col("est") > 0)
