"""Currency values that agree with all quoted pairs as well as one value each can."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOME = "USD"


def pair_links(curves: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per snapshot and two listed currencies: the number of spot prices and the sum of their logarithms."""
    listed = instruments.where(F.col("base_ccy") != F.col("quote_ccy")).select("instrument", "base_ccy", "quote_ccy")
    quoted = curves.where(F.col("spot") > 0).select("snapshot_ts", "instrument", "spot").join(listed, "instrument")
    return quoted.groupBy("snapshot_ts", "base_ccy", "quote_ccy").agg(F.count(F.lit(1)).alias("quotes"), F.sum(F.log(F.col("spot").cast("double"))).alias("log_spots"))


def fit_values(base: np.ndarray, quote: np.ndarray, quotes: np.ndarray, log_spots: np.ndarray, home: str = HOME) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Currencies linked to ``home``, their least-squares values in it, and how many prices contain each."""
    names, ends = np.unique(np.concatenate([base, quote]), return_inverse=True)
    a, b = ends[: len(base)], ends[len(base) :]
    linked = names == home
    while True:
        wider = linked.copy()
        wider[a[linked[b]]] = True
        wider[b[linked[a]]] = True
        if (wider == linked).all():
            break
        linked = wider
    # Normal equations: at the least sum, each currency's errors cancel out.
    size = len(names)
    matrix, right = np.zeros((size, size)), np.zeros(size)
    for i, j, sign in ((a, b, 1.0), (b, a, -1.0)):
        np.add.at(matrix, (i, i), quotes)
        np.add.at(matrix, (i, j), -quotes)
        np.add.at(right, i, sign * log_spots)
    pairs = np.diag(matrix).astype("int64")
    free = np.flatnonzero(linked & (names != home))
    logs = np.zeros(size)
    if len(free):
        logs[free] = np.linalg.solve(matrix[np.ix_(free, free)], right[free])
    return names[linked], np.exp(logs[linked]), pairs[linked]


def currency_values(links: DataFrame, home: str = HOME) -> DataFrame:
    """One value per snapshot and currency that quoted pairs link to ``home``, whose own value is 1.

    The values have the least sum of squared differences between the logarithm
    of each price and that of its two currencies' values. A snapshot's group
    has at most one row per two listed currencies, however many quotes there are.
    """

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        names, values, pairs = fit_values(
            group["base_ccy"].to_numpy(dtype=object).astype(str), group["quote_ccy"].to_numpy(dtype=object).astype(str),
            group["quotes"].to_numpy(dtype=float), group["log_spots"].to_numpy(dtype=float), home,
        )
        return pd.DataFrame({"snapshot_ts": group["snapshot_ts"].iloc[0], "currency": names, "usd_value": values, "pairs": pairs})

    return links.groupBy("snapshot_ts").applyInPandas(fit, "snapshot_ts timestamp, currency string, usd_value double, pairs long")
