"""Learned quote behaviour: next-minute forecasts and anomaly flags.

Both are fitted with distributed aggregates only. The forecast is a per-key
ridge regression solved in closed form from sums (n, sum x, sum y, sum xy,
sum x^2); the anomaly model is a per-key median and median absolute
deviation from quantile sketches. No group is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.operators.analytics import latency_ms
from quoteloom.operators.scan import DEFAULT_CHUNK, Running, chunk_of, running_extrema

KEYS = ["instrument", "tenor"]

# Scale factor turning a median absolute deviation into a standard deviation
# for normally distributed data.
MAD_TO_SIGMA = 1.4826


def bar_returns_features(bars: DataFrame, reach: float = 3.0) -> DataFrame:
    """Per bar: its close, the previous bar's return and the next bar's return (as doubles).

    For fitting, returns count up to ``reach`` times the size that nine in
    ten non-zero returns of their key stay below, so that a dirty price (a zero or
    negative bid passes validation) cannot dominate a fit, while keys that
    move much keep their moves. Bars of one key
    are one per minute of history, so this window is bounded by the time
    span, not by the quote volume.
    """
    w = Window.partitionBy(*KEYS).orderBy("minute")
    close = F.col("close").cast("double")
    prev = F.lag(close).over(w)
    nxt = F.lead(close).over(w)

    def limited(r):
        return F.when(r.isNotNull(), F.greatest(F.least(r, F.col("__limit")), -F.col("__limit")))

    returns = bars.select(
        *KEYS,
        "minute",
        close.alias("close_d"),
        F.when(prev > 0, close / prev - 1.0).alias("x"),
        F.when(close > 0, nxt / close - 1.0).alias("y_raw"),
        F.lead("minute").over(w).alias("next_minute"),
        F.percent_rank().over(w).alias("position"),
    )
    usual = F.percentile_approx(F.abs(F.nullif("y_raw", F.lit(0.0))), 0.9).over(Window.partitionBy(*KEYS))
    scaled = returns.withColumn("__limit", usual * reach)
    return scaled.withColumns({"x": limited(F.col("x")), "y": limited(F.col("y_raw"))}).drop("__limit")


def fit_next_minute(bars: DataFrame, train_share: float = 0.7, ridge: float = 1.0) -> DataFrame:
    """Fit ``next_return = a + b * last_return`` per key on its earliest bars; score the rest.

    Returns one row per key: coefficients, training size, held-out mean
    absolute error of the model and of the no-change forecast (in price), the
    key's last bar and the forecast close of the minute after it. ``ridge``
    shrinks the slope towards zero (in units of the return variance) so keys
    with few bars fall back to a drift-only model.
    """
    feats = bar_returns_features(bars)
    train = feats.where((F.col("position") < train_share) & F.col("x").isNotNull() & F.col("y").isNotNull())
    sums = train.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    mean_x = F.col("sx") / F.col("n")
    mean_y = F.col("sy") / F.col("n")
    cov = F.col("sxy") - F.col("n") * mean_x * mean_y
    var = F.col("sxx") - F.col("n") * mean_x * mean_x
    slope = cov / (var + F.lit(ridge) * (var / F.col("n") + F.lit(1e-12)))
    model = sums.select(*KEYS, "n", slope.alias("b"), mean_y.alias("__my"), mean_x.alias("__mx")).select(
        *KEYS, "n", "b", (F.col("__my") - F.col("b") * F.col("__mx")).alias("a")
    )
    scored = feats.join(model, on=KEYS, how="inner")
    predicted = F.col("close_d") * (1.0 + F.col("a") + F.col("b") * F.coalesce(F.col("x"), F.lit(0.0)))
    actual = F.col("close_d") * (1.0 + F.col("y_raw"))
    test = scored.where((F.col("position") >= train_share) & F.col("y_raw").isNotNull())
    errors = test.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(F.abs(predicted - actual)).alias("mae_model"),
        F.avg(F.abs(F.col("close_d") - actual)).alias("mae_last_close"),
    )
    last = scored.groupBy(*KEYS).agg(
        F.max(F.struct("minute", "close_d", "x", "a", "b", "n")).alias("__l")
    )
    forecast = last.select(
        *KEYS,
        F.col("__l.minute").alias("last_minute"),
        F.col("__l.close_d").alias("last_close"),
        (F.col("__l.minute") + F.expr("INTERVAL 1 MINUTE")).alias("forecast_minute"),
        (F.col("__l.close_d") * (1.0 + F.col("__l.a") + F.col("__l.b") * F.coalesce(F.col("__l.x"), F.lit(0.0))))
        .alias("forecast_close"),
        F.col("__l.a").alias("drift"),
        F.col("__l.b").alias("ar1"),
        F.col("__l.n").alias("n_train"),
    )
    return forecast.join(errors, on=KEYS, how="left")


def anomaly_flags(accepted: DataFrame, threshold: float = 6.0, chunk: str = DEFAULT_CHUNK) -> DataFrame:
    """Accepted quotes whose mid move, relative spread or latency is far from their key's norm.

    For each (instrument, tenor) the median and median absolute deviation of
    three measures are learned from all its accepted quotes: the log-change
    of the mid against the previous accepted mid, the spread relative to the
    mid, and the feed latency. A quote is flagged where a measure lies more
    than ``threshold`` robust standard deviations from the median.
    """
    staged = accepted.withColumn("__chunk", chunk_of(F.col("arrival_ts"), chunk))
    prev = running_extrema(
        staged, KEYS, "__chunk", ["seq"], [Running("__prev", "max", F.struct("seq", "mid"))], inclusive=False
    )
    mid = F.col("mid").cast("double")
    pmid = F.col("__prev.mid").cast("double")
    measured = prev.select(
        "seq", "feed", "ts", *KEYS, "mid", "bid", "ask",
        F.when((mid > 0) & (pmid > 0), F.log(mid / pmid)).alias("move"),
        F.when(mid != 0, (F.col("ask") - F.col("bid")).cast("double") / F.abs(mid)).alias("rel_spread"),
        latency_ms(F.col("arrival_ts"), F.col("ts")).alias("latency"),
    )
    measures = ["move", "rel_spread", "latency"]
    medians = measured.groupBy(*KEYS).agg(
        *[F.percentile_approx(m, 0.5, 10_000).alias(f"{m}_med") for m in measures]
    )
    with_med = measured.join(medians, on=KEYS)
    mads = with_med.groupBy(*KEYS).agg(
        *[F.percentile_approx(F.abs(F.col(m) - F.col(f"{m}_med")), 0.5, 10_000).alias(f"{m}_mad") for m in measures]
    )
    scored = with_med.join(mads, on=KEYS)
    scores = {
        m: F.abs(F.col(m) - F.col(f"{m}_med")) / (F.lit(MAD_TO_SIGMA) * F.col(f"{m}_mad")) for m in measures
    }
    out = scored.select(
        "seq", "feed", "ts", *KEYS, "mid", "bid", "ask",
        *[F.when(F.col(f"{m}_mad") > 0, scores[m]).alias(f"{m}_score") for m in measures],
    )
    flag = {m: F.coalesce(F.col(f"{m}_score") > threshold, F.lit(False)) for m in measures}
    return out.select(
        "*",
        flag["move"].alias("price_jump"),
        flag["rel_spread"].alias("odd_spread"),
        flag["latency"].alias("odd_latency"),
    ).where(flag["move"] | flag["rel_spread"] | flag["latency"])
