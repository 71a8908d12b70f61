"""Learning and scoring on daily bars: direction model, volume forecast,
anomaly scores and return clusters.

Features come from bounded per-symbol windows over the current daily bars
(one row per trading day), models train with Spark ML's distributed
optimisers, and k-means keeps only its k centres on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.analytics import daily_returns
from quotelake.operators.bars import decode_raw, valid_day
from quotelake.workspace import kept

DIRECTION_FEATURES = ["r1", "r2", "r3", "r5_mean", "r20_vol", "range_pct", "log_volume_ratio"]


def _by_ticker():
    return Window.partitionBy("ticker").orderBy("day")


def bar_features(latest: DataFrame) -> DataFrame:
    """Per symbol and day: recent returns, volatility, range and volume level,
    plus whether the next close is above today's (``label``; null on the last day)."""
    w = _by_ticker()
    bars = daily_returns(latest.dropna(subset=["ticker", "day"]), "high", "low", "volume")
    next_close = F.lead("close").over(w)
    return bars.select(
        "ticker",
        "day",
        F.col("simple_return").alias("r1"),
        F.lag("simple_return", 1).over(w).alias("r2"),
        F.lag("simple_return", 2).over(w).alias("r3"),
        F.avg("simple_return").over(w.rowsBetween(-4, 0)).alias("r5_mean"),
        F.stddev_samp("simple_return").over(w.rowsBetween(-19, 0)).alias("r20_vol"),
        F.when(F.col("close") > 0, (F.col("high") - F.col("low")) / F.col("close")).alias("range_pct"),
        F.log1p("volume").alias("log_volume"),
        F.avg(F.log1p("volume")).over(w.rowsBetween(-20, -1)).alias("log_volume_base"),
        F.when(next_close.isNotNull() & F.col("close").isNotNull(), (next_close > F.col("close")).cast("double")).alias("label"),
    ).withColumn("log_volume_ratio", F.col("log_volume") - F.col("log_volume_base"))


def _time_split(df: DataFrame, holdout: float):
    """The day before which rows train; later days are held out."""
    days = df.select(F.unix_date("day").alias("d"))
    cut = days.approxQuantile("d", [1 - holdout], 0.001)
    return F.unix_date("day") <= F.lit(int(cut[0]) if cut else 0)


def next_close_direction(latest: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Probability that each symbol's next close is above today's.

    A logistic regression on standardised bar features, trained on the
    earlier days and scored on every day; ``split`` marks the held-out later
    days on which its accuracy is measured. A bar that lacks a feature, such as
    a symbol's first, stays with a null probability.
    """
    # Kept, as the split, the training and the scores each read them.
    feats = kept(bar_features(latest), "direction_features")
    train_rows = _time_split(feats, holdout)
    data = feats.withColumn("split", F.when(train_rows, "train").otherwise("test"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=DIRECTION_FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )
    fitted = pipeline.fit(data.where(F.col("split") == "train").dropna(subset=[*DIRECTION_FEATURES, "label"])).stages
    # Plain column arithmetic scores the rows, so the result holds no model object.
    logit = F.lit(float(fitted[2].intercept))
    for name, slope, deviation in zip(DIRECTION_FEATURES, fitted[2].coefficients, fitted[1].std):
        logit = logit + F.col(name) * float(slope / deviation if deviation else 0.0)
    prob_up = 1 / (1 + F.exp(-logit))
    return data.select(
        "ticker",
        "day",
        "split",
        prob_up.alias("probability_up"),
        (prob_up > 0.5).alias("predicted_up"),
        F.col("label").cast("boolean").alias("actual_up"),
    )


def volume_forecast(latest: DataFrame, holdout: float = 0.2) -> DataFrame:
    """Next-day volume forecast per symbol from its daily history.

    A linear model of next-day log volume on recent log volumes, fitted on
    earlier days; the forecast is made from each symbol's last day. The
    held-out mean absolute error of the model and of the naive 20-day mean
    are returned alongside, so users can see the model earns its place.
    """
    w = _by_ticker()
    lv = F.log1p("volume")
    rows = latest.where(F.col("volume").isNotNull()).select(
        "ticker",
        "day",
        lv.alias("lv0"),
        F.coalesce(F.lag(lv, 1).over(w), lv).alias("lv1"),  # a first bar stands for the one before it
        F.avg(lv).over(w.rowsBetween(-4, 0)).alias("lv5"),
        F.avg(lv).over(w.rowsBetween(-19, 0)).alias("lv20"),
        F.lead(lv).over(w).alias("target"),
        F.row_number().over(w.orderBy(F.col("day").desc())).alias("from_end"),
    )
    inputs = ["lv0", "lv1", "lv5", "lv20"]
    known = kept(rows.dropna(subset=inputs), "volume_features")  # read by the split, the training and the scores
    train_rows = _time_split(known, holdout)
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    fitted = LinearRegression(featuresCol="features", labelCol="target", regParam=0.001).fit(
        assembler.transform(known.where(train_rows & F.col("target").isNotNull()))
    )
    scored = fitted.transform(assembler.transform(known))
    held = scored.where(~train_rows & F.col("target").isNotNull()).agg(
        F.avg(F.abs(F.expm1("prediction") - F.expm1("target"))).alias("model_mae"),
        F.avg(F.abs(F.expm1("lv20") - F.expm1("target"))).alias("naive_mae"),
    ).first()
    return scored.where(F.col("from_end") == 1).select(
        "ticker",
        F.col("day").alias("last_day"),
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast_volume"),
        F.expm1("lv20").alias("naive_volume"),
        F.lit(held["model_mae"] if held else None).cast("double").alias("holdout_model_mae"),
        F.lit(held["naive_mae"] if held else None).cast("double").alias("holdout_naive_mae"),
    )


#: Deviations of returns and log volumes below these count as these, so a flat history can still show an outlier.
LEAST_RETURN_DEVIATION, LEAST_VOLUME_DEVIATION = 1e-3, 1e-2


def bar_anomaly_scores(raw: DataFrame, latest: DataFrame, lookback: int = 20, threshold: float = 4.0) -> DataFrame:
    """Score every stored snapshot bar against its symbol's own recent history.

    For each (ticker, day) the history is the previous ``lookback`` current
    bars: mean and deviation of their returns and log volumes. A stored bar's
    return (against the previous current close) and log volume become
    z-scores; the score is the larger absolute one, and bars above
    ``threshold`` are flagged. Stored bars meet their history by an equi-join
    on (ticker, day).
    """
    w = _by_ticker()
    hist = w.rowsBetween(-lookback, -1)
    returns = daily_returns(latest)
    history = returns.join(latest.select("ticker", "day", "volume"), ["ticker", "day"]).select(
        "ticker",
        "day",
        F.lag("close").over(w).alias("prev_close"),
        F.avg("simple_return").over(hist).alias("ret_mean"),
        F.stddev_samp("simple_return").over(hist).alias("ret_std"),
        F.avg(F.log1p("volume")).over(hist).alias("lv_mean"),
        F.stddev_samp(F.log1p("volume")).over(hist).alias("lv_std"),
    )
    # Every distinct stored row, so a second, faulty row of a day is scored too.
    stored = decode_raw(raw).where(valid_day()).select("ticker", "day", "ingest_date", "close", "volume").distinct()
    scored = stored.join(history, ["ticker", "day"]).select(
        "ticker",
        "day",
        "ingest_date",
        "close",
        "volume",
        F.when(
            F.col("prev_close") != 0,
            ((F.col("close") / F.col("prev_close") - 1) - F.col("ret_mean")) / F.greatest("ret_std", F.lit(LEAST_RETURN_DEVIATION)),
        ).alias("z_return"),
        ((F.log1p("volume") - F.col("lv_mean")) / F.greatest("lv_std", F.lit(LEAST_VOLUME_DEVIATION))).alias("z_volume"),
    )
    score = F.greatest(F.abs("z_return"), F.abs("z_volume"))
    return scored.withColumn("score", score).withColumn("anomalous", F.coalesce(F.col("score") > threshold, F.lit(False)))


def return_points(latest: DataFrame, min_returns: int = 20) -> DataFrame:
    """Per symbol with enough returns: (mean, sample deviation) of its daily returns."""
    r = daily_returns(latest)
    return (
        r.groupBy("ticker")
        .agg(
            F.count("simple_return").alias("n"),
            F.avg("simple_return").alias("mean_return"),
            F.stddev_samp("simple_return").alias("volatility"),
        )
        .where(F.col("n") >= min_returns)
        .drop("n")
    )


def kmeans_clusters(points: DataFrame, k: int = 4, max_rounds: int = 100) -> DataFrame:
    """Lloyd's k-means on (mean_return, volatility) with a fixed start.

    Start: the points of the k symbols first in binary string order. Each
    round assigns every point to its nearest centre (ties to the lower
    number) and moves centres to their points' mean (an empty cluster keeps
    its centre), until centres stop moving or ``max_rounds`` pass. Points
    stay distributed; only the k centres travel to the driver each round.
    """
    pts = points.select("ticker", "mean_return", "volatility").persist()
    try:
        start = pts.orderBy(F.col("ticker").cast("binary")).limit(k).collect()
        centres = [(r["mean_return"], r["volatility"]) for r in start]
        k = len(centres)
        if k == 0:
            return pts.select("ticker", F.lit(None).cast("int").alias("cluster"), "mean_return", "volatility")
        for _ in range(max_rounds):
            assigned = _assign(pts, centres)
            means = {
                r["cluster"]: (r["m"], r["v"])
                for r in assigned.groupBy("cluster").agg(F.avg("mean_return").alias("m"), F.avg("volatility").alias("v")).collect()
            }
            moved = [means.get(i, centres[i]) for i in range(k)]
            if moved == centres:
                break
            centres = moved
        return _assign(pts, centres).select("ticker", "cluster", "mean_return", "volatility")
    finally:
        pts.unpersist()


def _assign(points: DataFrame, centres) -> DataFrame:
    """Nearest centre per point; strict comparisons send ties to the lower number."""
    dist = [
        (F.col("mean_return") - F.lit(float(m))) ** 2 + (F.col("volatility") - F.lit(float(v))) ** 2 for m, v in centres
    ]
    best = F.lit(0)
    best_d = dist[0]
    for i in range(1, len(dist)):
        closer = dist[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dist[i]).otherwise(best_d)
    return points.withColumn("cluster", best.cast("int"))

