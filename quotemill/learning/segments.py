"""K-means clustering of tickers by return, risk and liquidity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, lit, stddev_pop

from quotemill.session import checkpoint

MIN_DAYS = 60

# Features with a standard deviation at or below this are treated as constant and excluded.
_ROUNDING_TOLERANCE = 1e-9

# K-means always converges, so the iteration count is effectively unlimited.
_NO_LIMIT = 2**31 - 1

_FEATURES = {
    "mean_return_pct": "avg(return_pct)",
    "sd_return_pct": "stddev_samp(return_pct)",
    "log_turnover": "avg(ln(close_price) + ln(volume))",
}


def segment_tickers(
    returns: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Cluster tickers with enough trading days into segments using three standardised features."""
    features = checkpoint(
        returns.filter("volume > 0")
        .groupBy("ticker")
        .agg(
            count("*").alias("n_days"),
            *(expr(sql).alias(name) for name, sql in _FEATURES.items())
        )
        .filter(col("n_days") >= MIN_DAYS)
        .drop("n_days")
    )
    feature_stats = features.agg(
        *(array(avg(name), stddev_pop(name)) for name in _FEATURES)
    ).first()
    z_scores = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, feature_stats)
        if stddev and stddev > _ROUNDING_TOLERANCE
    ]
    if not z_scores:
        return features.withColumn("segment", lit(0))

    assembled = features.withColumn("features", array_to_vector(array(*z_scores)))
    kmeans = KMeans(
        k=n_segments, seed=seed, maxIter=_NO_LIMIT, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(assembled).transform(assembled).drop("features")
