"""K-means clustering of symbols by their trading features."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions.values import as_double
from wickline.scratch import checkpoint

FEATURES = ("price_level", "liquidity", "spread")

# A standard deviation below this is rounding error, so the feature is treated as constant.
_MIN_STDDEV = 1e-12


def compute_trading_features(candles: DataFrame, min_candles: int = 20) -> DataFrame:
    """Compute each symbol's mean log close, log volume and log high/low ratio over its valid candles."""
    valid_candles = candles.filter(
        "low > 0 AND close > 0 AND volume > 0 AND high >= low"
    )
    means = valid_candles.groupBy("symbol").agg(
        F.count("*").alias("candles"),
        F.avg(F.log(as_double("close"))).alias("price_level"),
        F.avg(F.log(as_double("volume"))).alias("liquidity"),
        F.avg(F.log(as_double("high") / as_double("low"))).alias("spread"),
    )
    return means.filter(F.col("candles") >= min_candles).drop("candles")


def cluster_symbols(candles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return the trading features with a `cluster` assigned by k-means on their standardised values."""
    features_df = checkpoint(compute_trading_features(candles))
    moments = features_df.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    ).first()
    z_scores = {
        f"z_{name}": (
            (F.col(name) - mean) / stddev
            if stddev and stddev > _MIN_STDDEV
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(FEATURES, moments, strict=True)
    }
    scaled_df = features_df.withColumns(z_scores)
    k = scaled_df.select(*z_scores).distinct().limit(num_clusters).count()
    if k < 2:
        return features_df.withColumn("cluster", F.lit(0))

    # k-means can produce an empty cluster; if it does, retry with another seed.
    assembler = VectorAssembler(inputCols=list(z_scores), outputCol="features")
    for seed in range(20):
        k_means = KMeans(k=k, seed=seed, maxIter=200, tol=3e-3, predictionCol="cluster")
        model = Pipeline(stages=[assembler, k_means]).fit(scaled_df)
        if sum(size > 0 for size in model.stages[-1].summary.clusterSizes) == k:
            break
    return model.transform(scaled_df).select("symbol", *FEATURES, "cluster")
