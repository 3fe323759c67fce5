"""Segment products by ranking behaviour, e.g. consistently high, volatile or rarely ranked."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from shelfpulse.analytics.bases import build_exact_rank_stats_sql
from shelfpulse.functions.columns import named_exprs
from shelfpulse.operators.picks import top_rows
from shelfpulse.sources.schemas import RANK_HISTORY, Table
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, publish, read_table

SEGMENT_CENTRES = Table("models", "rank_segment_centres")

_MIN_OBSERVATIONS = 3
_FEATURES = ["avg_rank", "std_rank", "log_observations"]


def product_rank_segments(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    segments: int = 4,
    seed: int = 1,
) -> DataFrame:
    """Cluster products with k-means on the mean, standard deviation and count of their ranks.

    Segments are numbered from 0, best mean rank first. Writes their centroids and sizes.
    """
    rank_stats = materialize(
        read_table(spark, source, RANK_HISTORY)
        .groupBy("asin")
        .agg(
            *named_exprs(
                observations="count(*)",
                log_observations="ln(count(*))",
                **build_exact_rank_stats_sql(),
            )
        )
        .where(f"observations >= {_MIN_OBSERVATIONS}")
    )
    clustered = _with_cluster(rank_stats, segments, seed)
    cluster_stats = clustered.groupBy("cluster").agg(
        *named_exprs(
            products="count(*)", **{feature: f"avg({feature})" for feature in _FEATURES}
        )
    )
    ranked_clusters = top_rows(
        cluster_stats, segments, "avg_rank", "cluster", position="place"
    )
    centroids = ranked_clusters.selectExpr(
        "place - 1 AS segment", *cluster_stats.columns
    )
    segment_lookup = publish(source, output_dir, SEGMENT_CENTRES, centroids).select(
        "cluster", "segment"
    )
    return clustered.join(broadcast(segment_lookup), "cluster").select(
        "asin", "observations", "avg_rank", "std_rank", "segment"
    )


def _with_cluster(rank_stats: DataFrame, segments: int, seed: int) -> DataFrame:
    if rank_stats.select(*_FEATURES).distinct().limit(2).count() < 2:
        # Spark's k-means fails with fewer than two distinct points.
        return rank_stats.withColumn("cluster", lit(0))
    assembled = VectorAssembler(inputCols=_FEATURES, outputCol="point").transform(
        rank_stats
    )
    scaler = StandardScaler(withMean=True, inputCol="point", outputCol="features")
    scaled = scaler.fit(assembled).transform(assembled)
    estimator = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.005, predictionCol="cluster"
    )
    return estimator.fit(scaled).transform(scaled)
