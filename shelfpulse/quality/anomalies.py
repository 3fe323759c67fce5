"""Detect time series anomalies that column constraints do not catch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit

from shelfpulse.analytics.bases import with_median_price
from shelfpulse.functions.columns import named_exprs
from shelfpulse.sources.schemas import PRICE_HISTORY, RANK_HISTORY
from shelfpulse.sources.tables import Source, read_table


def price_anomaly_audit(
    spark: SparkSession, source: Source, factor: int = 10
) -> DataFrame:
    """Return prices at least `factor` times above or below their product's lower median.

    A price displayed without a decimal separator is parsed as 100 times its actual value.
    Where that explains the outlier, `likely_price` holds the corrected price.
    """
    is_separator_missing = "price BETWEEN 50 * usual_price AND 200 * usual_price"
    return (
        with_median_price(read_table(spark, source, PRICE_HISTORY))
        .where(
            f"price >= {factor:d} * usual_price OR {factor:d} * price <= usual_price"
        )
        .select(
            "asin",
            "price_date",
            "price",
            *named_exprs(
                median_price="double(usual_price)",
                likely_price=f"if({is_separator_missing}, CAST(price * 0.01 AS decimal(10,2)), NULL)",
            ),
        )
    )


def crawl_gap_report(
    spark: SparkSession, source: Source, as_of: date | None = None
) -> DataFrame:
    """Return the gaps in each category's history with an estimated number of missed runs.

    Crawl frequency varies from daily to weekly, so the expected interval is the median number of
    days between crawls. An open gap has a null `resumed_on` and is measured up to `as_of`, which
    defaults to the latest crawl date across all categories.
    """
    crawl_dates = read_table(spark, source, RANK_HISTORY).selectExpr(
        "category", "date(scraped_at) AS last_listed_on"
    )
    cutoff_date = (
        lit(as_of) if as_of else crawl_dates.agg(F.max("last_listed_on")).scalar()
    )
    resumed_on = (
        "lead(last_listed_on) OVER (PARTITION BY category ORDER BY last_listed_on)"
    )
    median_interval = "percentile(datediff(resumed_on, last_listed_on), 0.5) OVER (PARTITION BY category)"
    return (
        crawl_dates.where(col("last_listed_on") <= cutoff_date)
        .distinct()
        .select("*", *named_exprs(resumed_on=resumed_on))
        .withColumn(
            "gap_days", datediff(coalesce("resumed_on", cutoff_date), "last_listed_on")
        )
        .select("*", *named_exprs(usual_gap_days=median_interval))
        .select(
            "*", *named_exprs(missed_runs="int(round(gap_days / usual_gap_days)) - 1")
        )
        .where("missed_runs > 0")
    )
