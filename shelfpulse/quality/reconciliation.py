"""Reconcile daily product prices across the three tables that store them."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import named_exprs
from shelfpulse.sources.schemas import (
    PRICE_HISTORY,
    PRODUCT_DETAILS,
    RANK_HISTORY,
    Table,
)
from shelfpulse.sources.tables import Source, publish, read_tables

PRICE_FINDINGS = Table("reports", "price_findings", monthly_by="price_date")

_PRODUCT_DAY_KEY = ["asin", "price_date"]
_PRICE_COLUMNS = ["detail_price", "history_price", "rank_price"]

_FINDING_CONDITIONS = {
    "detail_missing": "detail_price IS NULL",
    "history_missing": "history_price IS NULL",
    "rank_missing": "is_ranked AND rank_price IS NULL",
    "history_differs": "history_price <> detail_price",
    "rank_differs": "rank_price <> coalesce(history_price, detail_price) AND was_seen IS NULL",
}


def price_reconciliation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write price mismatches between details, price history and rank history per product and day.

    A price is `_missing` only if another table has one. A rank may use any price scraped that day,
    so it `_differs` only if it matches none of them. Non-positive prices are treated as null.
    """
    details, prices, ranks = read_tables(
        spark, source, PRODUCT_DETAILS, PRICE_HISTORY, RANK_HISTORY
    )
    detail_prices = details.where("price > 0 AND scraped_at IS NOT NULL").selectExpr(
        "asin",
        "date(scraped_at) AS price_date",
        "struct(scraped_at, id, price) AS visit",
    )
    history_prices = prices.selectExpr(*_PRODUCT_DAY_KEY, "struct(id, price) AS stored")
    rank_prices = ranks.selectExpr(
        "asin",
        "date(scraped_at) AS price_date",
        "struct(id, price_on_date AS price) AS listed",
    )
    daily_prices = (
        detail_prices.unionByName(history_prices, allowMissingColumns=True)
        .unionByName(rank_prices, allowMissingColumns=True)
        .groupBy(*_PRODUCT_DAY_KEY)
        .agg(
            *named_exprs(
                detail_price="max(visit).price",
                history_price="if(max(stored).price > 0, max(stored).price, NULL)",
                rank_price="if(min(listed).price > 0, min(listed).price, NULL)",
                is_ranked="count(listed) > 0",
            )
        )
        .dropna(how="all", subset=_PRICE_COLUMNS)
    )
    observed_prices = detail_prices.selectExpr(
        *_PRODUCT_DAY_KEY, "visit.price AS rank_price", "true AS was_seen"
    ).distinct()
    findings_sql = ", ".join(
        f"if({condition}, '{finding}', NULL)"
        for finding, condition in _FINDING_CONDITIONS.items()
    )
    findings = daily_prices.join(
        observed_prices, [*_PRODUCT_DAY_KEY, "rank_price"], "left"
    ).selectExpr(
        *_PRODUCT_DAY_KEY,
        f"explode(array_compact(array({findings_sql}))) AS finding",
        *_PRICE_COLUMNS,
    )
    return publish(source, output_dir, PRICE_FINDINGS, findings)
