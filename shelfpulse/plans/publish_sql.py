"""DuckDB reference queries for the `publish` jobs."""

from shelfpulse.analytics import catalog_sql, views_sql

_VIEWS = {
    "product_rank_timeseries": views_sql.PRODUCT_RANK_TIMESERIES_SQL,
    "product_price_timeseries": views_sql.PRODUCT_PRICE_TIMESERIES_SQL,
    "product_snapshot": views_sql.PRODUCT_SNAPSHOT_SQL,
    "category_metrics": views_sql.CATEGORY_METRICS_SQL,
    "latest_product_rank": views_sql.LATEST_PRODUCT_RANK_SQL,
    "times_in_top": views_sql.TIMES_IN_TOP_SQL,
    "top_ranked_products_reviews": views_sql.TOP_RANKED_PRODUCTS_REVIEWS_SQL,
}

ANALYTICS_VIEWS_PUBLISH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({sql})"
    for name, sql in _VIEWS.items()
)

EXPLORATION_REPORT_SQL = catalog_sql.CATALOG_OVERVIEW_SQL
