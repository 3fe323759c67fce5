"""Write the analytics layer: the views for dashboards and the tables of the exploratory report."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.analytics import catalog, charts, views
from shelfpulse.concurrency import run_in_parallel
from shelfpulse.functions.columns import named_exprs
from shelfpulse.sources.schemas import REVIEWS, Table
from shelfpulse.sources.scratch import materialize
from shelfpulse.sources.tables import Source, open_warehouse, read_tables, resolve
from shelfpulse.sources.warehouse import Write

_CATALOG_TABLES = (
    views.category_metrics,
    catalog.category_coverage,
    catalog.product_rank_stats,
    catalog.most_volatile_products,
    charts.all_products_review_countries,
)

_PARTITION_COLUMNS = {"price_histogram_by_brand": "category"}


def analytics_views_publish(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Replace all views together, from one state of the tables; return their numbers of rows.

    Each can then be read as `analytics.<name>` from the warehouse, and by its name in this
    session's SQL.
    """
    source = resolve(spark, source)
    warehouse = open_warehouse(spark, source, output_dir)
    tables = [Table("analytics", view.__name__) for view in views.PUBLISHED_VIEWS]
    rows = run_in_parallel(
        spark, *(partial(view, spark, source) for view in views.PUBLISHED_VIEWS)
    )
    warehouse.commit(*map(Write, tables, rows))

    counts = []
    for table in tables:
        published = warehouse.read(table)
        published.createOrReplaceTempView(table.name)
        counts.append(
            published.agg(
                *named_exprs(view_name=f"'{table.name}'", row_count="count(*)")
            )
        )
    return reduce(DataFrame.union, counts)


def exploration_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    preview_rows: int = 5,
) -> DataFrame:
    """Write the table behind every exploratory chart and print the first rows of each.

    Returns the headline figures of the catalog. The histogram by brand gets a folder per category.
    """
    source = resolve(spark, source)
    warehouse = open_warehouse(spark, source, output_dir)
    overview = catalog.catalog_overview(spark, source)
    writes = [
        Write(Table("exploration", name, split_by=_PARTITION_COLUMNS.get(name)), rows)
        for name, rows in _build_chart_tables(spark, source).items()
    ]
    warehouse.commit(*writes)
    for write in writes if preview_rows else ():
        print(write.table.name)
        # Opening a split table would list the folder of every category.
        (write.rows if write.table.split_by else warehouse.read(write.table)).show(
            preview_rows
        )
    return overview


def _build_chart_tables(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """The charts share two bases, which are computed once."""
    history, products, details, reviews = read_tables(
        spark, source, *charts.VIEW_TABLES, REVIEWS
    )

    def of_latest_ranks() -> dict[str, DataFrame]:
        latest = charts.get_weighted_latest_ranks(history, products, details)
        boxes, outliers = charts.compute_box_plots_and_outliers(latest)
        return {
            "latest_rank_summary": charts.summarize_latest(latest),
            "price_histogram_by_brand": materialize(
                charts.histogram_by_brand(latest, details)
            ),
            "price_histogram_by_category": charts.histogram_by_category(latest),
            "price_boxplot": boxes,
            "price_outliers": outliers,
        }

    def of_top_products() -> dict[str, DataFrame]:
        top = charts.TopProductCharts(history, products, details)
        return {
            "top_ten_price_histogram": top.price_histogram(),
            "top_ten_brand_frequency": top.brand_frequency(),
            "top_products_review_countries": top.review_countries(reviews),
        }

    def of_the_catalog() -> dict[str, DataFrame]:
        return {job.__name__: job(spark, source) for job in _CATALOG_TABLES}

    parts = run_in_parallel(spark, of_the_catalog, of_latest_ranks, of_top_products)
    return {name: rows for part in parts for name, rows in part.items()}
