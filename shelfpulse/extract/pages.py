"""Shared extraction helpers for list pages and product pages."""

from pyspark.sql import DataFrame

from shelfpulse.functions.html import Field, select_html
from shelfpulse.operators.parallelism import ensure_parallelism


def extract_html_fields(pages: DataFrame, **fields: Field) -> DataFrame:
    """Replace the `html` column with one column per extracted field.

    Pages are parsed in the scan stage, so only the small extracted values are shuffled. The
    exception is input with fewer files than cores, which is repartitioned first.
    """
    passthrough_columns = [name for name in pages.columns if name != "html"]
    parsed = ensure_parallelism(pages).select(
        *passthrough_columns, select_html("html", **fields).alias("found")
    )
    return parsed.select(*passthrough_columns, "found.*")


def deduplicate_pages(parsed: DataFrame) -> DataFrame:
    """Deduplicate on `page_id`; rows that share an ID are redeliveries of the same page."""
    return parsed.dropDuplicates(["page_id"])
