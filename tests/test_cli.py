"""Tests for the CLI and ad hoc SQL."""

from datetime import date, datetime

from shelfpulse import cli
from shelfpulse.analytics.ad_hoc import sql
from shelfpulse.analytics.views_sql import TIMES_IN_TOP_SQL
from shelfpulse.jobs import get_all_jobs
from tests.support import assert_same_rows, run_sql


def test_every_job_is_a_documented_command():
    parser = cli.build_parser()
    for name, job in get_all_jobs().items():
        required_args = ["folder", "SELECT 1"] if job is sql else ["folder"]
        assert parser.parse_args([name, *required_args]).job is job
        assert name in parser.format_help()


def test_options_are_parsed_as_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    load_args = parse_args(
        "product_details_load in --as-of 2026-04-01T06:00 --max-age-days 3 --limit 10".split()
    )
    assert (load_args.as_of, load_args.max_age_days, load_args.limit) == (
        datetime(2026, 4, 1, 6),
        3,
        10,
    )
    view_args = parse_args(
        "dashboard_product_evolution in --brands A B --first-day 2026-03-01".split()
    )
    assert (view_args.brands, view_args.categories, view_args.first_day) == (
        ["A", "B"],
        None,
        date(2026, 3, 1),
    )


def test_sql_resolves_layer_qualified_tables_and_views(spark, awkward):
    query = """
        SELECT 'core.products' AS label, core.products.category, count(*) AS leaders
        FROM analytics.times_in_top JOIN core.products USING (asin) GROUP BY 2"""
    reference_query = f"""
        SELECT 'core.products' AS label, products.category, count(*) AS leaders
        FROM ({TIMES_IN_TOP_SQL}) JOIN products USING (asin) GROUP BY 2"""
    assert_same_rows(sql(spark, awkward, query), run_sql(awkward, reference_query))
