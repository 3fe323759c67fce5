"""Sketches against exact figures, and models against data they have not seen."""

import math
from collections import defaultdict
from datetime import date
from decimal import Decimal
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import NaiveBayesModel

from shelfpulse.analytics.sketches import approx_category_reach, approx_price_quantiles
from shelfpulse.models.price_forecasts import price_forecast
from shelfpulse.models.rank_forecasts import rank_forecast
from shelfpulse.models.segments import product_rank_segments
from shelfpulse.models.sentiment import review_sentiment, score_reviews
from shelfpulse.models.store import load_model
from shelfpulse.models.top_performers import top_performer_model
from shelfpulse.sources.warehouse import Warehouse
from tests.support import (
    create_df,
    records,
    run_sql,
    run_concurrently,
    read_stored_rows,
    write_tables,
)

# Each job with SQL for the number of rows it must return.
ROW_COUNT_SQL = {
    review_sentiment: "FROM reviews WHERE title <> '' OR review_text <> ''",
    top_performer_model: """FROM products
        SEMI JOIN product_details USING (asin) SEMI JOIN product_rank_history USING (asin)""",
    product_rank_segments: "SELECT asin FROM product_rank_history GROUP BY 1 HAVING count(*) >= 3",
    price_forecast: """SELECT DISTINCT asin, unnest(range(7)) FROM price_history
        WHERE price > 0 AND price_date < '2026-03-25'""",
    rank_forecast: """FROM (FROM product_rank_history
            QUALIFY id = min(id) OVER (PARTITION BY asin, CAST(scraped_at AS DATE)))
        QUALIFY scraped_at >= '2026-03-18'
            AND scraped_at > min(scraped_at) OVER (PARTITION BY asin, category)""",
    approx_price_quantiles: """SELECT DISTINCT category, unnest(range(5))
        FROM price_history JOIN products USING (asin) WHERE price IS NOT NULL""",
    approx_category_reach: """SELECT 1 FROM product_rank_history
        GROUP BY CUBE (category, date_trunc('month', scraped_at)) HAVING count(*) > 0""",
}


@pytest.fixture(scope="module")
def large(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def trained(spark, large, tmp_path_factory):
    """Gives a job's result on the largest sample and the warehouse it wrote to."""
    folder = tmp_path_factory.mktemp("models")

    def run(job):
        root = folder / job.__name__
        output = () if job is approx_price_quantiles else (str(root),)
        return pd.DataFrame(records(job(spark, large, *output))), Warehouse(spark, root)

    runs = run_concurrently({job: partial(run, job) for job in ROW_COUNT_SQL})
    return lambda job: runs[job].result()


@pytest.fixture(scope="module")
def uniform(spark, awkward, tmp_path_factory) -> str:
    """Tables in which nothing varies: one class, one price, one point to cluster."""
    constants = {
        "products": {},
        "product_details": {},
        "reviews": {"rating": 5},
        "price_history": {"price": Decimal(7)},
        "product_rank_history": {
            "asin": "P0",
            "rank_position": 3,
            "price_on_date": None,
        },
    }
    tables = {
        name: [row | same for row in read_stored_rows(awkward, name)]
        for name, same in constants.items()
    }
    return write_tables(tmp_path_factory.mktemp("uniform"), **tables)


@pytest.mark.parametrize("tables", ["awkward", "uniform", "empty"])
def test_odd_input_drops_no_row_and_gives_finite_numbers(request, spark, tables):
    folder = request.getfixturevalue(tables)
    for job, run in run_concurrently(
        {job: partial(job, spark, folder) for job in ROW_COUNT_SQL}
    ).items():
        rows = records(run.result())
        assert len(rows) == len(run_sql(folder, ROW_COUNT_SQL[job])), job.__name__
        numbers = [
            value for row in rows for value in row.values() if isinstance(value, float)
        ]
        assert all(map(math.isfinite, numbers)), job.__name__


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_reach_is_close_to_the_exact_count(trained, large):
    seen = defaultdict(list)
    for row in read_stored_rows(large, "product_rank_history"):
        category = row["category"]
        month = row["scraped_at"].date().replace(day=1)
        groups = [("category_month", category, month), ("category", category, None)]
        for group in [*groups, ("month", None, month), ("all", None, None)]:
            seen[group].append(row["asin"])
    estimates, _ = trained(approx_category_reach)
    assert len(estimates) == len(seen)
    for row in estimates.itertuples():
        asins = seen[row.scope, row.category, row.month_start]
        assert row.observations == len(asins)
        assert row.products == pytest.approx(len(set(asins)), rel=0.05, abs=2)


def test_price_quantiles_are_within_a_hundredth_of_the_rows(trained, large):
    sql = "SELECT category, price::DOUBLE AS price FROM price_history JOIN products USING (asin)"
    prices = pd.DataFrame(run_sql(large, sql)).dropna().groupby("category").price
    for row in trained(approx_price_quantiles)[0].itertuples():
        own = prices.get_group(row.category)
        assert row.n == len(own)
        assert (own < row.price).sum() <= (row.pct + 1) / 100 * row.n + 1
        assert (own <= row.price).sum() >= (row.pct - 1) / 100 * row.n - 1


def test_rank_forecasts_beat_repeating_the_last_rank(trained):
    rows, warehouse = trained(rank_forecast)
    errors = rows[["predicted_rank", "previous_rank"]].sub(rows.actual_rank, axis=0)
    model, baseline = np.sqrt((errors**2).mean())
    assert model <= 0.95 * baseline
    assert rows.predicted_rank.min() >= 1
    assert warehouse.read(
        "models.rank_forecast_error"
    ).first().model_rmse == pytest.approx(model)


def test_price_intervals_cover_about_four_prices_in_five(trained):
    rows, warehouse = trained(price_forecast)
    assert (
        (0 < rows.low) & (rows.low <= rows.forecast) & (rows.forecast <= rows.high)
    ).all()
    known = rows.dropna().astype({"actual_price": float, "last_price": float})
    coverage = known.actual_price.between(known.low, known.high).mean()
    ratios = known[["forecast", "last_price"]].div(known.actual_price, axis=0)
    model, baseline = np.log(ratios).abs().mean()
    assert 0.7 <= coverage <= 0.92
    assert model <= 1.1 * baseline
    saved = warehouse.read("models.price_forecast_error").first()
    assert saved.interval_coverage == pytest.approx(coverage)


def test_forecasts_do_not_look_ahead(spark, awkward, tmp_path):
    last_day = date(2026, 3, 31)
    cutoff = date(2026, 3, 25)
    altered = write_tables(
        tmp_path,
        product_rank_history=[
            (
                row | {"rank_position": 77, "price_on_date": Decimal(1)}
                if row["scraped_at"].date() == last_day
                else row
            )
            for row in read_stored_rows(awkward, "product_rank_history")
        ],
        price_history=[
            row | {"price": Decimal(1)} if row["price_date"] >= cutoff else row
            for row in read_stored_rows(awkward, "price_history")
        ],
    )
    for job, predictions in (
        (rank_forecast, ["predicted_rank"]),
        (price_forecast, ["low", "forecast", "high"]),
    ):
        before, after = (
            job(spark, folder).orderBy(1, 2).toPandas() for folder in (awkward, altered)
        )
        assert np.allclose(before[predictions], after[predictions])


def test_top_performers_are_told_from_the_rest(trained):
    rows, warehouse = trained(top_performer_model)
    assert (rows.held_out == rows.asin.map(lambda asin: ord(asin[-1]) % 4 == 0)).all()
    unseen = rows[rows.held_out]
    area = area_under_roc(unseen.is_top_performer, unseen.score)
    assert area >= 0.62
    saved = warehouse.read("models.top_performer_quality").first()
    assert saved.area_under_roc == pytest.approx(area)


def test_sentiment_is_learned_and_the_saved_model_scores_new_text(spark, trained):
    rows, warehouse = trained(review_sentiment)
    unseen = rows[rows.held_out].dropna()
    area = area_under_roc(unseen.is_positive, unseen.score)
    assert area >= 0.8
    assert rows.score.between(0, 1).all()
    saved = warehouse.read("models.review_sentiment_quality").first()
    assert saved.area_under_roc == pytest.approx(area)

    texts = [
        (None, "The lid never let me down."),
        (None, "The lid never worked as shown."),
    ]
    model = load_model(warehouse, "review_sentiment", NaiveBayesModel)
    reviews = create_df(spark, "title string, review_text string", texts)
    praise, blame = score_reviews(model, reviews).collect()
    assert praise.score > blame.score


def test_sentiment_is_learned_from_few_reviews_too(spark, sample):
    unseen = review_sentiment(spark, sample).where("held_out").dropna().toPandas()
    assert area_under_roc(unseen.is_positive, unseen.score) >= 0.8


def test_segments_are_compact_and_numbered_by_rank(trained):
    rows, warehouse = trained(product_rank_segments)
    points = rows[["avg_rank", "std_rank"]].assign(seen=np.log(rows.observations))
    points = (points - points.mean()) / points.std(ddof=0)
    centres = points.groupby(rows.segment).mean()
    distances = ((points.to_numpy()[:, None] - centres.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centres.index) == [0, 1, 2, 3] and centres.avg_rank.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.95
    assert (
        distances[rows.index, rows.segment].sum() <= 0.45 * (points**2).to_numpy().sum()
    )
    sizes = warehouse.read("models.rank_segment_centres").select("segment", "products")
    assert dict(sizes.collect()) == rows.segment.value_counts().to_dict()
