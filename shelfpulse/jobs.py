"""Job registry. A job is a public function whose first parameters are `spark, source`."""

from collections.abc import Callable
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame

from shelfpulse.analytics import (
    ad_hoc,
    catalog,
    charts,
    complaints,
    correlation,
    dashboards,
    markets,
    opinions,
    pricing,
    rank_series,
    sketches,
    spellings,
    views,
)
from shelfpulse.extract import lists, products, reviews
from shelfpulse.models import (
    price_forecasts,
    rank_forecasts,
    segments,
    sentiment,
    top_performers,
)
from shelfpulse.plans import (
    core_load,
    detail_load,
    list_load,
    publish,
    queues,
    refresh,
    scrape_load,
    setup,
)
from shelfpulse.quality import anomalies, audits, reconciliation, scrapes
from shelfpulse.streaming import lists as list_streams
from shelfpulse.streaming import scrapes as scrape_streams

Job = Callable[..., DataFrame]

_MODULES_BY_TOPIC = {
    "Loads": (
        setup,
        list_load,
        core_load,
        scrape_load,
        queues,
        detail_load,
        refresh,
        publish,
    ),
    "Page extraction": (lists, products, reviews),
    "Data quality": (audits, anomalies, reconciliation, scrapes),
    "Views and exploration": (views, catalog, charts, ad_hoc),
    "Dashboards and trends": (
        dashboards,
        opinions,
        rank_series,
        pricing,
        correlation,
        sketches,
    ),
    "Markets": (spellings, markets, complaints),
    "Streams": (list_streams, scrape_streams),
    "Models": (rank_forecasts, price_forecasts, top_performers, sentiment, segments),
}


def get_jobs_by_topic() -> dict[str, dict[str, Job]]:
    return {
        topic: {
            name: function
            for module in modules
            for name, function in getmembers(module, isfunction)
            if function.__module__ == module.__name__
            and not name.startswith("_")
            and list(signature(function).parameters)[:2] == ["spark", "source"]
        }
        for topic, modules in _MODULES_BY_TOPIC.items()
    }


def get_all_jobs() -> dict[str, Job]:
    return {
        name: job for jobs in get_jobs_by_topic().values() for name, job in jobs.items()
    }
