"""Questions of your own, in Spark SQL."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.analytics import views
from shelfpulse.sources.schemas import LANDED_TABLES, STORED_TABLES
from shelfpulse.sources.tables import Source, read_table, resolve
from shelfpulse.sources.warehouse import Warehouse

_LITERAL_OR_QUALIFIED_NAME = re.compile(r"'(?:[^'\\]|\\.)*'|\b\w+\.\w+")


def sql(spark: SparkSession, source: Source, statement: str) -> DataFrame:
    """Run a query that names tables with their layer, like `core.products`.

    The views, such as `analytics.times_in_top`, show the current tables, published or not. All
    that the query names is left registered in the session, with `_` in place of the dot.
    """
    source = resolve(spark, source)
    written = source.table_names() if isinstance(source, Warehouse) else []
    readers = {name: partial(source.read, name) for name in written}
    for table in (*LANDED_TABLES, *STORED_TABLES):
        readers[table.full_name] = partial(read_table, spark, source, table)
    for view in views.PUBLISHED_VIEWS:
        readers[f"analytics.{view.__name__}"] = partial(view, spark, source)

    def register(found: re.Match) -> str:
        name = found[0].lower()
        if name not in readers:
            return found[0]
        readers[name]().createOrReplaceTempView(name.replace(".", "_"))
        return name.replace(".", "_")

    return spark.sql(_LITERAL_OR_QUALIFIED_NAME.sub(register, statement))
