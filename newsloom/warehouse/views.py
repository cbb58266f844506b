"""SQL views for querying a stored history and star schema from any later session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.warehouse.history import History
from newsloom.warehouse.star import read_current_tables

CURATED_VIEW = "curated_articles"


class Warehouse:
    """Exposes ``<folder>/history`` and ``<folder>/star`` as temporary views in an isolated session.

    Queries can read ``curated_articles``, ``dim_author``, ``dim_site``, ``dim_category`` and
    ``fact_news``. No catalog tables are required, and the session time zone is UTC.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._session = spark.newSession()
        self._session.conf.set("spark.sql.session.timeZone", "UTC")
        History(self._session, f"{folder}/history").read().createTempView(CURATED_VIEW)
        for name, df in read_current_tables(self._session, f"{folder}/star").items():
            df.createTempView(name)

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the warehouse views and return the result."""
        return self._session.sql(statement)
