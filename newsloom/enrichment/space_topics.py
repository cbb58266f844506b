"""The default topic lexicon.

``space_topics.csv`` lists the terms for eleven space news topics. The lowest priority value wins ties.
"""

from __future__ import annotations

import csv
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from newsloom.functions.expressions import constant


def space_topics(spark: SparkSession) -> DataFrame:
    """Load the default lexicon as rows of (``priority``, ``category``, ``term``)."""
    lines = (
        files(__package__).joinpath("space_topics.csv").read_text("utf-8").splitlines()
    )
    rows = [{**row, "priority": int(row["priority"])} for row in csv.DictReader(lines)]
    rows_literal = constant(
        rows, "array<struct<priority: int, category: string, term: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rows_literal))
