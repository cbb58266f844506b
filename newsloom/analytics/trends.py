"""Topic volume over time.

The two trend reports count input rows and expect a parsed ``published_at``, as in the history
table. With curated rows as input, an article is counted once per author.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, rank

from newsloom.functions.times import month_index, month_start, utc_date
from newsloom.sources.articles import with_publication_year


def _trend(
    df: DataFrame, month: Column, count_col: str, categories: DataFrame | None = None
) -> DataFrame:
    counts = df.groupBy(month.alias("month"), "category").agg(
        count("*").alias(count_col)
    )
    if categories is not None:
        counts = counts.join(categories, "category", "left_semi").select(counts.columns)
    # The unpartitioned window is safe: its input is limited to one row per month and lexicon category.
    numbered = counts.withColumn(
        "row_no",
        expr(f"row_number() OVER (ORDER BY month, {count_col} DESC, category)"),
    )
    return numbered.orderBy("row_no")


def by_month_of_year(df: DataFrame) -> DataFrame:
    """Count rows per topic and month number across all years, ordered by month and descending count."""
    return _trend(df, F.month(utc_date("published_at")), "count")


def by_calendar_month(df: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Count rows per topic and calendar month, ordered by month and descending count.

    If ``categories`` is given, only those topics are included.
    """
    return _trend(df, month_start("published_at"), "trend_count", categories)


def momentum(df: DataFrame) -> DataFrame:
    """Compute each topic's monthly count, share, rank, change, three-month moving average and prior-year count."""
    volume = col("trend_count")
    counts = df.groupBy(month_start("published_at").alias("month"), "category").agg(
        count("*").alias("trend_count")
    )
    month_window = Window.partitionBy("month")
    category_window = Window.partitionBy("category").orderBy("month_no")

    def sum_over_months(start_offset: int, end_offset: int) -> Column:
        return coalesce(
            F.sum(volume).over(category_window.rangeBetween(start_offset, end_offset)),
            lit(0),
        )

    dated_counts = counts.filter(col("month").isNotNull()).withColumn(
        "month_no", month_index("month")
    )
    return dated_counts.select(
        "month",
        "category",
        volume,
        (volume / F.sum(volume).over(month_window)).alias("share"),
        rank().over(month_window.orderBy(volume.desc())).alias("month_rank"),
        (volume - sum_over_months(-1, -1)).alias("change"),
        (sum_over_months(-2, 0) / 3).alias("avg_3m"),
        sum_over_months(-12, -12).alias("year_ago"),
    )


def topic_share_by_type(classified: DataFrame) -> DataFrame:
    """Compute each topic's record count and share per record type and publication year."""
    counts = (
        with_publication_year(classified)
        .groupBy("type", "year", "category")
        .agg(count("*").alias("n_items"))
    )
    return counts.withColumn(
        "share",
        col("n_items") / F.sum("n_items").over(Window.partitionBy("type", "year")),
    )
