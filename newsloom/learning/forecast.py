"""Monthly article volume forecasts by topic."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lag,
    lit,
    map_from_entries,
    regr_intercept,
    regr_slope,
    sequence,
    some,
    struct,
    try_divide,
    try_element_at,
    when,
)

from newsloom.functions.times import day_start, month_index
from newsloom.sources.articles import filter_dated_articles

# Shrink each month's seasonal factor towards 1, using a prior equivalent to this many average years.
_PRIOR_YEARS = 4


def forecast_monthly_volume(
    classified_df: DataFrame, first_month: date, n_known: int, n_ahead: int = 6
) -> DataFrame:
    """Fit on ``n_known`` months and return ``forecast``, ``actual`` and ``year_ago`` for the next ``n_ahead``.

    The forecast is a least-squares trend times a seasonal factor. Articles are aggregated first, so
    the model is fitted on one row per topic and month.
    """
    start_index = first_month.year * 12 + first_month.month - 1
    step = col("step")
    is_training = col("step") < n_known
    articles_df = (
        filter_dated_articles(classified_df)
        .filter(col("category") != "")
        .withColumn("step", month_index("published_ts") - start_index)
    )
    counts_df = (
        articles_df.filter(step.between(0, n_known + n_ahead - 1))
        .groupBy("category", "step")
        .count()
    )
    series_df = (
        counts_df.groupBy("category")
        .agg(
            map_from_entries(collect_list(struct("step", "count"))).alias("counts"),
            some(is_training).alias("seen"),
        )
        .filter("seen")
        .withColumn("step", explode(sequence(lit(0), lit(n_known + n_ahead - 1))))
        .select(
            "category",
            "step",
            coalesce(try_element_at("counts", step), lit(0)).alias("actual"),
        )
    )

    def mask_holdout(column: str) -> Column:
        return when(is_training, col(column))

    topic_window = Window.partitionBy("category")
    season_window = Window.partitionBy("category", step % 12)
    linear_trend = (
        regr_intercept(mask_holdout("actual"), step).over(topic_window)
        + regr_slope(mask_holdout("actual"), step).over(topic_window) * step
    )
    fitted_df = series_df.withColumns(
        {
            "trend": greatest(linear_trend, lit(0.0)),
            "prior": _PRIOR_YEARS * avg(mask_holdout("actual")).over(topic_window),
        }
    )
    observed = coalesce(
        F.sum(mask_holdout("actual")).over(season_window), lit(0)
    ) + col("prior")
    expected = coalesce(F.sum(mask_holdout("trend")).over(season_window), lit(0)) + col(
        "prior"
    )
    forecasts_df = fitted_df.withColumns(
        {
            "month": day_start(f"add_months(DATE '{first_month:%Y-%m}-01', step)"),
            "year_ago": lag("actual", 12, 0).over(topic_window.orderBy(step)),
            "forecast": col("trend") * observed / expected,
        }
    )
    return forecasts_df.filter(~is_training).select(
        "category", "month", "actual", "year_ago", "forecast"
    )


def relative_errors(forecasts_df: DataFrame) -> DataFrame:
    """Return total absolute error divided by total ``actual`` (WAPE) for ``forecast`` and the ``year_ago`` baseline."""
    error_exprs = [
        try_divide(F.sum(F.abs(col(name) - col("actual"))), F.sum("actual")).alias(name)
        for name in ("forecast", "year_ago")
    ]
    return forecasts_df.agg(*error_exprs)
