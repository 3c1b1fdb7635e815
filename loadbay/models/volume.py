"""Forecast hourly product registration volume."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadbay.functions.times import at_hour, hour_start
from loadbay.products import PRODUCT_COLUMNS


def hourly_volume(rows: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count distinct rows created per ``hour_start`` as ``actual_rows``, including empty hours."""
    start = at_hour(F.lit(first_day), F.lit(0))
    end = at_hour(F.lit(last_day + timedelta(days=1)), F.lit(0))
    registrations = (
        rows.filter((F.col("create_at") >= start) & (F.col("create_at") < end))
        .select(*PRODUCT_COLUMNS)
        .distinct()
        .select(
            hour_start(F.col("create_at")).alias("hour_start"), F.lit(1).alias("row")
        )
    )
    hour_spine = rows.sparkSession.range(
        ((last_day - first_day).days + 1) * 24, numPartitions=1
    )
    return (
        registrations.union(
            hour_spine.select(F.timestamp_add("HOUR", F.col("id"), start), F.lit(0))
        )
        .groupBy("hour_start")
        .agg(F.sum("row").alias("actual_rows"))
    )


def forecast_volume(
    rows: DataFrame, first_day: date, first_forecast_day: date, last_day: date
) -> DataFrame:
    """Return hourly ``actual_rows`` and ``predicted_rows`` starting at ``first_forecast_day``.

    Plant volume has daily seasonality and drops on weekends, so each prediction is the historical
    median for the same hour and day type (weekday or weekend). The median is robust to outages.
    A day type with no history falls back to the other type.
    """
    hour_ts = F.col("hour_start")
    is_forecast = hour_ts.cast("date") >= F.lit(first_forecast_day)
    median_rows = F.median(F.when(~is_forecast, F.col("actual_rows")))
    by_hour = Window.partitionBy(F.hour(hour_ts))
    by_hour_day_type = Window.partitionBy(
        F.hour(hour_ts), F.weekday(hour_ts.cast("date")) >= 5
    )
    predicted = F.coalesce(
        median_rows.over(by_hour_day_type), median_rows.over(by_hour), F.lit(0.0)
    )
    volume = hourly_volume(rows, first_day, last_day)
    return volume.withColumn("predicted_rows", predicted).filter(is_forecast)
