"""Time-of-day dimension and its per-row enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions import times as TM

TIME_COLUMNS = ["time_key", "hhmmss", "hhmm", "hour", "minute", "second", "period_of_day"]


def time_columns(hour: Column, minute: Column, second: Column) -> list[Column]:
    text = F.when(hour.isNotNull(), F.format_string("%02d:%02d:%02d", hour, minute, second))
    return [
        text.alias("time_key"),
        text.alias("hhmmss"),
        F.substring(text, 1, 5).alias("hhmm"),
        hour.cast("long").alias("hour"),
        minute.cast("long").alias("minute"),
        second.cast("long").alias("second"),
        TM.period_of_day(hour).alias("period_of_day"),
    ]


def time_dimension(spark: SparkSession, first_second: int = 0, last_second: int = 86_399) -> DataFrame:
    """One row per second of the day in [first_second, last_second], 24-hour clock."""
    secs = spark.range(first_second, last_second + 1).select(F.col("id").alias("s"))
    s = F.col("s")
    return secs.select(*time_columns((s / 3600).cast("long"), ((s % 3600) / 60).cast("long"), s % 60))


def with_time_of_day(df: DataFrame, col: str) -> DataFrame:
    """The time dimension's seven columns for every row, fraction dropped.

    Computed from the row's own clock fields, so a fact table needs no join.
    """
    ts = F.col(col)
    return df.select("*", *time_columns(F.hour(ts), F.minute(ts), F.second(ts)))
