"""Forecast a topic's hourly volume from its daily and weekly seasonality.

The model is ``shape[hour of day] * level[weekday or weekend]``, fitted by alternating medians for
robustness to spikes and outages. A short history contains few weekends, so the fit is averaged
with the simple mean for each hour of day to limit the influence of one atypical weekend.
Fitting uses hourly counts, whose size depends only on the time range covered.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    median,
    pmod,
    sequence,
    timestamp_micros,
    when,
)

from msgflow.functions.clock import HOUR, floor_div
from msgflow.operators.traffic import count_records_per_hour
from msgflow.sinks.tables import stored

log = logging.getLogger(__name__)

HOLDOUT_HOURS = 24
MIN_HISTORY_HOURS = 48


def next_day(records: DataFrame, folder: str) -> DataFrame:
    """Forecast the 24 hours after the topic's last hour and save the model under ``folder``.

    Hours of day missing from the history use the mean level of the other hours.
    """
    counts = stored(count_records_per_hour(records), f"{folder}/counts")
    horizon = sequence(F.max("hour") + 1, F.max("hour") + 24)
    future_hours = counts.agg(explode(horizon).alias("hour"))
    return predict(stored(fit(counts), f"{folder}/model"), future_hours).drop("hour")


def backtest(records: DataFrame, folder: str) -> DataFrame:
    """Forecast the topic's last 24 hours from earlier data and return forecasts with actuals.

    The model and the holdout errors of both the forecast and the baseline are saved under ``folder``.
    """
    history, holdout = split_holdout(
        stored(count_records_per_hour(records), f"{folder}/counts")
    )
    predictions = predict(stored(fit(history), f"{folder}/model"), holdout)
    errors = stored(
        compute_mean_absolute_errors(predictions), f"{folder}/errors"
    ).first()
    log.info("model in %s; held-out error %s, of the baseline %s", folder, *errors)
    return predictions.select(
        "hour_start", col("records").alias("actual"), "baseline", "forecast"
    )


def _hour_of_day() -> Column:
    return pmod("hour", lit(24)).alias("hour_of_day")


def _is_weekend() -> Column:
    # The Unix epoch was a Thursday, so add 3 to make Monday day 0.
    return pmod(floor_div(col("hour"), 24) + 3, lit(7)) >= 5


def fit(history: DataFrame) -> DataFrame:
    """Estimate weekday and weekend record counts and the baseline mean for each hour of day."""
    records = col("records")
    shape = col("shape")
    level = col("level")
    hour_window = Window.partitionBy("hour_of_day")
    day_type_window = Window.partitionBy("is_weekend")
    fitted = (
        history.select(records, _hour_of_day(), _is_weekend().alias("is_weekend"))
        .withColumn("shape", median(records).over(hour_window))
        .withColumn("level", median((records + 1) / (shape + 1)).over(day_type_window))
        .withColumn("shape", median(records / level).over(hour_window))
    )

    def estimate_volume(is_day_type: Column) -> Column:
        # If the history has no data for this day type, fall back to the other type's level.
        seasonal_estimate = F.max(shape) * coalesce(
            F.max(when(is_day_type, level)), F.max(level)
        )
        return (seasonal_estimate + avg(records)) / 2

    return fitted.groupBy("hour_of_day").agg(
        estimate_volume(~col("is_weekend")).alias("weekday"),
        estimate_volume(col("is_weekend")).alias("weekend"),
        avg(records).alias("baseline"),
    )


def predict(model: DataFrame, hours: DataFrame) -> DataFrame:
    """Add ``hour_start``, ``baseline`` and ``forecast`` to rows with an epoch ``hour``."""
    fitted = hours.select("*", _hour_of_day()).join(model, "hour_of_day", "left")
    level_columns = ("weekday", "weekend", "baseline")
    fitted = fitted.withColumns(
        {c: coalesce(c, model.agg(avg(c)).scalar()) for c in level_columns}
    )
    return fitted.select(
        *hours.columns,
        timestamp_micros(col("hour") * HOUR).alias("hour_start"),
        "baseline",
        when(_is_weekend(), col("weekend")).otherwise(col("weekday")).alias("forecast"),
    )


def split_holdout(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split hourly counts into history and a 24-hour holdout, empty if the history is too short."""
    num_hours, last_hour = counts.agg(count("*"), F.max("hour")).first()
    if num_hours < MIN_HISTORY_HOURS + HOLDOUT_HOURS:
        return counts, counts.where(lit(False))
    is_history = col("hour") <= last_hour - HOLDOUT_HOURS
    return counts.where(is_history), counts.where(~is_history)


def compute_mean_absolute_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of forecast and baseline against ``records``."""
    return predictions.agg(
        *(
            avg(F.abs(col(name) - col("records"))).alias(f"{name}_error")
            for name in ("forecast", "baseline")
        )
    )
