"""Daily revenue forecasts by category.

A forecast is the category's recent revenue level times the day's expected relative volume (``pace``).
Relative volume is estimated from order counts across all categories, which are far less noisy than
one category's revenue. It multiplies a trend and a day-of-week factor, both fitted to all days, by
a yearly seasonal factor from the same dates a year earlier, where available. Orders are first
aggregated by category and day, so window functions only process one row per calendar day.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    date_from_unix_date,
    exp,
    explode,
    lit,
    log,
    pmod,
    sequence,
    unix_date,
    var_pop,
    when,
)

from orderloom.functions.money import total
from orderloom.operators.joins import Lookup
from orderloom.workspace import materialize_with_aggregates

logger = logging.getLogger(__name__)

_YEAR_DAYS = 365
_LEVEL_DAYS = 56
_SMOOTHING_DAYS = 2

# Short histories confound seasonality with trend. The slope is halved when the dates have this standard deviation.
_TREND_DAMPING_DAYS = 90


def forecast_category_revenue(orders: DataFrame, horizon_days: int = 28) -> DataFrame:
    """Forecast the last ``horizon_days`` from earlier orders, returning forecast and actual revenue.

    ``baseline_revenue`` is the mean daily revenue over the ``horizon_days`` leading up to the cutoff.
    """
    if not 0 < horizon_days <= _YEAR_DAYS - _SMOOTHING_DAYS:
        raise ValueError("The horizon must be at least a day and shorter than a year.")
    daily = orders.groupBy("category", "order_day").agg(
        count("*").alias("orders"), total("revenue").alias("revenue")
    )
    daily_totals, first_day, last_day = materialize_with_aggregates(
        daily, *(unix_date(agg_fn("order_day")) for agg_fn in (F.min, F.max))
    )
    cutoff = (last_day or 0) - horizon_days
    actuals = daily_totals.withColumn("offset", unix_date("order_day") - cutoff)
    history = actuals.where("offset <= 0")

    history_days = max(cutoff - (first_day or 0) + 1, 0)
    if history_days < _YEAR_DAYS + _LEVEL_DAYS:
        logger.warning(
            "With %d days of history, the yearly season is known in part or not at all",
            history_days,
        )
    volume_lookup = Lookup.of(
        _forecast_relative_volume(
            history, 1 - min(history_days, _LEVEL_DAYS), horizon_days
        )
    )
    recent_volume = (
        volume_lookup.table.where(col("offset").between(1 - _LEVEL_DAYS, 0))
        .agg(F.sum("pace"))
        .scalar()
    )

    def sum_trailing_revenue(day_count: int) -> Column:
        return total(when(col("offset") > -day_count, col("revenue"))).cast("double")

    levels = history.groupBy("category").agg(
        (sum_trailing_revenue(horizon_days) / horizon_days).alias("baseline_revenue"),
        sum_trailing_revenue(_LEVEL_DAYS).alias("recent_revenue"),
    )
    forecast_grid = levels.withColumn(
        "offset", explode(sequence(lit(1), lit(horizon_days)))
    )
    return (
        volume_lookup.join_to(forecast_grid, ["offset"])
        .join(actuals, ["category", "offset"], "left")
        .select(
            "category",
            date_from_unix_date(col("offset") + cutoff).alias("order_day"),
            coalesce(col("revenue").cast("double"), lit(0.0)).alias("actual_revenue"),
            "baseline_revenue",
            (col("recent_revenue") * col("pace") / recent_volume).alias(
                "forecast_revenue"
            ),
        )
    )


def _forecast_relative_volume(
    history: DataFrame, first_offset: int, horizon_days: int
) -> DataFrame:
    """Estimate the positive relative volume (``pace``) of each day from ``first_offset`` to the horizon.

    Effects are fitted sequentially to the log daily order counts. Days without orders are excluded from the
    fit, since they indicate either a shop closure or a gap caused by an outlier date.
    """
    offsets = history.sparkSession.range(
        first_offset, horizon_days + 1, numPartitions=1
    )
    calendar = offsets.selectExpr("int(id) AS offset")
    days = calendar.unionByName(
        history.select("offset", "orders"), allowMissingColumns=True
    )
    daily = days.groupBy("offset").agg(log(F.sum("orders")).alias("busyness"))

    offset = col("offset")
    log_volume = col("busyness")
    date_window = Window.orderBy("offset")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prior_year_window = date_window.rangeBetween(
        -_YEAR_DAYS - _SMOOTHING_DAYS, -_YEAR_DAYS + _SMOOTHING_DAYS
    )
    regularized_variance = (
        var_pop(when(log_volume.isNotNull(), offset)).over(full_window)
        + _TREND_DAMPING_DAYS**2
    )
    fitted = daily.withColumn(
        "fit",
        offset * covar_pop(offset, log_volume).over(full_window) / regularized_variance,
    )
    for window in (
        full_window,
        Window.partitionBy(pmod(offset, lit(7))),
        prior_year_window,
    ):
        effect = coalesce(avg(log_volume - col("fit")).over(window), lit(0))
        fitted = fitted.withColumn("fit", col("fit") + effect)
    return fitted.where(offset >= first_offset).select(
        "offset", exp("fit").alias("pace")
    )
