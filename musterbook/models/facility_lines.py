"""Per-facility regressions of present on rostered headcount. `gaps` is the output of `staffing.compute_daily_gaps`.

Headcounts are integers, so the sums used for fitting are exact and independent of row order.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, try_divide, weekday, when

from musterbook.functions.numbers import coalesce_zero

NEGLIGIBLE = 1e-9

# Weight of the facility's overall attendance ratio as a prior on its slope, as a sum of squared roster deviations.
SLOPE_PRIOR_WEIGHT = 10.0


def fit_attendance_regression(gaps: DataFrame) -> DataFrame:
    """Fit a least-squares line of `present` on `rostered` per facility. The fit is null if `rostered` is constant."""
    moments = gaps.groupBy("facility_id").agg(
        *(value.alias(name) for name, value in _moments(F.sum).items())
    )
    slope = try_divide("sxy", "sxx")
    r_squared = try_divide(col("sxy") * col("sxy"), col("sxx") * col("syy"))
    fit = {
        "slope": slope,
        "intercept": col("mean_y") - slope * col("mean_x"),
        "r_squared": when(r_squared > 1, 1.0).otherwise(r_squared),
    }
    return moments.select(
        "facility_id",
        col("n").alias("fitted_days"),
        *(
            when(F.abs(value) <= NEGLIGIBLE, 0.0).otherwise(value).alias(name)
            for name, value in fit.items()
        ),
    )


def forecast_presence(gaps: DataFrame, last_training_day: date) -> DataFrame:
    """Predict `present` after `last_training_day` from the roster and weekday, for facilities with training data.

    The model is a per-facility ridge regression plus the weekday's mean residual, shrunk with a pseudocount of one day.
    If the roster has little variance, the slope falls back to the facility's attendance ratio. `baseline` is the
    facility's mean `present` over the training period.
    """
    is_training = col("fecha") <= last_training_day

    def make_training_sum(*partition_keys: Column | str) -> Callable[[Column], Column]:
        return lambda value: F.sum(when(is_training, value)).over(
            Window.partitionBy(*partition_keys)
        )

    sum_by_weekday = make_training_sum("facility_id", weekday("fecha"))
    rostered = col("rostered")
    terms = {"weekday_n": lit(1), "weekday_x": rostered, "weekday_y": col("present")}
    weekday_sums = {name: sum_by_weekday(term) for name, term in terms.items()}
    with_stats = gaps.withColumns(
        _moments(make_training_sum("facility_id"))
    ).withColumns(weekday_sums)
    attendance_ratio = least(try_divide("mean_y", "mean_x"), lit(1.0))
    prior_weight = SLOPE_PRIOR_WEIGHT * col("n")
    slope = (col("sxy") + prior_weight * attendance_ratio) / (col("sxx") + prior_weight)
    intercept = col("mean_y") - slope * col("mean_x")
    residual_sum = (
        col("weekday_y") - intercept * col("weekday_n") - slope * col("weekday_x")
    )
    predicted = (
        intercept
        + slope * rostered
        + coalesce_zero(residual_sum / (col("weekday_n") + 1))
    )
    return with_stats.filter(~is_training & col("n").isNotNull()).select(
        "facility_id",
        "fecha",
        col("present").alias("actual"),
        col("mean_y").alias("baseline"),
        greatest(predicted, lit(0.0)).alias("predicted"),
    )


def _moments(sum_fn: Callable[[Column], Column]) -> dict[str, Column]:
    """Return the count, means, and `n` times the centered sums of products for x = rostered and y = present."""
    x, y = (col(name).cast("decimal(12,0)") for name in ("rostered", "present"))
    n = sum_fn(lit(1))

    def scaled_comoment(a: Column, b: Column) -> Column:
        return (n * sum_fn(a * b) - sum_fn(a) * sum_fn(b)).cast("double")

    return {
        "n": n,
        "mean_x": sum_fn(x).cast("double") / n,
        "mean_y": sum_fn(y).cast("double") / n,
        "sxx": scaled_comoment(x, x),
        "sxy": scaled_comoment(x, y),
        "syy": scaled_comoment(y, y),
    }
