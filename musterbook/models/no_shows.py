"""Predict the probability that a rostered person is not counted present."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, ln, rint, row_number, weekday

from musterbook.functions.numbers import coalesce_zero, sum_or_zero
from musterbook.workspace import cached, materialize

MISSED_OUTCOMES = ("excused", "no_show")
RECENT_DAYS = 5

# Smooth each person's history with a prior of one missed and seven attended days, so short histories have little effect.
PRIOR_MISSED, PRIOR_ATTENDED = 1, 7

FEATURE_COLUMNS = ("record", "recent_misses", "missed_last", "is_new", "weekday")
REGULARIZATION = 1e-3


def predict_no_shows(outcomes: DataFrame, first_predicted_day: date) -> DataFrame:
    """Predict the absence probability for each rostered person-day from `first_predicted_day` onward.

    `outcomes` is the output of `classify_attendance`. A logistic regression is trained on the earlier days, using
    only the weekday and the person's prior attendance, so the day's own outcome cannot leak into the features.
    `base_rate`, the absence rate in the training data, is the baseline.
    """
    person_days = materialize(_with_features(outcomes))
    is_training = col("fecha") < first_predicted_day
    # The features have low cardinality, so a few thousand weighted combinations represent any number of person-days.
    # Sort them for reproducibility, since row order affects the last digits of the fit.
    combinations = (
        person_days.filter(is_training).groupBy("label", *FEATURE_COLUMNS).count()
    )
    with cached(
        combinations.repartition(1).sortWithinPartitions("label", *FEATURE_COLUMNS)
    ) as training_data:
        num_rostered, num_missed = training_data.agg(
            sum_or_zero("count"), sum_or_zero(col("count") * col("label"))
        ).first()
        base_rate = lit(num_missed / num_rostered if num_rostered else 0.5)
        probability = (
            _fit(training_data) if 0 < num_missed < num_rostered else base_rate
        )
    return person_days.filter(~is_training).select(
        "person_id",
        "fecha",
        (col("label") == 1).alias("missed"),
        base_rate.alias("base_rate"),
        probability.alias("probability"),
    )


def _with_features(outcomes: DataFrame) -> DataFrame:
    person_window = Window.partitionBy("person_id").orderBy("fecha")
    days_before = row_number().over(person_window) - 1

    def count_missed_since(frame_start: int) -> Column:
        return coalesce_zero(
            F.sum("label").over(person_window.rowsBetween(frame_start, -1))
        )

    missed_before = count_missed_since(Window.unboundedPreceding)
    odds = (missed_before + PRIOR_MISSED) / (
        days_before - missed_before + PRIOR_ATTENDED
    )
    return (
        outcomes.filter(col("outcome") != "unplanned")
        .select(
            "person_id",
            "fecha",
            col("outcome").isin(*MISSED_OUTCOMES).cast("int").alias("label"),
        )
        .withColumns(
            {
                "record": rint(ln(odds) * 10) / 10,
                "recent_misses": count_missed_since(-RECENT_DAYS),
                "missed_last": count_missed_since(-1),
                "is_new": days_before == 0,
                "weekday": weekday("fecha"),
            }
        )
    )


def _fit(training_data: DataFrame) -> Column:
    """Fit a logistic regression on weighted rows and return its predicted probability as a column expression."""
    weekday_indicators = [col("weekday") == day for day in range(1, 7)]
    features = [
        value.cast("double")
        for value in (
            *(col(name) for name in FEATURE_COLUMNS if name != "weekday"),
            *weekday_indicators,
        )
    ]
    estimator = LogisticRegression(weightCol="count", regParam=REGULARIZATION)
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector(array(*features)))
    )
    weights = model.coefficients.toArray().tolist()
    logit = sum(
        (weight * value for weight, value in zip(weights, features)),
        lit(model.intercept),
    )
    return 1 / (1 + exp(-logit))
