"""Logistic regression that predicts whether a visit results in an order."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.operators.geofence import VISIT_KEY, score_visits
from fieldlake.operators.validation import VISIT_OUTCOMES, VISIT_PURPOSES
from fieldlake.sources.scratch import materialize

_REGULARIZATION = 0.01
_FEATURE_COLUMNS = ("purpose", "has_fix", "within_geofence", "stay_minutes")
_FEATURE_EXPRS = (
    *(f"purpose = '{purpose}'" for purpose in VISIT_PURPOSES),
    "has_fix",
    "within_geofence",
    "stay_minutes IS NULL",
    "coalesce(ln((stay_minutes + 1) / 15), 0)",
)


def build_visit_examples(
    visits: DataFrame, partners: DataFrame, max_duration_minutes: int = 240
) -> DataFrame:
    """Return each visit's features and ``ordered`` label, which is null if the outcome is unknown.

    Duration is capped at ``max_duration_minutes``, since longer values indicate a missed check-out.
    """
    duration_minutes = "(unix_seconds(check_out) - unix_seconds(check_in)) div 60"
    return score_visits(
        visits, partners, "check_in", "check_out", "purpose", "outcome"
    ).selectExpr(
        *VISIT_KEY,
        "check_in",
        "purpose",
        "has_fix",
        "within_geofence",
        f"if(check_out >= check_in, least({duration_minutes}, {max_duration_minutes}), NULL) AS stay_minutes",
        f"if(outcome IN {VISIT_OUTCOMES}, outcome = 'order_placed', NULL) AS ordered",
    )


def aggregate_examples(examples: DataFrame) -> DataFrame:
    """Count labelled examples by features and label, so training scans the visits only once."""
    return materialize(
        examples.filter("ordered IS NOT NULL")
        .groupBy(*_FEATURE_COLUMNS, "ordered")
        .count()
    )


def train(example_counts: DataFrame) -> LogisticRegressionModel:
    """Fit the model, adding one pseudo-observation per class to handle empty or one-class input."""
    pseudo_counts = example_counts.sparkSession.sql(
        "VALUES ('other', false, false, NULL, true, 1), ('other', false, false, NULL, false, 1)"
    )
    train_df = _with_features(example_counts.union(pseudo_counts)).withColumn(
        "label", F.expr("double(ordered)")
    )
    return LogisticRegression(
        weightCol="count", regParam=_REGULARIZATION, tol=1e-4
    ).fit(train_df)


def predict(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Add each visit's ``order_probability``."""
    probability = vector_to_array("probability")[1].alias("order_probability")
    return model.transform(_with_features(examples)).select(
        *examples.columns, probability
    )


def evaluate(predictions: DataFrame, example_counts: DataFrame) -> DataFrame:
    """Return one row of Brier scores: the model's and a per-purpose historical rate baseline's."""
    order_rate_sql = "sum(if(ordered, count, 0)) / sum(count)"
    overall_rate = example_counts.selectExpr(
        f"coalesce({order_rate_sql}, 0.5D)"
    ).first()[0]
    return (
        predictions.filter("ordered IS NOT NULL")
        .groupBy("purpose", F.expr("double(ordered) AS outcome"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(pow(order_probability - double(ordered), 2)) AS squared_error"),
        )
        .join(
            example_counts.groupBy("purpose").agg(F.expr(f"{order_rate_sql} AS share")),
            "purpose",
            "left",
        )
        .fillna({"share": overall_rate})
        .selectExpr(
            "coalesce(sum(n), 0) AS held_out_visits",
            "sum(squared_error) / sum(n) AS model_error",
            "sum(n * pow(share - outcome, 2)) / sum(n) AS baseline_error",
        )
    )


def _with_features(examples: DataFrame) -> DataFrame:
    features_sql = ", ".join(f"double({feature})" for feature in _FEATURE_EXPRS)
    return examples.withColumn(
        "features", array_to_vector(F.expr(f"array({features_sql})"))
    )
