"""Jobs that train, save and apply machine learning models."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlake.functions.times import timestamp_literal
from fieldlake.models import fraud, order_propensity, territories, volume_forecast
from fieldlake.operators.geofence import VISIT_KEY
from fieldlake.plans.defaults import FORECAST_START, TRAINING_END
from fieldlake.sources.readers import read_changes, read_table, read_tables
from fieldlake.sources.tables import Store


def visit_order_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train an order propensity model on visits before ``training_end`` and score later visits.

    The ``order_models`` table lists each saved model with its holdout error and the baseline's.
    """
    store = Store(spark, output_dir)
    examples = order_propensity.build_visit_examples(
        *read_tables(spark, input_dir, "visits", "partners")
    )
    is_training = F.col("check_in") < timestamp_literal(training_end)

    training_counts = order_propensity.aggregate_examples(examples.filter(is_training))
    model_path = f"{store.path}/order_models/model-{uuid4().hex}"
    order_propensity.train(training_counts).save(model_path)

    model = LogisticRegressionModel.load(model_path)
    score_table = store.table("visit_order_model", VISIT_KEY)
    score_table.replace(order_propensity.predict(model, examples.filter(~is_training)))
    metrics = order_propensity.evaluate(
        score_table.read(), training_counts
    ).withColumns(
        {
            "training_end": timestamp_literal(training_end),
            "model_path": F.lit(model_path),
        }
    )
    store.table("order_models", ["model_path"]).append(metrics)
    return score_table.read().select(*VISIT_KEY, "ordered", "order_probability")


def sales_territories(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    per_tenant: int = 8,
) -> DataFrame:
    """Cluster each tenant's geocoded customers into territories that one salesperson can cover.

    The centroids are stored so that ``assign_territories`` can assign new customers without
    retraining.
    """
    partners = read_table(spark, input_dir, "partners")
    centroid_table = Store(spark, output_dir).table("territory_centres", ["tenant_id"])
    centroid_table.replace(territories.fit_centroids(partners, per_tenant))
    return territories.assign_territories(partners, centroid_table.read())


def transaction_volume_forecast(
    spark: SparkSession, input_dir: str, start: datetime = FORECAST_START
) -> DataFrame:
    """Forecast each tenant's transaction volume for the seven UTC days from ``start``.

    Transaction volume bounds the catalog and stock calls that the receiver must handle. Each
    forecast includes a four-week average and the actual count for comparison.
    """
    return volume_forecast.forecast_volume(read_changes(spark, input_dir), start.date())


def visit_fraud_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each salesperson's behaviour profile and score every visit for fraud risk."""
    inputs = fraud.prepare_fraud_inputs(
        *read_tables(spark, input_dir, "visits", "partners", "punches")
    )
    profiles = Store(spark, output_dir).table("salesperson_habits")
    return fraud.score_fraud(
        *inputs, profiles.replace(fraud.build_behaviour_profiles(*inputs)).read()
    )


def fraud_score_backtest(
    spark: SparkSession, input_dir: str, bands: int = 10
) -> DataFrame:
    """Backtest the fraud scores against customer responses to back-office callbacks.

    The responses are not used in scoring, so a denial rate that rises with the score validates the
    scores and indicates the threshold at which a review is worthwhile.
    """
    callbacks = read_table(spark, input_dir, "visit_callbacks")
    return fraud.denials_by_score(
        visit_fraud_scores(spark, input_dir), callbacks, bands
    )
