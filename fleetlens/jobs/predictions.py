"""Train models, score later deliveries and report evaluation metrics."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.jobs.run import Outcome, Run
from fleetlens.models import forecast, outcomes
from fleetlens.periods import to_epoch_micros
from fleetlens.storage import materialize


def forecast_demand(run: Run, first_day: date | None = None) -> Outcome:
    """Forecast each fleet's hourly demand for the week starting on ``first_day`` (default: today).

    The error metrics are only meaningful once the forecast week has ended.
    """
    forecast_df = forecast.forecast_week(run.deliveries(), first_day or run.today)
    run.snapshot("demand_forecast", forecast_df)
    return run.outcome(
        "demand forecast", forecast_df, **forecast.evaluate_forecast(forecast_df)
    )


def train_delivery_time(run: Run, score_from: date) -> Outcome:
    """Train a model of delivery minutes on the days before ``score_from``, save it and score the remaining days."""
    train_df, score_df = map(
        outcomes.timed_examples, _split_train_score(run, score_from)
    )
    model, path = _save_and_reload(
        run, "delivery_time", outcomes.fit_delivery_time(train_df)
    )
    predictions = materialize(outcomes.predict_delivery_time(model, score_df))
    metrics = outcomes.evaluate_delivery_time(predictions, train_df)
    return run.outcome("delivery time model", predictions, model=path, **metrics)


def train_sla_risk(run: Run, score_from: date) -> Outcome:
    """Train a late-delivery risk model on the days before ``score_from``, save it and score the remaining days."""
    train_df, score_df = map(
        outcomes.judged_examples, _split_train_score(run, score_from)
    )
    model, path = _save_and_reload(run, "sla_risk", outcomes.fit_miss_risk(train_df))
    predictions = materialize(outcomes.predict_miss_risk(model, score_df))
    return run.outcome(
        "SLA risk model",
        predictions,
        model=path,
        area_under_roc=outcomes.area_under_roc(predictions),
    )


def _split_train_score(run: Run, score_from: date) -> tuple[DataFrame, DataFrame]:
    deliveries = run.deliveries()
    is_training = F.col("gastronomic_day") < score_from
    return deliveries.filter(is_training), deliveries.filter(~is_training)


def _save_and_reload(run: Run, name: str, model: Model) -> tuple[Model, str]:
    """Save a new model version and reload it, so scoring also validates the saved artifact."""
    path = f"{run.warehouse.root}/models/{name}/{to_epoch_micros(run.at)}-{model.uid}"
    model.save(path)
    return type(model).load(path), path
