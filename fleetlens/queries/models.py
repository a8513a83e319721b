"""Queries that train ML models and score them on a holdout period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetlens.jobs import predictions
from fleetlens.models import zones
from fleetlens.queries.trial import create_sandbox_run
from fleetlens.sources.catalog import read_tables

FORECAST_FROM = date(2016, 2, 23)
SCORE_FROM = date(2016, 2, 16)


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly deliveries per fleet for the last week of February."""
    return predictions.forecast_demand(
        create_sandbox_run(spark, data_dir), FORECAST_FROM
    ).rows


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual minutes from acceptance to drop-off for deliveries from mid-February onward."""
    return predictions.train_delivery_time(
        create_sandbox_run(spark, data_dir), SCORE_FROM
    ).rows


def sla_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of an SLA breach for deliveries from mid-February onward."""
    return predictions.train_sla_risk(
        create_sandbox_run(spark, data_dir), SCORE_FROM
    ).rows


def delivery_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each fleet's drop-off points into five zones."""
    return zones.cluster_delivery_zones(*read_tables(spark, data_dir, "deliveries"))
