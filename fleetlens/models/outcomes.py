"""Models that predict delivery duration and SLA miss risk at the time a driver accepts a delivery.

Both are linear models over the same features, so training takes only a few aggregation passes over the data.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numbers import null_if_not_finite
from fleetlens.functions.predicates import is_done
from fleetlens.functions.times import local_seconds_between
from fleetlens.schemas import DELIVERY_COLUMNS

MAX_DELIVERY_MINUTES = 180

_DEFAULT_DELIVERY_MINUTES = 30.0
_CATEGORY_HASH_BUCKETS = 256


def with_features(deliveries: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` and a ``features`` vector built from data available at acceptance.

    No transformer is fitted, so unseen and missing values need no special handling at scoring time. Null, negative
    and non-finite numeric values are imputed with zero and flagged. Values above a feature's threshold are
    log-scaled and flagged separately, so that a single outlier cannot distort the fit.
    """
    created_at = F.col("created_at_timestamp")
    stop_number = F.col("ordering_in_route")
    numeric_specs = {
        "ride_km": (F.col("distance_to_customer") / 1000, 30),
        "air_km": (F.col("air_distance_to_customer") / 1000, 30),
        "approach_km": (F.col("distance_to_restaurant") / 1000, 30),
        "earlier_stops": (stop_number.cast("double") - 1, 5),
        "minutes_waited": (
            local_seconds_between(created_at, F.col("accepted_timestamp")) / 60,
            120,
        ),
    }
    numeric = {}
    for name, (value, threshold) in numeric_specs.items():
        valid = F.when(value >= 0, null_if_not_finite(value))
        numeric[name] = F.when(
            valid > threshold, threshold + F.log1p(valid - threshold)
        ).otherwise(F.zeroifnull(valid))
        numeric[f"{name}_unknown"] = valid.isNull().cast("double")
        numeric[f"{name}_unusual"] = F.when(valid > threshold, 1.0).otherwise(0.0)
    categorical = {
        "fleet_name": F.col("fleet"),
        "order_source": F.col("source_name"),
        "hour": F.hour(created_at).cast("string"),
        "weekday": F.weekday(created_at.cast("date")).cast("string"),
    }
    inputs = deliveries.select(
        *passthrough_cols,
        *(value.alias(name) for name, value in {**numeric, **categorical}.items()),
    )
    hasher = FeatureHasher(
        inputCols=list(categorical),
        outputCol="categories",
        numFeatures=_CATEGORY_HASH_BUCKETS,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric, "categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(inputs)).drop(
        *numeric, *categorical, "categories"
    )


def timed_examples(deliveries: DataFrame) -> DataFrame:
    """Build examples from completed deliveries with a plausible ``actual_minutes`` from acceptance to drop-off."""
    minutes = (
        local_seconds_between(
            F.col("accepted_timestamp"), F.col("last_delivery_status_timestamp")
        )
        / 60
    )
    completed = deliveries.filter(
        is_done() & (minutes > 0) & (minutes <= MAX_DELIVERY_MINUTES)
    )
    return with_features(completed, "delivery_uuid", minutes.alias("actual_minutes"))


def fit_delivery_time(examples: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression on :func:`timed_examples` in a single pass."""
    regression = LinearRegression(
        labelCol="actual_minutes", regParam=0.1, solver="normal"
    )
    return regression.fit(
        _with_fallback_examples(examples, "actual_minutes", [_DEFAULT_DELIVERY_MINUTES])
    )


def predict_delivery_time(
    model: LinearRegressionModel, examples: DataFrame
) -> DataFrame:
    """Return ``predicted_minutes`` for each example, clipped to the plausible range."""
    minutes = F.least(
        F.greatest("prediction", F.lit(1.0)), F.lit(float(MAX_DELIVERY_MINUTES))
    )
    return model.transform(examples).select(
        "delivery_uuid", "actual_minutes", minutes.alias("predicted_minutes")
    )


def evaluate_delivery_time(
    predictions: DataFrame, train_df: DataFrame
) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of a baseline that predicts the training median."""
    median = train_df.select(F.percentile_approx("actual_minutes", 0.5)).scalar()
    prediction_cols = {"mae": "predicted_minutes", "mae_median": "median"}
    errors = (
        F.avg(F.abs(F.col(col) - F.col("actual_minutes"))).alias(name)
        for name, col in prediction_cols.items()
    )
    return predictions.withColumn("median", median).agg(*errors).first().asDict()


def judged_examples(deliveries: DataFrame) -> DataFrame:
    """Build examples from deliveries with a known SLA outcome; ``label`` is 1 if the SLA was missed."""
    labelled = deliveries.filter(F.col("sla_met").isNotNull())
    return with_features(
        labelled, "delivery_uuid", (~F.col("sla_met")).cast("double").alias("label")
    )


def fit_miss_risk(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on :func:`judged_examples`."""
    regression = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    return regression.fit(_with_fallback_examples(examples, "label", [0.0, 1.0]))


def predict_miss_risk(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return ``miss_probability`` and the actual outcome, ``missed``, for each example."""
    return model.transform(examples).select(
        "delivery_uuid",
        (F.col("label") == 1).alias("missed"),
        vector_to_array(F.col("probability"))[1].alias("miss_probability"),
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Return the ROC AUC: the probability that a late delivery scores higher than an on-time one."""
    labelled = predictions.withColumn("label", F.col("missed").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="miss_probability").evaluate(
        labelled
    )


def _with_fallback_examples(
    examples: DataFrame, label_col: str, default_labels: list[float]
) -> DataFrame:
    """Return the examples or, for a market with no history, placeholder rows that train a constant model."""
    if not examples.isEmpty():
        return examples
    null_cols = {
        name: F.lit(None).cast(data_type)
        for name, data_type in DELIVERY_COLUMNS.items()
    }
    return with_features(
        examples.sparkSession.tvf.explode(F.lit(default_labels))
        .toDF(label_col)
        .withColumns(null_cols),
        label_col,
    )
