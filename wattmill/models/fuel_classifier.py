"""Predict a unit's fuel type from its generation profile, to impute missing labels and flag incorrect ones.

The model is linear discriminant analysis. It needs only sums and cross-products per fuel, so a single Spark
aggregation trains the models for all folds, regardless of the number of units.
"""

import logging
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    flatten,
    floor,
    hour,
    lit,
    log1p,
    pmod,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from wattmill.feeds import GENERATION
from wattmill.functions.market_time import business_date, interval_start
from wattmill.operators.frames import create_literal_frame, struct_of
from wattmill.schema import DIM_ASSET, FACT_GENERATION
from wattmill.session import new_scratch_path
from wattmill.sources.storage import materialize, materialize_all
from wattmill.sources.tables import Tables

logger = logging.getLogger(__name__)

N_FOLDS = 5
N_DAY_PARTS = 6

# Relative and absolute regularisation terms, added to the covariance diagonal to keep the matrix invertible.
SHRINKAGE = 0.01
VARIANCE_FLOOR = 1e-6

MODEL_COLUMNS = {
    "fold": "int",
    "labels": "array<string>",
    "weights": "array<array<double>>",
}


def build_unit_features(readings: DataFrame) -> DataFrame:
    """Build a ``features`` array per unit that describes its size, variability and daily profile.

    Features are derived from timestamps and output only. The first is a constant 1 for the intercept term.
    """
    kwh = col("generation_kwh")
    day_part = floor(hour(interval_start(FACT_GENERATION)) * N_DAY_PARTS / 24)
    daily = readings.groupBy("asset_id", business_date(FACT_GENERATION)).agg(
        count("*").alias("n_slots"),
        count_if(kwh > 0).alias("n_running"),
        F.sum(kwh).alias("energy"),
        F.max(kwh).alias("peak"),
        F.min(when(kwh > 0, kwh)).alias("lowest_running"),
        stddev_pop(kwh).alias("swing"),
        *(
            F.sum(when(day_part == part, kwh)).alias(f"part_{part}")
            for part in range(N_DAY_PARTS)
        ),
    )
    mean_running_kwh = try_divide("energy", "n_running")
    output_stats = (
        F.sum("energy") / F.sum("n_slots"),
        avg(mean_running_kwh),
        stddev_pop(mean_running_kwh),
        avg("lowest_running"),
        avg(when(col("n_running") > 0, col("swing"))),
    )
    features = (
        lit(1.0),
        log1p(F.max("peak")),
        F.sum("n_running") / F.sum("n_slots"),
        *(try_divide(stat, F.max("peak")) for stat in output_stats),
        *(
            try_divide(F.sum(f"part_{part}"), F.sum("energy"))
            for part in range(N_DAY_PARTS)
        ),
    )
    return daily.groupBy("asset_id").agg(
        array(*(coalesce(x, lit(0.0)) for x in features)).alias("features")
    )


def train_fold_models(units: DataFrame) -> DataFrame:
    """Train a model per fold on the other folds' labelled units, returning its ``labels`` and linear ``weights``.

    ``units`` must have ``fold``, ``source_type`` and ``features``. Only one small matrix per fold and fuel is
    collected to the driver. A fold with no labelled training units gets no model.
    """
    products = flatten(
        transform("features", lambda x: transform("features", lambda y: x * y))
    )
    exploded = units.dropna(subset="source_type").select(
        "fold", "source_type", posexplode(products)
    )
    sums = exploded.groupBy("fold", "source_type", "pos").agg(
        F.sum("col").alias("total")
    )
    matrices = sums.groupBy("fold", "source_type").agg(
        sort_array(collect_list(struct("pos", "total")))["total"]
    )

    train_moments = defaultdict(dict)
    for source_fold, label, totals in matrices.collect():
        moments = np.reshape(totals, (round(len(totals) ** 0.5), -1))
        for fold in set(range(N_FOLDS)) - {source_fold}:
            train_moments[fold][label] = train_moments[fold].get(label, 0) + moments
    models = [
        (
            fold,
            sorted(by_label),
            _fit_discriminants(
                np.array([by_label[label] for label in sorted(by_label)])
            ).tolist(),
        )
        for fold, by_label in train_moments.items()
    ]
    return create_literal_frame(units.sparkSession, MODEL_COLUMNS, models)


def predict_fuel(units: DataFrame, models: DataFrame) -> DataFrame:
    """Score each unit with its fold's model, adding ``predicted_type`` and its probability as ``confidence``."""

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    scores = transform(
        "weights",
        lambda weights: array_sum(zip_with(weights, "features", lambda w, x: w * x)),
    )
    scored = units.join(broadcast(models), "fold", "left").withColumn("scores", scores)
    best = array_max(
        zip_with(
            "scores", "labels", lambda score, label: struct_of(score=score, label=label)
        )
    )
    odds = transform("scores", lambda score: exp(score - array_max("scores")))
    return scored.select(
        *units.columns,
        best["label"].alias("predicted_type"),
        (1 / array_sum(odds)).alias("confidence"),
    )


def accuracy_by_fuel(predictions: DataFrame) -> DataFrame:
    """Compute the unit count and prediction accuracy for each stored fuel type."""
    is_correct = col("predicted_type").eqNullSafe(col("source_type"))
    by_fuel = predictions.dropna(subset="source_type").groupBy("source_type")
    return by_fuel.agg(
        count("*").alias("n_units"), avg(is_correct.cast("double")).alias("accuracy")
    )


def source_type_classifier(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return an out-of-fold fuel type prediction for every unit.

    The five ``models``, the ``predictions`` and the held-out ``accuracy`` per fuel are written as tables
    under ``output``. High-confidence predictions that contradict the stored fuel type should be reviewed.
    """
    tables = Tables(spark, location)
    output = output or new_scratch_path(spark, "fuel-classifier")
    assets = tables.read(DIM_ASSET).filter(
        col("asset_type") == GENERATION.asset.asset_type
    )
    labels = assets.select(
        "asset_id",
        "source_type",
        pmod("asset_id", lit(N_FOLDS)).cast("int").alias("fold"),
    )
    units = materialize(
        labels.join(build_unit_features(tables.read(FACT_GENERATION)), "asset_id"),
        f"{output}/features",
    )
    models = train_fold_models(units)
    predictions = predict_fuel(units, models).drop("features")
    results = {
        "predictions": predictions,
        "models": models.coalesce(1),
        "accuracy": accuracy_by_fuel(predictions),
    }
    logger.info("saving the fuel models and their held-out accuracy in %s", output)
    return materialize_all(results, output)["predictions"]


def _fit_discriminants(moments: np.ndarray) -> np.ndarray:
    """Fit each class's intercept and weights from its summed feature cross-products. The first feature must be 1."""
    counts = moments[:, 0, 0]
    means = moments[:, 0, 1:] / counts[:, None]
    covariance = (
        moments[:, 1:, 1:].sum(axis=0) - (means.T * counts) @ means
    ) / counts.sum()
    covariance += np.diag(SHRINKAGE * np.diag(covariance) + VARIANCE_FLOOR)
    weights = np.linalg.solve(covariance, means.T).T
    return np.column_stack(
        [np.log(counts) - (weights * means).sum(axis=1) / 2, weights]
    )
