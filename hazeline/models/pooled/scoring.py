"""Score feature vectors with pooled models on the executors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hazeline.functions.aqi import clip_aqi
from hazeline.models.pooled.model import PooledModel
from hazeline.models.pooled.shards import get_shard_rows
from hazeline.models.records import records
from hazeline.operators.skew import join_lookup
from hazeline.schemas import MissingColumnsError
from hazeline.workspace import materialize, repartition_by_keys

BROADCAST_MODELS_SETTING = "spark.hazeline.broadcastModels"
# The largest model is about 0.5 MB.
DEFAULT_BROADCAST_MODELS = 32

_PREDICTIONS_SCHEMA = "array<struct<horizon: int, model_name: string, y_pred: double>>"


def check_features(models: Sequence[PooledModel], feature_names: Sequence[str]) -> None:
    """Raise `MissingColumnsError` listing any model features missing from `feature_names`."""
    missing_features = {name for model in models for name in model.feature_cols} - set(
        feature_names
    )
    if missing_features:
        raise MissingColumnsError("The feature table", sorted(missing_features))


def common_required_features(
    models: Sequence[PooledModel], feature_names: Sequence[str]
) -> list[str]:
    """Return the features required by every model in `models`."""
    return [
        name
        for name in feature_names
        if all(name in model.feature_cols for model in models)
    ]


def score(
    rows: DataFrame,
    feature_names: Sequence[str],
    models: Sequence[PooledModel],
    model_ids_col: str | None = None,
) -> DataFrame:
    """Score `rows`, replacing ``features`` with ``horizon``, ``model_name`` and ``y_pred``.

    ``features`` must be in `feature_names` order. Each input row produces one output row per model
    whose required features are present; other features may be null. If `model_ids_col` is set, each
    row is scored only by the models listed in that column. Each vector is transferred to Python
    once for all models, with no shuffle. Predictions are clipped to the AQI range.
    """
    check_features(models, feature_names)

    @F.arrow_udf(_PREDICTIONS_SCHEMA)
    def predict(features: pa.Array, model_ids: pa.Array) -> pa.Array:
        return _predict_batch(models, feature_names, features, model_ids)

    requested_ids = model_ids_col or F.lit([model.model_id for model in models]).cast(
        "array<bigint>"
    )
    passthrough_cols = [
        name for name in rows.columns if name not in ("features", model_ids_col)
    ]
    return _explode_predictions(
        rows, passthrough_cols, predict("features", requested_ids)
    )


def score_with_table(
    rows: DataFrame, feature_names: Sequence[str], models: DataFrame
) -> DataFrame:
    """Score rows as in `score`, looking up their ``model_ids`` in a model table of any size.

    Up to the broadcast threshold, all models are sent to every task. Above it, rows with the same
    ``model_ids`` are salted into shard-sized groups and cogrouped with only the models they need.
    """
    spark = rows.sparkSession
    broadcast_threshold = int(
        spark.conf.get(BROADCAST_MODELS_SETTING, str(DEFAULT_BROADCAST_MODELS))
    )
    if models.count() <= broadcast_threshold:
        collected_models = [
            PooledModel.from_row(row) for row in records(models.toArrow())
        ]
        return score(rows, feature_names, collected_models, "model_ids")

    passthrough_schema = rows.drop("features", "model_ids").schema
    rows = materialize(rows.withColumn("_team", F.xxhash64("model_ids")))
    counts_df = rows.groupBy("_team", "model_ids").count()
    model_sets_df = materialize(
        counts_df.withColumn("_groups", F.ceil(F.col("count") / get_shard_rows(spark)))
    )
    row_hash = F.xxhash64(*passthrough_schema.names)
    salted_df = join_lookup(
        rows, model_sets_df.select("_team", "_groups"), ["_team"], row_hash
    )
    salted_df = salted_df.withColumn("_group", F.pmod(row_hash, "_groups"))
    requested_ids_df = model_sets_df.select(
        "_team", "_groups", F.explode("model_ids").alias("model_id")
    )
    replicas_df = models.join(requested_ids_df.hint("merge"), "model_id")
    replicas_df = replicas_df.withColumn(
        "_group", F.expr("explode(sequence(0L, _groups - 1))")
    )

    def predict(group: pa.Table, models_table: pa.Table) -> pa.Table:
        group_models = [PooledModel.from_row(row) for row in records(models_table)]
        check_features(group_models, feature_names)
        inputs = (group[name].combine_chunks() for name in ("features", "model_ids"))
        predictions = _predict_batch(group_models, feature_names, *inputs)
        return group.select(passthrough_schema.names).append_column(
            "_found", predictions
        )

    keys = ("_team", "_group")
    # Both sides derive from `model_sets_df`; re-alias the columns to avoid self-join ambiguity.
    left, right = (
        repartition_by_keys(df, *keys).toDF(*df.columns).groupBy(*keys)
        for df in (salted_df, replicas_df)
    )
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(f"_found {_PREDICTIONS_SCHEMA}")]
    )
    return _explode_predictions(
        left.cogroup(right).applyInArrow(predict, schema),
        passthrough_schema.names,
        F.col("_found"),
    )


def score_splines(
    rows: DataFrame, feature_names: Sequence[str], models: Sequence[PooledModel]
) -> DataFrame:
    """Score rows as in `score`, compiling hinge-only models to native column expressions.

    Feature vectors stay in the JVM, and Spark can prune features that no model uses.
    """
    check_features(models, feature_names)

    def compile_model(model: PooledModel) -> Column:
        if model.formula.layers or len(model.formula.dual_coef):
            raise ValueError(f"{model.name} is not made of hinges alone")
        inputs = [
            f"features[{feature_names.index(name)}]" for name in model.feature_cols
        ]
        z = [f"({x} - {m}D) / {s}D" for x, m, s in zip(inputs, model.mean, model.scale)]
        summands = [f"{model.formula.intercept}D"]
        for coefficient, term in model.formula.terms:
            hinges = (
                f"greatest(0D, {sign} * ({z[i]} - {knot}D))" for i, knot, sign in term
            )
            summands.append(" * ".join([f"{coefficient}D", *hinges]))
        has_features = " AND ".join(["true", *(f"{x} IS NOT NULL" for x in inputs)])
        y_pred = F.expr(
            f"IF({has_features}, {_balanced_sum(summands)}, NULL) AS y_pred"
        )
        model_cols = F.lit(model.horizon).alias("horizon"), F.lit(model.name).alias(
            "model_name"
        )
        return F.struct(*model_cols, y_pred)

    predictions_df = rows.withColumn(
        "features", F.array(*map(compile_model, models)).cast(_PREDICTIONS_SCHEMA)
    )
    scored_df = _explode_predictions(
        predictions_df, rows.drop("features").columns, F.col("features")
    )
    return scored_df.filter("y_pred IS NOT NULL")


def _balanced_sum(summands: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, since Spark's planner recurses once per nesting level."""
    if not (mid := len(summands) // 2):
        return summands[0]
    return f"({_balanced_sum(summands[:mid])} + {_balanced_sum(summands[mid:])})"


def _explode_predictions(
    rows: DataFrame, passthrough_cols: Sequence[str], predictions: Column
) -> DataFrame:
    return rows.select(*passthrough_cols, F.inline(predictions)).withColumn(
        "y_pred", clip_aqi("y_pred")
    )


def _predict_batch(
    models: Sequence[PooledModel],
    feature_names: Sequence[str],
    features: pa.Array,
    model_ids: pa.Array,
) -> pa.ListArray:
    """Score each vector with its requested models, returning `_PREDICTIONS_SCHEMA` arrays.

    A model is skipped for a vector if any of its required features is null or non-finite.
    """
    x = (
        features.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(features), len(feature_names))
    )
    row_indices = np.repeat(np.arange(len(x)), model_ids.value_lengths().fill_null(0))
    requested_ids = model_ids.flatten().to_numpy()
    y_pred = np.full(len(requested_ids), np.nan)
    model_indices = np.zeros(len(requested_ids), np.int32)
    for i, model in enumerate(models):
        request_indices = np.flatnonzero(requested_ids == model.model_id)
        inputs = x.take(row_indices[request_indices], axis=0).take(
            [*map(feature_names.index, model.feature_cols)], axis=1
        )
        is_valid = np.isfinite(inputs).all(axis=1)
        y_pred[request_indices[is_valid]] = model.predict(
            inputs if is_valid.all() else inputs[is_valid]
        )
        model_indices[request_indices] = i
    scored_indices = np.flatnonzero(~np.isnan(y_pred))
    fields = {
        "horizon": pa.array([model.horizon for model in models], pa.int32()).take(
            model_indices[scored_indices]
        ),
        "model_name": pa.array([model.name for model in models], pa.string()).take(
            model_indices[scored_indices]
        ),
        "y_pred": pa.array(y_pred[scored_indices]),
    }
    offsets = np.searchsorted(row_indices[scored_indices], np.arange(len(x) + 1))
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())
