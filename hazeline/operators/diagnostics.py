"""Diagnostic tables for the evaluation plots. `predictions` come from `usable_predictions`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.aqi import AQI_CLASSES
from hazeline.operators.quantiles import exact_quantiles
from hazeline.operators.ranking import top_per_group
from hazeline.operators.segments import with_row_numbers
from hazeline.operators.skew import join_lookup
from hazeline.schemas import HORIZON_KEY, MODEL_KEY

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

ZOOM_ROWS = 168
WORST_ROWS = 20
SCATTER_ROWS = 2500
HISTOGRAM_BINS = 45
_AXIS_MARGIN = 5
_WHISKER_IQRS = 1.5
# This accuracy bounds the rank error of an approximate quantile at 0.05% of the rows.
_SKETCH_ACCURACY = 2000


def winner_predictions(predictions: DataFrame, winners: DataFrame) -> DataFrame:
    """Return the predictions made by the winning models."""
    return join_lookup(predictions, winners, MODEL_KEY, "datetime", "left_semi")


def winners_without_predictions(
    predictions: DataFrame, winners: DataFrame
) -> DataFrame:
    """Return the winning models that have no usable predictions to compute diagnostics from."""
    prediction_keys = predictions.select(*MODEL_KEY).distinct()
    return winners.join(prediction_keys, MODEL_KEY, "left_anti").select(
        *MODEL_KEY, "rmse"
    )


def winner_series(
    predictions: DataFrame, winners: DataFrame, zoom: int = ZOOM_ROWS
) -> DataFrame:
    """Return each winning model's predictions, numbered in time order, with its logged metrics."""
    projected = predictions.select(*MODEL_KEY, "datetime", "y_true", "y_pred")
    numbered = with_row_numbers(winner_predictions(projected, winners), HORIZON_KEY)
    return join_lookup(numbered, winners, MODEL_KEY, "datetime").selectExpr(
        *MODEL_KEY,
        "datetime",
        "row_id + 1 AS seq",
        f"row_id < {zoom} AS in_zoom",
        "y_true",
        "y_pred",
        "mae",
        "rmse",
        "r2",
    )


def worst_errors(predictions: DataFrame, limit: int = WORST_ROWS) -> DataFrame:
    """Return each model's `limit` largest absolute errors, breaking ties by earliest timestamp."""
    order = [F.desc("abs_error"), "datetime"]
    columns = [
        "datetime",
        "y_true",
        "y_pred",
        "error",
        "abs_error",
        "true_class",
        "pred_class",
    ]
    ranked = top_per_group(predictions, MODEL_KEY, order, limit, "error_rank")
    return ranked.select(*MODEL_KEY, "error_rank", *columns)


def scatter_sample(
    predictions: DataFrame, size: int = SCATTER_ROWS, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of each model's predictions, with axis limits for a square plot.

    Rows are sampled by a hash of their key, so the result does not depend on the storage layout.
    """
    cols = [*MODEL_KEY, "datetime", "y_true", "y_pred"]
    hashed = predictions.select(
        *cols, F.xxhash64(F.lit(seed), *MODEL_KEY, "datetime").alias("lot")
    )
    sample = top_per_group(hashed, MODEL_KEY, ["lot", "datetime"], size, "draw")
    model_window = Window.partitionBy(*MODEL_KEY)
    min_value = F.min(F.least("y_true", "y_pred")).over(model_window)
    max_value = F.max(F.greatest("y_true", "y_pred")).over(model_window)
    return sample.select(
        *cols,
        F.greatest(min_value - _AXIS_MARGIN, F.lit(0.0)).alias("axis_low"),
        (max_value + _AXIS_MARGIN).alias("axis_high"),
    )


def error_box_stats(predictions: DataFrame) -> DataFrame:
    """Compute exact box-plot statistics of each model's absolute errors.

    Scans `predictions` three times.
    """
    errors = predictions.select(*MODEL_KEY, "datetime", "abs_error")
    quartiles = exact_quantiles(errors, MODEL_KEY, "abs_error", QUARTILES)
    iqr_margin = f"{_WHISKER_IQRS}D * (q3 - q1)"
    too_low = f"abs_error < q1 - {iqr_margin}"
    too_high = f"abs_error > q3 + {iqr_margin}"
    return (
        join_lookup(errors, quartiles, MODEL_KEY, "datetime")
        .groupBy(*MODEL_KEY, "n", *QUARTILES)
        .agg(
            F.expr(f"least(min(IF({too_low}, NULL, abs_error)), q1) AS whisker_low"),
            F.expr(
                f"greatest(max(IF({too_high}, NULL, abs_error)), q3) AS whisker_high"
            ),
            F.expr(f"count_if({too_low} OR {too_high}) AS outliers"),
        )
    )


def approx_error_quartiles(predictions: DataFrame) -> DataFrame:
    """Compute approximate quartiles of absolute error per horizon and model, over all locations."""
    quartiles = F.percentile_approx(
        "abs_error", list(QUARTILES.values()), _SKETCH_ACCURACY
    )
    return predictions.groupBy("horizon", "model_name").agg(
        F.count("*").alias("n"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("abs_error").alias("max_abs_error"),
    )


def residual_histogram(predictions: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute each model's bias and an equal-width histogram over its range of signed errors.

    Scans `predictions` twice.
    """
    padding = "IF(min(error) = max(error), 0.5D, 0D)"
    bounds = predictions.groupBy(*MODEL_KEY).agg(
        F.expr(f"min(error) - {padding} AS low"),
        F.expr(f"max(error) + {padding} AS high"),
        F.expr("avg(error) AS bias"),
    )
    # For very large errors the 0.5 padding rounds away, leaving a zero range; use the middle bin.
    bin_position = (
        f"coalesce(try_divide((error - low) * {bins}, high - low), {bins} / 2)"
    )
    group_cols = [*MODEL_KEY, "low", "high", "bias"]
    return (
        join_lookup(predictions, bounds, MODEL_KEY, "datetime")
        .groupBy(
            *group_cols, F.expr(f"int(least(floor({bin_position}), {bins - 1})) AS bin")
        )
        .count()
        .groupBy(*group_cols)
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
        .withColumn("bin", F.expr(f"explode(sequence(0, {bins - 1}))"))
        .selectExpr(
            *MODEL_KEY,
            "bin",
            f"low + bin * (high - low) / {bins} AS bin_low",
            f"low + (bin + 1) * (high - low) / {bins} AS bin_high",
            "coalesce(counts[bin], 0) AS n",
            "bias",
        )
    )


def confusion_matrices(predictions: DataFrame) -> DataFrame:
    """Compute each model's full confusion matrix, with counts and row-normalized rates."""
    classes = F.lit(list(AQI_CLASSES))
    cell_key = "struct(true_class, pred_class)"
    row_total = F.sum("n").over(Window.partitionBy(*MODEL_KEY, "true_class"))
    return (
        predictions.groupBy(*MODEL_KEY, "true_class", "pred_class")
        .count()
        .groupBy(*MODEL_KEY)
        .agg(
            F.expr(
                f"map_from_entries(collect_list(struct({cell_key}, count))) AS counts"
            )
        )
        .withColumn("true_class", F.explode(classes))
        .withColumn("pred_class", F.explode(classes))
        .withColumn("n", F.expr(f"coalesce(counts[{cell_key}], 0)"))
        .drop("counts")
        .withColumn("rate", F.coalesce(F.try_divide("n", row_total), F.lit(0.0)))
    )


def summarize_winners(
    winners: DataFrame,
    improvement: DataFrame,
    box_stats: DataFrame,
    predictions: DataFrame,
) -> DataFrame:
    """Summarize each winning model's improvement over the baseline, median error and worst hour."""
    error_stats = predictions.groupBy(*MODEL_KEY).agg(
        F.expr("avg(error) AS bias"),
        F.expr("max(abs_error) AS max_abs_error"),
        F.expr("min(struct(-abs_error, datetime)).datetime AS worst_datetime"),
    )
    return (
        winners.join(improvement, MODEL_KEY, "left")
        .join(box_stats, MODEL_KEY, "left")
        .join(error_stats, MODEL_KEY, "left")
        .selectExpr(
            *MODEL_KEY,
            "IF(n IS NULL, 'no_predictions', 'ok') AS status",
            "rmse",
            "rmse_improvement",
            "coalesce(n, 0) AS n",
            "bias",
            "median AS median_abs_error",
            "max_abs_error",
            "worst_datetime",
        )
    )
