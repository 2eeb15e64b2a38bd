"""Compare models by their recorded scores, which have one row per location, horizon and model."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions.numeric import finite_columns, percent_of
from hazeline.operators.ranking import first_per_group, priority_sort_order
from hazeline.schemas import HORIZON_KEY, METRICS, MODEL_KEY

# Model names: the baseline, the tie-break priority, and the display order in reports.
BASELINE = "Baseline_Persistence"
TIE_BREAK_ORDER = ("ARIMA", "VARMA", "MLP", "SVMR", "MARS")
DISPLAY_ORDER = (BASELINE, "ARIMA", "VARMA", "VARMAX", "MLP", "SVMR", "MARS")

HEADLINE_METRICS = ("rmse", "mae", "r2")
COMPARED_METRICS = ("mae", "rmse", "r2", "class_macro_f1")


def winners(scores: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the non-baseline model with the lowest finite RMSE per location and horizon."""
    candidates = (
        scores.select(*MODEL_KEY, *HEADLINE_METRICS, *extra_columns)
        .withColumns(finite_columns(*HEADLINE_METRICS))
        .filter("rmse IS NOT NULL AND NOT startswith(model_name, 'Baseline')")
    )
    sort_order = ["rmse", *priority_sort_order("model_name", TIE_BREAK_ORDER)]
    return first_per_group(candidates, HORIZON_KEY, sort_order)


def build_leaderboard(scores: DataFrame, selected_models: DataFrame) -> DataFrame:
    """Return all scores with ``rmse_rank`` and an ``is_winner`` flag for `selected_models`."""
    rmse_window = Window.partitionBy(*HORIZON_KEY).orderBy(
        F.asc_nulls_last("rmse"), "model_name"
    )
    return (
        scores.withColumns(finite_columns(*METRICS))
        .join(
            selected_models.selectExpr(*HORIZON_KEY, "model_name AS winner"),
            HORIZON_KEY,
            "left",
        )
        .withColumn("rmse_rank", F.row_number().over(rmse_window))
        .withColumn("is_winner", F.expr("model_name <=> winner"))
        .drop("winner")
    )


def baseline_improvement(scores: DataFrame) -> DataFrame:
    """Compute each model's percentage reduction in RMSE and MAE relative to the baseline."""
    scores = scores.withColumns(finite_columns("rmse", "mae"))
    is_baseline = F.col("model_name") == BASELINE
    baselines = scores.filter(is_baseline).selectExpr(
        *HORIZON_KEY, "rmse AS base_rmse", "mae AS base_mae"
    )
    improvements = (
        percent_of(F.expr(f"base_{metric} - {metric}"), f"base_{metric}").alias(
            f"{metric}_improvement"
        )
        for metric in ("rmse", "mae")
    )
    return (
        scores.filter(~is_baseline)
        .join(baselines, HORIZON_KEY)
        .select(*MODEL_KEY, *improvements)
    )


def comparison_grid(scores: DataFrame) -> DataFrame:
    """Return `COMPARED_METRICS` for every model and horizon of each location, null if unscored.

    Each location has only a few models and horizons, so the cross product stays small.
    """
    location_window = Window.partitionBy("location_id")
    display_window = location_window.orderBy(
        *priority_sort_order("model_name", DISPLAY_ORDER)
    )
    grid = (
        scores.select(
            "location_id",
            "model_name",
            F.dense_rank().over(display_window).alias("display_rank"),
            F.sort_array(F.collect_set("horizon").over(location_window)).alias(
                "horizons"
            ),
        )
        .distinct()
        .withColumn("horizon", F.explode("horizons"))
    )
    finite_scores = scores.withColumns(finite_columns(*COMPARED_METRICS))
    return (
        grid.join(finite_scores, MODEL_KEY, "left")
        .unpivot(
            [*MODEL_KEY, "display_rank"], list(COMPARED_METRICS), "metric", "value"
        )
        .select(*MODEL_KEY, "metric", "display_rank", "value")
    )
