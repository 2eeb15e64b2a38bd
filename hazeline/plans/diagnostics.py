"""Diagnostics job: write the source tables for all figures from scores and predictions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from hazeline.operators import diagnostics
from hazeline.operators.metrics import usable_predictions, with_errors
from hazeline.operators.scores import baseline_improvement, comparison_grid, winners
from hazeline.schemas import MODEL_KEY
from hazeline.sources.exchange import save_csv, save_parquet
from hazeline.sources.run_store import RunStore
from hazeline.workspace import run_concurrently, materialize


def run_diagnostics(
    scores: DataFrame,
    logged_predictions: DataFrame,
    path: str,
    selected_models: DataFrame | None = None,
    zoom_rows: int = diagnostics.ZOOM_ROWS,
    scatter_rows: int = diagnostics.SCATTER_ROWS,
) -> DataFrame:
    """Write one table per figure under `path`, and return the ``summary`` of each winner.

    The winners are `selected_models` if given, otherwise the best models in `scores`. A winner with
    no usable predictions does not fail the job; it is listed in ``winners_without_predictions``.
    """
    spark = scores.sparkSession
    best_models = materialize(
        winners(scores) if selected_models is None else selected_models
    )
    # Keep only actual and predicted values; errors and classes are cheaper to recompute than to store.
    columns = [*MODEL_KEY, "datetime", "y_true", "y_pred"]
    valid_predictions = materialize(
        usable_predictions(logged_predictions).select(*columns)
    )
    predictions = with_errors(valid_predictions)
    winner_predictions = with_errors(
        materialize(diagnostics.winner_predictions(valid_predictions, best_models))
    )
    table_builders = {
        "winners_without_predictions": partial(
            diagnostics.winners_without_predictions, winner_predictions, best_models
        ),
        "metric_comparison_grid": partial(comparison_grid, scores),
        "baseline_improvement": partial(baseline_improvement, scores),
        "winner_test_series": partial(
            diagnostics.winner_series, winner_predictions, best_models, zoom_rows
        ),
        "scatter_sample": partial(
            diagnostics.scatter_sample, winner_predictions, scatter_rows
        ),
        "abs_error_box_stats": partial(diagnostics.error_box_stats, predictions),
        "residual_histogram": partial(
            diagnostics.residual_histogram, winner_predictions
        ),
        "confusion_matrices": partial(
            diagnostics.confusion_matrices, winner_predictions
        ),
    }

    def write_table(name: str) -> DataFrame:
        return save_parquet(table_builders[name](), f"{path}/{name}")

    write_tasks = [
        *(partial(write_table, name) for name in table_builders),
        partial(save_worst_errors, winner_predictions, path),
    ]
    saved_tables = dict(zip(table_builders, run_concurrently(spark, write_tasks)))
    improvement = saved_tables["baseline_improvement"]
    box_stats = saved_tables["abs_error_box_stats"]
    summary = diagnostics.summarize_winners(
        best_models, improvement, box_stats, winner_predictions
    )
    return save_parquet(summary, f"{path}/summary")


def diagnose_run(store: RunStore, path: str, **row_limits: int) -> DataFrame:
    """Call `run_diagnostics` on a stored training run, using its stored winners if present."""
    if not store.has("metrics"):
        raise FileNotFoundError(f"There is no metrics table in {store.path}")
    selected_models = store.winners() if store.has("winners") else None
    return run_diagnostics(
        store.scores(), store.predictions(), path, selected_models, **row_limits
    )


def save_worst_errors(predictions: DataFrame, path: str) -> DataFrame:
    """Write the largest prediction errors as CSV for manual review."""
    worst_errors = diagnostics.worst_errors(predictions)
    saved_df = save_csv(worst_errors, f"{path}/worst_errors", free_text=True)
    return saved_df.fillna({"model_name": ""})
