"""Metrics, model selection and diagnostics based on recorded scores and logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazeline.operators import diagnostics, scores
from hazeline.operators.metrics import score_predictions, usable_predictions
from hazeline.operators.skew import join_lookup
from hazeline.plans.diagnostics import run_diagnostics, save_worst_errors
from hazeline.plans.training import publish_scores, save_predictions
from hazeline.schemas import MODEL_KEY
from hazeline.sources.run_store import RunStore
from hazeline.sources.tables import Tables
from hazeline.workspace import make_unique_path, materialize


def prediction_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the predictions of all scored models by horizon and model, and read them back."""
    tables = Tables(spark, sf_dir)
    model_keys = tables["model_scores"].select(*MODEL_KEY)
    predictions = join_lookup(
        _load_predictions(tables), model_keys, MODEL_KEY, "datetime", "left_semi"
    )
    return save_predictions(predictions, tables["locations"], RunStore.fresh(spark))


def regression_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute MAE, MSE, RMSE, R-squared and bias per logged model, location and horizon."""
    metrics = score_predictions(_load_predictions(Tables(spark, sf_dir)))
    return metrics.select(*MODEL_KEY, "n", "mae", "mse", "rmse", "r2", "bias")


def class_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute health class accuracy and macro-F1 for each logged model."""
    metrics = score_predictions(_load_predictions(Tables(spark, sf_dir)))
    return metrics.select(
        *MODEL_KEY, "n", "classes_seen", "class_accuracy", "class_macro_f1"
    )


def metrics_board(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the recorded scores to CSV and return a leaderboard with the best models flagged."""
    return publish_scores(Tables(spark, sf_dir)["model_scores"], RunStore.fresh(spark))


def best_model_per_horizon(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the best model per location and horizon, and write the result to JSON."""
    return RunStore.fresh(spark).save_winners(_select_winners(Tables(spark, sf_dir)))


def baseline_improvement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's percentage improvement in RMSE and MAE over the persistence baseline."""
    return scores.baseline_improvement(Tables(spark, sf_dir)["model_scores"])


def metric_comparison_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a dense model-by-horizon grid of four metrics per location, in display order."""
    return scores.comparison_grid(Tables(spark, sf_dir)["model_scores"])


def winners_without_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the best models that have no valid logged predictions."""
    tables = Tables(spark, sf_dir)
    return diagnostics.winners_without_predictions(
        _load_predictions(tables), _select_winners(tables)
    )


def winner_test_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each best model's predicted and actual AQI series, flagging the first week of rows."""
    tables = Tables(spark, sf_dir)
    return diagnostics.winner_series(
        _load_predictions(tables), materialize(_select_winners(tables))
    )


def worst_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each best model's 20 largest prediction errors to CSV and return them."""
    return save_worst_errors(
        _load_winner_predictions(Tables(spark, sf_dir)),
        make_unique_path(spark, "diagnostics"),
    )


def scatter_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 2,500 predictions per best model, with axis bounds."""
    return diagnostics.scatter_sample(_load_winner_predictions(Tables(spark, sf_dir)))


def abs_error_box_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact box plot statistics of absolute error per model, location and horizon."""
    errors = _load_predictions(Tables(spark, sf_dir)).select(
        *MODEL_KEY, "datetime", "abs_error"
    )
    return diagnostics.error_box_stats(materialize(errors))


def approx_error_quartiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quartiles of each model's absolute error across all locations."""
    return diagnostics.approx_error_quartiles(_load_predictions(Tables(spark, sf_dir)))


def residual_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each best model's bias and a histogram of its residuals in 45 equal-width bins."""
    errors = _load_winner_predictions(Tables(spark, sf_dir)).select(
        *MODEL_KEY, "datetime", "error"
    )
    return diagnostics.residual_histogram(materialize(errors))


def confusion_matrices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a 6x6 confusion matrix of actual vs. predicted health class for each best model."""
    return diagnostics.confusion_matrices(
        _load_winner_predictions(Tables(spark, sf_dir))
    )


def diagnostics_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the diagnostics job and return its summary of each best model."""
    tables = Tables(spark, sf_dir)
    path = make_unique_path(spark, "diagnostics")
    return run_diagnostics(tables["model_scores"], tables["logged_predictions"], path)


def _load_predictions(tables: Tables) -> DataFrame:
    return usable_predictions(tables["logged_predictions"])


def _select_winners(tables: Tables) -> DataFrame:
    return scores.winners(tables["model_scores"])


def _load_winner_predictions(tables: Tables) -> DataFrame:
    return diagnostics.winner_predictions(
        _load_predictions(tables), _select_winners(tables)
    )
