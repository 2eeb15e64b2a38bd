"""Training, backtesting and inference queries for the forecasting models."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.models.pooled.mars import Mars
from hazeline.models.pooled.mlp import Mlp
from hazeline.models.pooled.model import load_models
from hazeline.models.pooled.ridge import Ridge
from hazeline.models.pooled.scoring import (
    check_features,
    score,
    score_splines,
    common_required_features,
)
from hazeline.models.pooled.search import Estimator
from hazeline.models.pooled.svr import Svr
from hazeline.models.series.families import Order, SeriesFamily, arima, varma
from hazeline.models.series.fitting import History, mark_selected
from hazeline.models.series.forecasting import rolling_forecasts
from hazeline.operators.features import (
    WEATHER_FEATURES,
    FeatureSpec,
    build_feature_table,
)
from hazeline.operators.metrics import score_predictions, with_errors
from hazeline.plans.backtests import (
    Experiment,
    backtest_pooled,
    backtest_series,
    persistence_predictions,
)
from hazeline.plans.datasets import load_training_csv, read_dataset, write_dataset
from hazeline.plans.serving import forecast_with_winners
from hazeline.plans.training import (
    fit_and_store,
    fit_full_histories,
    run_training,
    save_predictions,
)
from hazeline.queries.datasets import train_ready_rows
from hazeline.schemas import AIR, HORIZON_KEY, HORIZONS, HOUR_KEY, METRICS
from hazeline.sources.csv_folders import write_folder
from hazeline.sources.exchange import save_csv, save_parquet
from hazeline.sources.run_store import RunStore
from hazeline.sources.tables import Tables
from hazeline.workspace import run_concurrently, make_unique_path, materialize

_FORECAST_COLUMNS = (*HORIZON_KEY, "datetime", "y_pred")
_BACKTEST_COLUMNS = (*HORIZON_KEY, "datetime", "y_true", "y_pred")


def persistence_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each test hour with the persistence baseline, which assumes AQI is unchanged."""
    experiment = _build_experiment(spark, sf_dir)
    predictions = persistence_predictions(experiment)
    return save_predictions(
        predictions, experiment.locations, RunStore.fresh(spark)
    ).select(
        *HORIZON_KEY,
        *("datetime", "datetime_local", "model_name", "y_true", "y_pred"),
        *("true_class", "pred_class", "abs_error"),
    )


def raw_to_baseline_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the train-ready table from the raw feeds, then compute the baseline's test metrics."""
    train_ready = save_parquet(
        train_ready_rows(spark, sf_dir), make_unique_path(spark, "train-ready")
    )
    experiment = Experiment.of(
        FeatureSpec().inputs(train_ready), Tables(spark, sf_dir)["locations"]
    )
    scores = score_predictions(
        with_errors(persistence_predictions(experiment)), HORIZON_KEY
    )
    return scores.selectExpr(*HORIZON_KEY, "n AS test_rows", *METRICS)


def arima_order_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute residual variance and AIC for 31 ARIMA orders per location, and flag the best."""
    sigma2_expr = "IF(aic IS NULL, NULL, mse) AS sigma2"
    return _run_order_search(spark, sf_dir, arima()).selectExpr(
        "location_id", "p", "d", "q", "scored AS n", sigma2_expr, "aic", "selected"
    )


def varma_order_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute AIC for four VARMA orders per location, and flag the best."""
    return _run_order_search(spark, sf_dir, varma()).selectExpr(
        "location_id", "p", "q", "scored AS n", "log_det", "aic", "selected"
    )


def arima_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save an ARIMA(3,0,3) model per location, and return its coefficients."""
    models = _fit_one_order(spark, sf_dir, replace(arima(), orders=(Order(3, 0, 3),)))
    coefficient_exprs = (
        "intercept[0] AS intercept",
        "flatten(ar) AS ar",
        "flatten(ma) AS ma",
    )
    return models.selectExpr("location_id", "n", *coefficient_exprs, "mse AS sigma2")


def varma_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a VARMA(2,1) model per location, and return its coefficients and scaler."""
    models = _fit_one_order(spark, sf_dir, replace(varma(), orders=(Order(2, 0, 1),)))
    scaler_cols = ("signal_mean", "signal_scale")
    return models.select(
        "location_id", "n", *scaler_cols, "intercept", "ar", "ma", "mse"
    )


def arima_rolling_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast with each location's stored ARIMA model from every hour except the first three."""
    return _forecast_with_stored_models(spark, sf_dir, arima())


def varma_rolling_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast AQI with each location's stored VARMA model from every hour except the first."""
    return _forecast_with_stored_models(spark, sf_dir, varma())


def arima_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rolling-origin ARIMA forecasts for each test hour, with the selected order."""
    return _run_series_backtest(spark, sf_dir, arima())


def varma_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rolling-origin forecasts from the multi-pollutant VARMA model for each test hour."""
    return _run_series_backtest(spark, sf_dir, varma()).drop("d")


def varmax_weather_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest VARMA with exogenous weather variables, assuming their future values are known."""
    return _run_series_backtest(spark, sf_dir, varma(inputs=WEATHER_FEATURES)).drop("d")


def grid_search_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the validation RMSE per ridge penalty and the test RMSE of the refitted best model."""
    backtest = backtest_pooled(_build_experiment(spark, sf_dir), [Ridge()])
    models = RunStore.fresh(spark).save_pooled_models(backtest.models)
    test_scores = score_predictions(with_errors(backtest.predictions), ["horizon"])
    return (
        models.select("horizon", "settings", F.explode("candidates").alias("candidate"))
        .join(test_scores, "horizon")
        .selectExpr(
            "horizon",
            "from_json(candidate.settings, 'penalty int').penalty AS penalty",
            "candidate.rmse AS validation_rmse",
            "candidate.settings = settings AS selected",
            "IF(candidate.settings = settings, rmse, NULL) AS test_rmse",
        )
    )


def mlp_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and refit a multilayer perceptron (MLP), then forecast each test hour."""
    return _run_pooled_backtest(
        spark, sf_dir, Mlp(), "hidden_layers array<int>, alpha double"
    )


def svr_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and refit a support vector regression (SVR) model, then forecast each test hour."""
    return _run_pooled_backtest(spark, sf_dir, Svr(), "c double, epsilon double")


def mars_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune and refit a regression spline (MARS) model, then forecast each test hour."""
    return _run_pooled_backtest(
        spark, sf_dir, Mars(), "max_terms int, max_degree int, penalty double"
    )


def train_and_select_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the training job with all six model families, and return its leaderboard."""
    tables = Tables(spark, sf_dir)
    leaderboard = run_training(
        tables.paired_hours(), tables["locations"], RunStore.fresh(spark)
    )
    return leaderboard.drop("prediction_path", "notes")


def train_from_csv_histories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on historical CSVs using each one's weather columns, and return the leaderboard."""
    tables = Tables(spark, sf_dir)
    store = RunStore.fresh(spark)
    write_folder(
        tables["training_files"], csv_dir := make_unique_path(spark, "histories")
    )
    hourly = load_training_csv(spark, csv_dir, f"{store.path}/report")
    leaderboard = run_training(hourly, tables["locations"], store).drop(
        "prediction_path", "notes"
    )
    weather_cols = F.array_intersect("feature_cols", F.lit(list(WEATHER_FEATURES)))
    weather_usage = store.feature_orders().select(
        *HORIZON_KEY, weather_cols.alias("weather_columns")
    )
    return leaderboard.join(weather_usage, HORIZON_KEY)


def train_from_dataset_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the dataset as CSV, train on its train-ready table, and return the leaderboard."""
    tables = Tables(spark, sf_dir)
    path = make_unique_path(spark, "dataset")
    write_dataset(tables.paired_hours(), path, save_csv)
    hourly = read_dataset(spark, f"{path}/train_ready")
    leaderboard = run_training(hourly, tables["locations"], RunStore.fresh(spark))
    return leaderboard.drop("prediction_path", "notes")


def retrain_and_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain, then forecast from each location's latest hour with the stored best models."""
    tables = Tables(spark, sf_dir)
    store = RunStore.fresh(spark)
    hourly = materialize(tables.paired_hours())
    run_training(hourly, tables["locations"], store)
    return forecast_with_winners(store, hourly, tables["locations"]).select(
        *HORIZON_KEY,
        *(
            "origin_time",
            "target_time",
            "model_name",
            "rmse",
            "y_pred",
            "aqi_low",
            "aqi_high",
        ),
    )


def mlp_batch_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run batch inference on each location's full history with the stored MLP models."""
    return _score_with_stored_models(spark, sf_dir, Mlp.name)


def svr_batch_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run batch inference on each location's full history with the stored SVR models."""
    return _score_with_stored_models(spark, sf_dir, Svr.name)


def mars_batch_scoring(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run batch inference on each location's full history with the stored MARS models."""
    return _score_with_stored_models(spark, sf_dir, Mars.name)


def _build_experiment(spark: SparkSession, sf_dir: str) -> Experiment:
    tables = Tables(spark, sf_dir)
    return Experiment.of(tables.paired_hours(), tables["locations"])


def _run_order_search(
    spark: SparkSession, sf_dir: str, family: SeriesFamily
) -> DataFrame:
    fits = fit_full_histories(
        Tables(spark, sf_dir).hours(AIR), family, RunStore.fresh(spark)
    )
    return mark_selected(fits, ["location_id"])


def _fit_one_order(spark: SparkSession, sf_dir: str, family: SeriesFamily) -> DataFrame:
    return fit_and_store(
        Tables(spark, sf_dir).hours(AIR), family, RunStore.fresh(spark)
    )


def _forecast_with_stored_models(
    spark: SparkSession, sf_dir: str, family: SeriesFamily
) -> DataFrame:
    tables = Tables(spark, sf_dir)
    models = tables["series_models"].filter(F.col("model_name") == family.name)
    blocks = History.of(tables.hours(AIR), family).blocks
    forecasts = rolling_forecasts(
        blocks, models, ["location_id"], F.lit(list(HORIZONS))
    )
    # Start at the earliest forecast origin with enough history for every order in the family.
    return forecasts.filter(f"position >= {family.unscored_rows - 1}").select(
        *_FORECAST_COLUMNS
    )


def _run_series_backtest(
    spark: SparkSession, sf_dir: str, family: SeriesFamily
) -> DataFrame:
    experiment = _build_experiment(spark, sf_dir)
    store = RunStore.fresh(spark)
    backtest = backtest_series(experiment, family)
    save_tasks = [
        partial(store.save_series_models, backtest.models),
        partial(save_predictions, backtest.predictions, experiment.locations, store),
    ]
    models, predictions = run_concurrently(spark, save_tasks)
    return predictions.join(models, HORIZON_KEY).select(*_BACKTEST_COLUMNS, "order.*")


def _run_pooled_backtest(
    spark: SparkSession, sf_dir: str, estimator: Estimator, settings_schema: str
) -> DataFrame:
    experiment = _build_experiment(spark, sf_dir)
    store = RunStore.fresh(spark)
    backtest = backtest_pooled(experiment, [estimator])
    save_tasks = [
        partial(store.save_pooled_models, backtest.models),
        partial(save_predictions, backtest.predictions, experiment.locations, store),
    ]
    models, predictions = run_concurrently(spark, save_tasks)
    best_params = models.select(
        "horizon", F.from_json("settings", settings_schema).alias("chosen")
    )
    return predictions.join(best_params, "horizon").select(
        *_BACKTEST_COLUMNS, "chosen.*"
    )


def _score_with_stored_models(
    spark: SparkSession, sf_dir: str, model_name: str
) -> DataFrame:
    tables = Tables(spark, sf_dir)
    feature_names = FeatureSpec().names
    models = load_models(
        tables["stored_models"].filter(F.col("model_name") == model_name)
    )
    check_features(models, feature_names)
    required_features = common_required_features(models, feature_names)
    feature_table = build_feature_table(
        tables.paired_hours(),
        tables["locations"],
        horizons=(),
        required=required_features,
    )
    score_fn = score_splines if model_name == Mars.name else score
    return score_fn(
        feature_table.select(*HOUR_KEY, "features"), feature_names, models
    ).select(*_FORECAST_COLUMNS)
