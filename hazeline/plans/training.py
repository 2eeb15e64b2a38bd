"""Training job: backtest and rank all model families, then save the best models per location.

The best models are selected by test RMSE, so their reported scores are slightly optimistic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.models.pooled.mars import Mars
from hazeline.models.pooled.mlp import Mlp
from hazeline.models.pooled.search import Estimator
from hazeline.models.pooled.svr import Svr
from hazeline.models.series.families import SeriesFamily, arima, varma
from hazeline.models.series.fitting import (
    History,
    best_models,
    fit_orders,
    with_skip_reason,
)
from hazeline.models.series.joint_refinement import refine_jointly
from hazeline.models.series.refinement import refine
from hazeline.operators.features import (
    ALL_WEATHER_MASK,
    WEATHER_SET_COLUMN,
    FeatureSpec,
)
from hazeline.operators.metrics import score_predictions, with_errors
from hazeline.operators.readings import DEFAULT_ZONE, with_default_zone, with_local_time
from hazeline.operators.scores import BASELINE, build_leaderboard, winners
from hazeline.operators.split import SPLIT_SIZE_COLUMNS, SplitRatios
from hazeline.plans.backtests import (
    Backtest,
    Experiment,
    backtest_pooled,
    backtest_series,
    persistence_predictions,
)
from hazeline.schemas import HORIZON_KEY, HORIZONS, MODEL_KEY
from hazeline.sources.run_store import RunStore
from hazeline.workspace import run_concurrently, materialize


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training run.

    `default_zone` is the fallback for locations without a time zone. `row_limits` maps an
    estimator name to the maximum number of recent rows it uses per location. If `strict` is set,
    a series that is too short to split fails the run; otherwise it is reported and skipped.
    """

    horizons: Sequence[int] = HORIZONS
    ratios: SplitRatios = SplitRatios()
    features: FeatureSpec = FeatureSpec()
    baseline: bool = True
    series_families: Sequence[SeriesFamily] = (arima(), varma())
    estimators: Sequence[Estimator] = (Mlp(), Svr(), Mars())
    row_limits: Mapping[str, int] = field(default_factory=dict)
    default_zone: str = DEFAULT_ZONE
    strict: bool = False

    def __post_init__(self) -> None:
        if min(self.horizons, default=0) < 1 or len(set(self.horizons)) < len(
            self.horizons
        ):
            raise ValueError(
                f"Horizons must be distinct and at least 1, not {self.horizons}"
            )
        model_names = [BASELINE] * self.baseline
        model_names += [
            model.name for model in (*self.series_families, *self.estimators)
        ]
        if not 0 < len(model_names) == len(set(model_names)):
            raise ValueError(
                "A run needs at least one model, and no two of the same name"
            )

    def feature_count(self) -> Column:
        """Return a column counting the location's ``feature_cols`` used by ``model_name``."""
        model_inputs = {
            BASELINE: ["us_aqi"],
            **{f.name: list(f.columns) for f in self.series_families},
        }
        inputs_map = F.create_map(
            *(F.lit(part) for item in model_inputs.items() for part in item)
        )
        input_cols = F.coalesce(inputs_map[F.col("model_name")], "feature_cols")
        return F.size(F.array_intersect(input_cols, "feature_cols"))


def run_training(
    hourly: DataFrame,
    locations: DataFrame,
    store: RunStore,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train the models, write the results to `store`, and return the leaderboard.

    `hourly` must have one row per location and hour. If it includes `WEATHER_SET_COLUMN`, each
    location uses only its available weather columns.
    """
    spark = hourly.sparkSession
    locations = with_default_zone(locations, hourly, settings.default_zone)
    experiment = Experiment.of(
        hourly, locations, settings.features, settings.horizons, settings.ratios
    )
    if settings.strict:
        require_splittable(experiment.sizes)
    splits, pooled_backtest, *series_backtests = run_concurrently(
        spark,
        [
            partial(record_run, experiment.sizes, settings, store),
            partial(
                backtest_pooled, experiment, settings.estimators, settings.row_limits
            ),
            *(
                partial(backtest_series, experiment, family)
                for family in settings.series_families
            ),
        ],
    )
    prediction_dfs = [
        backtest.predictions for backtest in (pooled_backtest, *series_backtests)
    ]
    if settings.baseline:
        prediction_dfs.append(persistence_predictions(experiment))
    predictions, notes = run_concurrently(
        spark,
        [
            partial(
                save_predictions,
                reduce(DataFrame.unionByName, prediction_dfs),
                locations,
                store,
            ),
            partial(_save_models, pooled_backtest, series_backtests, splits, store),
        ],
    )
    scores = (
        score_predictions(predictions)
        .join(
            splits.select(*HORIZON_KEY, *SPLIT_SIZE_COLUMNS, "feature_cols"),
            HORIZON_KEY,
        )
        .join(notes, MODEL_KEY, "left")
        .withColumn("feature_count", settings.feature_count())
    )
    return publish_scores(store.with_prediction_path(scores), store)


def record_run(
    sizes: DataFrame, settings: TrainingSettings, store: RunStore
) -> DataFrame:
    """Save the settings, plus the target, feature order and split per location and horizon."""
    store.save_settings(asdict(settings))
    weather_mask = (
        WEATHER_SET_COLUMN
        if WEATHER_SET_COLUMN in sizes.columns
        else str(ALL_WEATHER_MASK)
    )
    splits = store.save_splits(
        sizes.withColumn(
            "feature_cols", settings.features.names_within(weather_mask)
        ).selectExpr(
            *HORIZON_KEY,
            "concat('target_us_aqi_t+', horizon) AS target_col",
            "feature_cols",
            "frame_rows",
            *SPLIT_SIZE_COLUMNS,
            "splittable",
        )
    )
    report_unsplittable(splits, store)
    return splits


def require_splittable(sizes: DataFrame) -> None:
    """Raise ValueError if `sizes` is empty or any series has too few complete rows to split."""
    example_expr = f"min(struct({', '.join(HORIZON_KEY)}, frame_rows)) FILTER (WHERE NOT splittable)"
    total, num_short, example = sizes.selectExpr(
        "count(*)", "count_if(NOT splittable)", example_expr
    ).first()
    if not total:
        raise ValueError("There is no history to train on")
    if num_short:
        detail = "location {} at horizon {} with {} complete rows".format(*example)
        raise ValueError(
            f"{num_short} of {total} series are too short to split, such as {detail}"
        )


def report_unsplittable(sizes: DataFrame, store: RunStore) -> None:
    """Save the locations and horizons with too few complete rows for train, validation and test."""
    skipped = sizes.filter("NOT splittable")
    store.save_skipped(
        skipped.selectExpr(*HORIZON_KEY, "frame_rows", "'too_short' AS reason")
    )


def save_predictions(
    predictions: DataFrame, locations: DataFrame, store: RunStore
) -> DataFrame:
    """Add local time, errors and health classes, then write predictions by horizon and model."""
    return store.save_predictions(with_local_time(with_errors(predictions), locations))


def publish_scores(scores: DataFrame, store: RunStore) -> DataFrame:
    """Save the metrics and the best models selected from them, and return the leaderboard."""
    store.save_winners(winners(store.save_scores(scores)))
    return read_leaderboard(store)


def read_leaderboard(store: RunStore) -> DataFrame:
    """Rank the stored metrics and flag the best models. The result is empty if none are stored."""
    return build_leaderboard(store.scores(), store.winners())


def fit_full_histories(
    hourly: DataFrame, family: SeriesFamily, store: RunStore
) -> DataFrame:
    """Run `fit_orders` on each full history. Report and skip too-short or constant series."""
    return _fit_eligible_series(History.of(hourly, family), hourly, store)


def fit_and_store(
    hourly: DataFrame, family: SeriesFamily, store: RunStore
) -> DataFrame:
    """Refine each location's lowest-MSE full-history fit with Gauss-Newton steps and save it."""
    history = History.of(hourly, family)
    key_cols = ["location_id"]
    models = best_models(
        _fit_eligible_series(history, hourly, store), key_cols, family, by="mse"
    )
    refine_fn = refine if len(family.columns) == 1 else refine_jointly
    return store.save_series_models(refine_fn(history, models, key_cols))


def _fit_eligible_series(
    history: History, hourly: DataFrame, store: RunStore
) -> DataFrame:
    series = materialize(with_skip_reason(history.whole_series(), hourly))
    store.save_skipped(
        series.filter("reason IS NOT NULL").select("location_id", "n", "reason")
    )
    return fit_orders(
        history, series.filter("reason IS NULL").drop("reason"), ["location_id"]
    )


def _save_models(
    pooled: Backtest, series: Sequence[Backtest], splits: DataFrame, store: RunStore
) -> DataFrame:
    """Save all fitted models and return their selected hyperparameters or orders as ``notes``."""
    pooled_models = splits.join(
        store.save_pooled_models(pooled.models), ["horizon", "feature_cols"]
    )
    notes = pooled_models.selectExpr(*MODEL_KEY, "settings AS notes")
    if series:
        series_models = store.save_series_models(
            reduce(DataFrame.unionByName, [b.models for b in series])
        )
        notes = notes.unionByName(
            series_models.selectExpr(*MODEL_KEY, "to_json(order) AS notes")
        )
    return notes
