"""Test a training run with all model families and the downstream jobs that read its output."""

import numpy as np
import pandas as pd
import pytest
from hazeline.operators.scores import BASELINE, TIE_BREAK_ORDER
from hazeline.plans.diagnostics import diagnose_run
from hazeline.plans.training import TrainingSettings, read_leaderboard, run_training
from hazeline.schemas import HORIZON_KEY, MODEL_KEY
from hazeline.sources.run_store import RunStore
from tests.building import make_learnable_hours, make_empty_locations, to_spark

SHORT_HISTORY_LOCATION_ID = 9
HOURS = pd.concat(
    [
        *(make_learnable_hours(n, 400) for n in range(5)),
        make_learnable_hours(SHORT_HISTORY_LOCATION_ID, 100),
    ]
)


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store = RunStore(spark, str(tmp_path_factory.mktemp("run")))
    settings = TrainingSettings(horizons=(6,))
    run_training(to_spark(spark, HOURS), make_empty_locations(spark), store, settings)
    return store


def test_leaderboard_metrics_match_stored_predictions(store):
    leaderboard = read_leaderboard(store).toPandas().set_index(MODEL_KEY).sort_index()
    errors = (
        store.predictions()
        .toPandas()
        .eval("miss = y_pred - y_true")
        .groupby(MODEL_KEY)
        .miss
    )
    np.testing.assert_allclose(
        leaderboard.rmse, errors.apply(lambda error: np.sqrt(np.mean(error**2)))
    )
    np.testing.assert_array_equal(leaderboard.test_rows, errors.size())
    assert set(
        leaderboard.train_rows + leaderboard.validation_rows + leaderboard.test_rows
    ) == {400 - 168 - 6}
    feature_counts = leaderboard.groupby("model_name").feature_count.first()
    assert list(feature_counts[[BASELINE, *TIE_BREAK_ORDER]]) == [
        1,
        1,
        7,
        145,
        145,
        145,
    ]


def test_all_families_beat_baseline_and_lowest_rmse_wins(store):
    leaderboard = read_leaderboard(store).toPandas()
    assert leaderboard.groupby("model_name").rmse.mean().idxmax() == BASELINE
    for _, group in leaderboard.sort_values("rmse").groupby(HORIZON_KEY):
        assert list(group.rmse_rank) == [1, 2, 3, 4, 5, 6]
        assert list(group.is_winner) == [True] + [False] * 5


def test_run_records_settings_and_skipped_locations(spark, store):
    assert store.settings()["horizons"] == [6]
    (skipped,) = spark.read.json(f"{store.path}/skipped").collect()
    assert skipped.location_id == SHORT_HISTORY_LOCATION_ID
    scores = store.scores().where("model_name = 'MARS'").first()
    assert "max_terms" in scores.notes
    assert spark.read.parquet(scores.prediction_path).first().model_name == "MARS"


def test_diagnostics_summarize_stored_run(store, tmp_path):
    summary = diagnose_run(store, str(tmp_path)).toPandas()
    assert list(summary.status) == ["ok"] * 5 and (summary.rmse_improvement > 0).all()
    assert len(list(tmp_path.iterdir())) == 10


def test_diagnostics_raise_when_metrics_are_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="metrics"):
        diagnose_run(RunStore(spark, str(tmp_path)), f"{tmp_path}/report")


def test_strict_mode_rejects_short_history(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    settings = TrainingSettings(strict=True)
    with pytest.raises(
        ValueError,
        match=f"3 of 18 series .* location {SHORT_HISTORY_LOCATION_ID} at horizon 1 ",
    ):
        run_training(
            to_spark(spark, HOURS), make_empty_locations(spark), store, settings
        )
    assert not store.has("settings")


@pytest.mark.parametrize(
    "options",
    [
        {"horizons": (0,)},
        {"horizons": (1, 1)},
        {"baseline": False, "series_families": (), "estimators": ()},
    ],
)
def test_invalid_settings_are_rejected(options):
    with pytest.raises(ValueError):
        TrainingSettings(**options)
