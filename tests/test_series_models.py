"""Test per-location models against reference loops and least squares over each full series."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from hazeline.models.series.families import arima, varma
from hazeline.plans.training import fit_full_histories
from hazeline.queries import models as queries
from hazeline.schemas import AIR, HORIZONS, HOUR_KEY
from hazeline.sources.run_store import RunStore
from tests.building import make_hourly_series, to_spark
from tests.comparing import checked, run_reference_query


def reshape_matrices(flat_matrices, k):
    return [np.reshape(matrix, (k, k)) for matrix in flat_matrices]


def predict_one_step(w, e, t, base, ar, ma):
    ar_term = sum(a @ w[t - lag] for lag, a in enumerate(ar, 1))
    return (
        base + ar_term + sum(m @ e[t - lag] for lag, m in enumerate(ma, 1) if lag <= t)
    )


def one_step_errors(w, base, ar, ma):
    """Return one-step-ahead residuals. `base` holds each row's terms other than AR and MA."""
    e = np.zeros_like(w)
    base = np.broadcast_to(base, w.shape)
    for t in range(len(ar), len(w)):
        e[t] = w[t] - predict_one_step(w, e, t, base[t], ar, ma)
    return e


def forecast_path(w, e, origin, bases, ar, ma):
    w = list(w[: origin + 1])
    e = list(e[: origin + 1])
    for base in bases:
        w.append(predict_one_step(w, e, len(w), base, ar, ma))
        e.append(0 * w[-1])
    return np.array(w[origin + 1 :])


def least_squares_errors(w, lags, start, fit_intercept=True):
    columns = [np.full((len(w) - start, 1), float(fit_intercept))]
    x = np.hstack(columns + [w[start - lag : -lag] for lag in range(1, lags + 1)])
    return w[start:] - x @ np.linalg.lstsq(x, w[start:])[0]


def histories(data_dir, signals) -> dict[int, pd.DataFrame]:
    hourly_pdf = (
        run_reference_query("parts/first_air", data_dir)
        .to_pandas()
        .rename(columns=AIR.short_names)
    )
    complete_pdf = (
        hourly_pdf.dropna(subset=list(signals))
        .sort_values(HOUR_KEY)
        .set_index("datetime")
    )
    return {
        location_id: group[list(signals)]
        for location_id, group in complete_pdf.groupby("location_id")
    }


@pytest.mark.parametrize("family", [arima(), varma()], ids=lambda family: family.name)
def test_stored_model_forecasts_match_reference_implementation(
    spark, odd_tables, family
):
    query = getattr(queries, f"{family.name.lower()}_rolling_forecast")
    rows = checked(query, spark, odd_tables).to_pylist()
    actual = {tuple(row.values())[:3]: row["y_pred"] for row in rows}
    models_pdf = pd.read_parquet(f"{odd_tables}/series_models.parquet")
    history_by_location, k, expected = (
        histories(odd_tables, family.signals),
        len(family.signals),
        {},
    )
    is_applicable = (
        models_pdf.model_name == family.name
    ) & models_pdf.location_id.isin(history_by_location)
    for model in models_pdf[is_applicable].itertuples():
        rows = history_by_location[model.location_id]
        z = (rows.to_numpy() - model.signal_mean) / model.signal_scale
        w = np.diff(z, model.d, axis=0)
        ar = reshape_matrices(model.ar, k)
        ma = reshape_matrices(model.ma, k)
        e = one_step_errors(w, model.intercept, ar, ma)
        for origin in range(3 if k == 1 else 1, len(z)):
            path = forecast_path(
                w, e, origin - model.d, [model.intercept] * 24, ar, ma
            )[:, 0]
            path = z[origin, 0] + path.cumsum() if model.d else path
            aqi = np.clip(path * model.signal_scale[0] + model.signal_mean[0], 0, 500)
            expected |= {
                (model.location_id, h, rows.index[origin]): aqi[h - 1] for h in HORIZONS
            }
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), atol=1e-7
    )


def test_perfect_fit_retains_coefficients(spark, tmp_path):
    pattern = [1, -1] + [0] * 298
    hourly_pdf = make_hourly_series(1, **dict.fromkeys(AIR.measures, pattern))
    hourly_pdf.assign(fetched_at=hourly_pdf.datetime).to_parquet(
        tmp_path / "air_readings.parquet"
    )
    arima_model = checked(queries.arima_fit, spark, str(tmp_path)).to_pandas().iloc[0]
    varma_model = checked(queries.varma_fit, spark, str(tmp_path)).to_pandas().iloc[0]
    assert (len(arima_model.ar), len(arima_model.ma), arima_model.sigma2) == (
        3,
        3,
        pytest.approx(0),
    )
    assert (len(varma_model.ar), len(varma_model.ma), varma_model.mse) == (
        2,
        1,
        pytest.approx(0),
    )
    assert np.isfinite(
        np.hstack([*arima_model.ar, *arima_model.ma, *varma_model.ar, *varma_model.ma])
    ).all()


def test_short_and_constant_histories_are_reported(spark, tmp_path):
    aqi_by_location = {1: range(169), 2: [5] * 170, 3: [None]}
    hourly_df = to_spark(
        spark,
        pd.concat(
            make_hourly_series(n, us_aqi=aqi) for n, aqi in aqi_by_location.items()
        ),
    )
    assert fit_full_histories(
        hourly_df, arima(), RunStore(spark, str(tmp_path))
    ).isEmpty()
    reasons = dict(
        spark.read.json(f"{tmp_path}/skipped").select("location_id", "reason").collect()
    )
    assert reasons == {1: "too_short", 2: "constant_signal", 3: "too_short"}
