"""Test model fitting and tuning using holdout accuracy, round trips and a sequential reference search."""

from random import Random

import numpy as np
import pytest

from shelfpulse.operators.forecast import backtest, bands, tuning
from shelfpulse.operators.forecast.fit import fit_models
from shelfpulse.operators.forecast.lifecycle import with_restored_params
from shelfpulse.operators.forecast.params import PRIOR_SCALES, ModelParams
from shelfpulse.operators.forecast.predict import with_forecast
from shelfpulse.operators.groups import WholeGroups
from shelfpulse.operators.series.points import get_current_points
from shelfpulse.operators.series.screening import screen
from shelfpulse.plans import forecasts, models, traffic
from shelfpulse.plans.readers import read_calendar, read_points, read_supplied_state
from shelfpulse.sources.inputs import Inputs
from tests import tables
from tests.compare import assert_same_rows, to_pandas, collect_rows
from tests.tables import DAY, START


def beats_linear_baseline(series):
    """Return whether the RMSE of `yhat` is below 0.6 times that of a least-squares linear fit."""
    days = (series.ds - series.ds.min()) / DAY
    baseline = np.polyval(np.polyfit(days, series.y, 1), days)
    return np.linalg.norm(series.y - series.yhat) < 0.6 * np.linalg.norm(
        series.y - baseline
    )


def test_fit_recovers_known_model_and_ignores_masked_values(spark, make_tables):
    y_true = [
        100
        + 0.1 * i
        + 0.3 * max(i - 400, 0)
        + tables.WEEKLY_PATTERN[i % 7] / 10
        + 30 * (i % 100 == 51)
        for i in range(800)
    ]
    values = [
        1e6 if i in (0, 300, 799) else value
        for i, value in enumerate(tables.add_noise(y_true, 0.5))
    ]
    data_dir = make_tables(
        metric_points=tables.points(1, values)
        + tables.points(2, [1.0, 2.0])
        + tables.points(3, [0.0, 0.0]),
        known_anomalies=[
            {"series_id": id_, "ds": START + i * DAY}
            for id_ in (1, 2)
            for i in (0, 300, 799)
        ],
        holiday_dates=[
            {"ds": START + i * DAY, "lower_window": 0, "upper_window": 1}
            for i in range(50, 800, 100)
        ],
    )
    fitted = to_pandas(forecasts.forecast_fit(spark, data_dir))
    assert fitted.groupby("series_id").size().to_dict() == {1: 800, 3: 2}
    series_fit = fitted[fitted.series_id == 1].sort_values("ds")
    assert series_fit.y.isna().sum() == 3
    np.testing.assert_allclose(series_fit.yhat, y_true, atol=1.2)
    np.testing.assert_allclose(
        series_fit.holiday, [30 * (i % 100 == 51) for i in range(800)], atol=0.6
    )
    np.testing.assert_allclose(
        series_fit.trend + series_fit.seasonal + series_fit.holiday, series_fit.yhat
    )


def test_most_sample_fits_beat_linear_baseline(spark, sample_dir):
    fitted = to_pandas(forecasts.forecast_fit(spark, sample_dir))
    assert np.isfinite(fitted.yhat).all()
    beats_baseline = [
        beats_linear_baseline(series)
        for _, series in fitted.dropna().groupby("series_id")
        if len(series) >= 60
    ]
    assert np.mean(beats_baseline) > 0.7


def test_grid_search_beats_nonseasonal_model_for_most_series(spark, sample_dir):
    lengths = (
        to_pandas(read_points(Inputs(spark, sample_dir)).rows)
        .groupby("series_id")
        .size()
    )
    scores = to_pandas(forecasts.seasonality_grid_search(spark, sample_dir))
    scores = scores[scores.series_id.map(lengths) >= 60].pivot(
        index="series_id", columns="ordinal", values="score"
    )
    assert len(scores) >= 20 and np.isfinite(scores).all(axis=None)
    assert (scores.min(axis=1) < 0.6 * scores[14]).mean() > 0.5


def test_most_tuned_models_beat_linear_baseline(spark, sample_dir):
    points = (
        to_pandas(read_points(Inputs(spark, sample_dir), marks=True).rows)
        .sort_values("ds")
        .groupby("series_id")
    )
    tuned = collect_rows(
        models.tune_and_fit(spark, sample_dir)
        .where("n_fit >= 60")
        .select("series_id", "fitted")
    )
    beats_baseline = [
        beats_linear_baseline(
            points.get_group(id_).assign(yhat=fitted).query("not masked")
        )
        for id_, fitted in tuned
    ]
    assert len(beats_baseline) >= 20 and np.mean(beats_baseline) > 0.5


def test_warm_start_reduces_rmse_for_most_models(spark, sample_dir):
    refitted = to_pandas(
        models.warm_start_update(spark, sample_dir).where("n_fit >= 60")
    )
    assert (
        len(refitted) >= 20
        and (refitted.rmse_after < refitted.rmse_before).mean() > 2 / 3
    )


def test_most_holdout_forecasts_beat_training_mean(spark, sample_dir):
    history = to_pandas(
        read_points(Inputs(spark, sample_dir), marks=True).rows.where("NOT masked")
    ).groupby("series_id")
    beats_baseline = []
    for series_id, holdout in to_pandas(
        forecasts.backtest_forecast(spark, sample_dir)
    ).groupby("series_id"):
        points = history.get_group(series_id)
        assert len(holdout) == (points.ds > holdout.cutoff.max()).sum()
        if len(points) >= 60:
            train_mean = points.y[points.ds <= holdout.cutoff.max()].mean()
            beats_baseline.append(
                (holdout.y - holdout.yhat).abs().mean()
                < 0.7 * (holdout.y - train_mean).abs().mean()
            )
    assert np.mean(beats_baseline) > 0.6


def test_holdout_values_do_not_leak_into_forecasts(spark, make_tables):
    values = tables.add_noise(tables.make_weekly_series(100), 3)
    data_dir = make_tables(
        metric_points=tables.points(1, values)
        + tables.points(2, values[:55] + [-5e4] * 45)
    )
    first, second = (
        to_pandas(forecasts.backtest_forecast(spark, data_dir))
        .sort_values("ds")
        .groupby("series_id")
        .yhat
    )
    assert list(first[1]) == pytest.approx(list(second[1]))


def test_traffic_forecast_tracks_latest_day_without_leakage(
    spark, sample_dir, make_tables
):
    hourly_totals = (
        to_pandas(traffic.query_traffic_forecast(spark, sample_dir))
        .groupby("ds")[["y", "yhat"]]
        .sum()
    )
    assert len(hourly_totals) == 24
    assert hourly_totals.y.corr(hourly_totals.yhat) > 0.8
    single_day_dir = make_tables(
        search_log=[tables.make_impression("2024-01-01", "tea", "a")] * 1001
    )
    assert sorted(
        collect_rows(
            traffic.query_traffic_forecast(spark, single_day_dir).select("y", "yhat")
        )
    ) == [
        *[(0, None)] * 23,
        (1001, None),
    ]


def test_grid_scores_match_weighted_mape_of_separate_fits(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    calendar, ordinal = read_calendar(inputs), 9
    points = (
        read_points(inputs, marks=True).map(backtest.with_backtest_plan).where("usable")
    )

    def compute_errors(train_filter, eval_filter):
        fits = points.apply(
            fit_models,
            calendar,
            tuning.SEASONALITY_GRID[ordinal],
            f"NOT masked AND {train_filter}",
        )
        rows = to_pandas(
            points.apply(with_forecast, fits, calendar).where(
                f"NOT masked AND y != 0 AND {eval_filter}"
            )
        )
        return (
            rows.assign(error=(rows.yhat / rows.y - 1).abs())
            .sort_values("ds")
            .groupby("series_id")
        )

    in_sample = compute_errors("true", "true")
    holdout = compute_errors("ds <= cutoff", "ds > cutoff")
    holdout_mape = holdout.error.agg(
        lambda error: error.rolling(max(len(error) // 10, 1)).mean().mean()
    )
    expected = (
        in_sample.weight.max() * holdout_mape
        + (1 - in_sample.weight.max()) * in_sample.error.mean()
    )

    scores = to_pandas(forecasts.seasonality_grid_search(spark, odd_dir)).sort_values(
        ["series_id", "score", "ordinal"]
    )
    assert scores.groupby("series_id").ordinal.agg(sorted).to_dict() == {
        id_: list(range(16)) for id_ in expected.index
    }
    np.testing.assert_allclose(
        scores[scores.ordinal == ordinal].score, expected, rtol=1e-5, atol=1e-9
    )
    assert list(scores.is_best) == list(scores.groupby("series_id").cumcount() == 0)
    grid_params = scores.drop_duplicates("ordinal").set_index("ordinal").iloc[:, 1:5]
    assert tuple(grid_params.loc[1]) == (True, True, True, "multiplicative")
    assert tuple(grid_params.loc[12]) == (False, False, True, "additive")


def test_operators_accept_arbitrary_key_columns(spark):
    y_expr = "100 + 10 * (id % 2) + 5 * sin(2 * pi() * (id div 2) / 7) + sin(id * id) / 10 AS y"
    ds_expr = "timestampadd(DAY, id div 2, TIMESTAMP_NTZ '2024-01-01') AS ds"
    raw_df = spark.range(140).selectExpr(
        "'north' AS shop", "string(id % 2) AS metric", ds_expr, y_expr, "0 AS loaded_at"
    )
    points = get_current_points(raw_df, keys=["shop", "metric"])
    assert (
        collect_rows(points.apply(screen, cycle_day=7).select("cycle", "route"))
        == [(8, "forecast")] * 2
    )
    tuned = points.apply(tuning.tune_models, None, tuning.Search(turns=()))
    fitted = to_pandas(points.apply(with_forecast, tuned, None))
    np.testing.assert_allclose(fitted.yhat, fitted.y, atol=0.2)


def _scripted_score(series_id, scales):
    """Return a constant score for series 0, otherwise a seeded random score that is occasionally high or near zero."""
    rng = Random(str((series_id, *map(float, scales))))
    return (
        rng.choices([rng.uniform(0.5, 0.62), 0.9, 0.001], [60, 3, 1])[0]
        if series_id
        else 0.5
    )


def _run_sequential_search(series_id):
    scales = [0.05, 10.0, 10.0]
    accepted_score = best_score = 0.001 if series_id == 1 else 0.5
    trials = [(series_id, 0, *scales, best_score, False, best_score)]
    for scale_index, values in (
        (2, range(10, 0, -1)),
        (1, range(9, 0, -1)),
        (0, np.arange(0.55, 10, 0.5)),
    ):
        for value in values:
            if best_score <= 0.001:
                return trials
            scales[scale_index] = float(round(value, 2))
            score = _scripted_score(series_id, scales)
            best_score = min(best_score, score)
            pruned = len(trials) > 1 and score > 1.2 * accepted_score
            trials.append((series_id, len(trials), *scales, score, pruned, best_score))
            if pruned:
                break
            accepted_score = score
    return trials


def test_prior_scale_search_matches_sequential_search(spark):
    def score_candidates(candidates_df):
        exploded_df = candidates_df.selectExpr(
            "series_id", "posexplode(candidates) AS (ordinal, params)", "0D AS score"
        )
        scored_rows = [
            (*row[:3], _scripted_score(row.series_id, row.params[4:]))
            for row in exploded_df.collect()
        ]
        return spark.createDataFrame(scored_rows, exploded_df.schema)

    initial_exprs = (
        "id AS series_id",
        f"{ModelParams().sql()} AS params",
        "IF(id = 1, 0.001D, 0.5D) AS score",
    )
    trials_df = tuning.search_prior_scales(
        spark.range(60).selectExpr(*initial_exprs),
        WholeGroups(("series_id",), 2),
        score_candidates,
    )
    columns = (
        "series_id",
        "trial",
        *(f"params.{name}" for name in PRIOR_SCALES),
        "score",
        "pruned",
        "best_score",
    )
    assert len(_run_sequential_search(0)) == 39
    assert_same_rows(
        collect_rows(trials_df.select(*columns)),
        [trial for id_ in range(60) for trial in _run_sequential_search(id_)],
    )


def test_tuning_saves_model_from_best_trial(spark, odd_dir, tmp_path):
    trials = (
        to_pandas(forecasts.prior_scale_search(spark, odd_dir))
        .sort_values(["score", "trial"])
        .groupby("series_id")
    )
    tuned = (
        to_pandas(models.tune_and_fit(spark, odd_dir, str(tmp_path)))
        .set_index("series_id")
        .sort_index()
    )
    np.testing.assert_allclose(
        tuned[[*PRIOR_SCALES, "score"]], trials.first()[[*PRIOR_SCALES, "score"]]
    )
    assert list(tuned.trials) == list(trials.size() + 15)
    assert tuned.freq[tuned.freq != "D"].to_dict() == {tables.MONTHLY: "M"}

    # The latest point of this series is a known anomaly.
    new_model = tuned.loc[tables.NEW]
    assert (new_model.train_end, new_model.n_fit, new_model.weekly_seasonality) == (
        START + 79 * DAY,
        79,
        True,
    )
    np.testing.assert_allclose(
        new_model.fitted, tables.make_weekly_series(80), rtol=0.01
    )

    saved = to_pandas(
        with_restored_params(models.open_state_table(spark, str(tmp_path)).read())
    )
    assert set(zip(saved.model_tag, saved.status)) == {("started", "ready")}
    for series_id, params in zip(saved.series_id, saved.params):
        assert params == tuned.loc[series_id, list(params)].to_dict()


def test_warm_start_matches_cold_start_and_leaves_other_models_unchanged(
    spark, odd_dir, tmp_path
):
    inputs = Inputs(spark, odd_dir)
    refitted = to_pandas(
        models.warm_start_update(spark, odd_dir, str(tmp_path))
    ).set_index("series_id")
    assert set(refitted.index) == {tables.WEEKLY, tables.SPIKE, tables.MONTHLY}
    assert (refitted.rmse_after < refitted.rmse_before).all()

    # On the second run, the stored coefficient count matches the model's.
    rerun = (
        to_pandas(models.warm_start_update(spark, odd_dir, str(tmp_path)))
        .set_index("series_id")
        .loc[refitted.index]
    )
    np.testing.assert_allclose(rerun.rmse_before, refitted.rmse_after)
    np.testing.assert_allclose(rerun.rmse_after, refitted.rmse_after, rtol=0.01)

    state_df = models.open_state_table(spark, str(tmp_path)).read()
    supplied_df = read_supplied_state(inputs)
    refitted_filter = f"series_id IN {tuple(refitted.index)}"
    assert set(collect_rows(state_df.where(refitted_filter).select("model_tag"))) == {
        ("online",)
    }
    unchanged_rows = (
        collect_rows(df.where(f"NOT {refitted_filter}").select(*supplied_df.columns))
        for df in (state_df, supplied_df)
    )
    assert_same_rows(*unchanged_rows)


def _simulate_changepoints(rng, changes, effect, n_samples=200_000):
    """Sample the end-of-horizon trend offset from a Poisson number of Laplace slope changes at uniform times."""
    counts = rng.poisson(changes, n_samples)
    offsets = rng.laplace(0, effect, counts.sum()) * rng.uniform(size=counts.sum())
    return np.bincount(np.repeat(np.arange(n_samples), counts), offsets, n_samples)


@pytest.mark.parametrize("noise", [0, 1e-3, 1, 30])
@pytest.mark.parametrize("changes", [0, 0.1, 0.4, 3, 40])
def test_band_widths_match_monte_carlo_simulation(noise, changes):
    rng = np.random.default_rng(0)
    trend_offsets = _simulate_changepoints(rng, changes, 2.0)
    expected = np.quantile(
        np.abs(trend_offsets + rng.normal(0, noise, len(trend_offsets))), 0.8
    )
    (half_width,) = bands.half_widths(
        0.8, *np.array([[noise], [changes], [2.0]], float)
    )
    assert half_width == pytest.approx(expected, rel=0.03, abs=1e-9)


def test_bands_widen_with_horizon_and_scale_with_multiplicative_effects(
    spark, make_tables
):
    terms = {
        "changepoints": [(0.2, 0.3), (0.5, -0.1)],
        "seasonal_terms": [(1.0, 1, 0.0, 0.5)],
        "sigma_obs": -0.01,
    }
    stored_models = [
        tables.make_model(1, START + 10 * DAY, **terms),
        tables.make_model(
            2, START + 10 * DAY, **terms, seasonality_mode="multiplicative"
        ),
        tables.make_model(3, START + 10 * DAY),
    ]
    records = [
        point
        for series_id in (1, 2, 3)
        for point in tables.points(series_id, tables.make_weekly_series(31))
    ]
    data_dir = make_tables(metric_points=records, model_store=stored_models)
    bands_df = forecasts.uncertainty_bands(spark, data_dir)
    assert_same_rows(
        [row[:4] for row in collect_rows(bands_df)],
        collect_rows(forecasts.catch_up_forecast(spark, data_dir)),
    )

    rows = to_pandas(bands_df)
    rng = np.random.default_rng(1)
    np.testing.assert_allclose(rows.yhat_upper - rows.yhat, rows.yhat - rows.yhat_lower)
    half_widths = (
        rows.assign(half=rows.yhat_upper - rows.yhat)
        .groupby(["step", "series_id"])
        .half.max()
    )
    np.testing.assert_allclose(half_widths[0], 12.8155, rtol=1e-5)
    trend_offsets = _simulate_changepoints(rng, changes=2 * 2, effect=1000 * 0.2 * 2)
    expected = [
        np.quantile(gain * trend_offsets + rng.normal(0, 10, len(trend_offsets)), 0.9)
        for gain in (1, 1.5, 0)
    ]
    np.testing.assert_allclose(half_widths[20], expected, rtol=0.02)
