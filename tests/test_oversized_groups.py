"""Jobs return the same rows when their largest groups are split across tasks."""

import numpy as np
import pytest

from shelfpulse.operators.series.peaks import compute_expanding_peaks
from shelfpulse.plans import (
    forecasts,
    models,
    monitor_studies,
    search,
    series,
    series_sql,
)
from shelfpulse.plans.readers import read_points
from shelfpulse.sources.inputs import Inputs
from tests import tables
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_pandas,
    group_limit,
    get_physical_plan,
    collect_rows,
)

LIMIT = 200


def test_a_split_series_gets_the_same_fit(spark, odd_dir):
    whole = collect_rows(forecasts.forecast_fit(spark, odd_dir))
    with group_limit(spark, LIMIT):
        assert_same_rows(
            collect_rows(forecasts.forecast_fit(spark, odd_dir)), whole, tolerance=1e-4
        )


def test_a_split_series_gets_the_same_scores_and_winner(spark, odd_dir):
    def scores():
        return to_pandas(
            forecasts.seasonality_grid_search(spark, odd_dir).orderBy(
                "series_id", "ordinal"
            )
        )

    whole = scores()
    # This also splits the flat series, which every candidate fits.
    with group_limit(spark, 39):
        split = scores()
    assert list(split.is_best) == list(whole.is_best)
    # On a few weeks of data, a yearly factor and the trend can trade places within the solver's tolerance.
    loose = whole.yearly_seasonality & (whole.seasonality_mode == "multiplicative")
    assert (
        (split.score - whole.score).abs() <= whole.score * np.where(loose, 1e-3, 1e-6)
    ).all()


def test_the_screening_of_a_split_series_is_replayed_without_packing_it(
    spark, make_tables
):
    bending = [10 * (-1) ** (i // 4) + 3 * max(i - 38, 0) for i in range(60)]
    data_dir = make_tables(
        metric_points=tables.points(
            1, tables.add_noise(bending, 0.5), step=20 * tables.DAY
        )
    )
    with group_limit(spark, 40):
        _, (rows, groups) = read_points(Inputs(spark, data_dir)).parts
        assert "_peaks_of_first" not in get_physical_plan(
            compute_expanding_peaks(rows, groups)
        )
        assert_matches_sql(
            series.triage_replay(spark, data_dir), series_sql.ROUTE_SPELLS, data_dir
        )


def test_a_series_that_is_large_only_through_repeated_loads_is_not_split(
    spark, make_tables
):
    loads = tables.points(1, [1.0, 2.0, None]) * 100 + tables.points(2, [3.0])
    data_dir = make_tables(
        metric_points=loads, known_anomalies=[{"series_id": 1, "ds": tables.START}]
    )
    with group_limit(spark, LIMIT):
        points = read_points(Inputs(spark, data_dir), marks=True)
    assert len(points.parts) == 1
    assert sorted(collect_rows(points.rows.drop("ds"))) == [
        (1, 1.0, True),
        (1, 2.0, False),
        (2, 3.0, False),
    ]


def test_a_split_series_gets_the_same_missed_verdicts(spark, make_tables):
    loads = [
        row | {"loaded_at": row["ds"]}
        for row in tables.points(1, tables.add_noise(tables.make_weekly_series(70), 5))
    ]
    data_dir = make_tables(
        metric_points=[
            *loads,
            tables.make_point(1, tables.START, 2000.0, tables.START + 68 * tables.DAY),
        ],
        model_store=[tables.make_model(1, tables.START + 66 * tables.DAY)],
        model_conf=[tables.conf(1, "load")],
    )
    whole = collect_rows(monitor_studies.monitor_backfill(spark, data_dir))
    with group_limit(spark, 50):
        assert_same_rows(
            collect_rows(monitor_studies.monitor_backfill(spark, data_dir)), whole
        )
    assert len(whole) == 3
