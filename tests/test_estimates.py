"""Check that approximate aggregations stay within their documented error bounds."""

from math import ceil, floor

import pytest
from shelfpulse.plans import search, search_sql
from tests.compare import collect_rows, run_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_query_reach_is_close_to_exact_distinct_counts(spark, data_dir):
    exact = {
        row[:3]: row[3:] for row in run_sql(search_sql.EXACT_QUERY_REACH, data_dir)[1]
    }
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(search.approx_query_reach(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimates[key] == pytest.approx(counts, rel=0.05)


def _assert_heavy_hitters(estimates, exact_totals):
    heavy_hitters = {
        (dt, query): (estimate, daily_total)
        for dt, query, estimate, daily_total in estimates
    }
    assert len(heavy_hitters) == len(estimates)
    for dt, query, count, daily_total in exact_totals:
        if (dt, query) in heavy_hitters:
            assert count >= 0.0005 * daily_total
            assert heavy_hitters[dt, query] == (
                pytest.approx(count, abs=0.0005 * daily_total),
                daily_total,
            )
        else:
            assert count < 0.001 * daily_total


def test_approx_heavy_queries_includes_frequent_and_excludes_rare_queries(
    spark, data_dir
):
    _, exact_totals = run_sql(search_sql.EXACT_QUERY_TOTALS, data_dir)
    _assert_heavy_hitters(
        collect_rows(search.approx_heavy_queries(spark, data_dir)), exact_totals
    )
