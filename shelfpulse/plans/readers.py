"""Input readers and preprocessing steps shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.operators.forecast.holidays import build_holiday_calendar
from shelfpulse.operators.forecast.lifecycle import build_model_state
from shelfpulse.operators.groups import GroupedRows
from shelfpulse.operators.search import exposure, ranking
from shelfpulse.operators.series.points import get_current_points
from shelfpulse.session import checkpoint
from shelfpulse.sources.inputs import Inputs


def read_exposures(inputs: Inputs) -> DataFrame:
    """Return the valid impressions for all days."""
    return exposure.filter_valid_exposures(inputs.read("search_log"))


def read_counts(inputs: Inputs) -> DataFrame:
    """Return impression counts per day, query and product."""
    return exposure.compute_pair_counts(read_exposures(inputs))


def read_ranks(inputs: Inputs) -> DataFrame:
    """Return the top-ranked products for each day's high-volume queries."""
    return ranking.rank_top_products(checkpoint(read_counts(inputs)))


def read_points(
    inputs: Inputs, plans: bool = False, marks: bool = False, copies: int = 1
) -> GroupedRows:
    """Return the current points of all metrics. `plans` adds the planned `yhat`; `marks` adds the `masked` flag."""
    return get_current_points(
        inputs.read("metric_points"),
        inputs.read("metric_plans") if plans else None,
        inputs.read("known_anomalies") if marks else None,
        copies=copies,
    )


def read_calendar(inputs: Inputs) -> DataFrame:
    """Return the calendar of dates covered by holidays."""
    return build_holiday_calendar(inputs.read("holiday_dates"))


def read_supplied_state(inputs: Inputs) -> DataFrame:
    """Build the model state from the `model_conf` and `model_store` inputs."""
    return build_model_state(inputs.read("model_conf"), inputs.read("model_store"))
