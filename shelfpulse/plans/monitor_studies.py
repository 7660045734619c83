"""Historical backfills and what-if option previews for the monitor. Neither modifies its state."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.functions.columns import aliased_exprs, sql_number_array, with_columns
from shelfpulse.operators.forecast import lifecycle, predict
from shelfpulse.operators.outliers import density
from shelfpulse.operators.outliers.features import with_features
from shelfpulse.operators.series.vintages import get_points_as_of, build_point_vintages
from shelfpulse.plans.monitor import (
    IS_ALERT,
    DEFAULT_OPTIONS,
    MonitorOptions,
    with_staleness,
    with_status,
)
from shelfpulse.plans.readers import read_calendar, read_points, read_supplied_state
from shelfpulse.plans.series import screen_all
from shelfpulse.session import (
    checkpoint,
    checkpoint_with_metrics,
    resolve_output_folder,
    temporary_checkpoints,
)
from shelfpulse.sources.files import publish_table
from shelfpulse.sources.inputs import Inputs

_RUN_KEYS = ("series_id", "run_dt")

_ALERT_TRANSITION_EXPR = """CASE
    WHEN alerts AND alerted THEN 'ongoing'
    WHEN alerts THEN 'opened'
    WHEN alerted THEN 'closed'
    ELSE 'none' END"""


def monitor_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill and publish the daily results missed since each model was trained, including alert transitions.

    A series has one run for each date on which rows past its training period were loaded. Each run uses only the
    data loaded as of that date, so later corrections never change its result. Each load is shuffled once and each
    value is forecast once, regardless of the number of missed runs.
    """
    inputs = Inputs(spark, data_dir)
    loads = inputs.read("metric_points")
    with temporary_checkpoints():
        models = checkpoint(read_supplied_state(inputs).where(lifecycle.IS_LOADABLE))
        load_dates = with_columns(loads, run_dt="to_date(loaded_at)").groupBy(
            *_RUN_KEYS
        )
        load_dates = load_dates.agg(
            *aliased_exprs(newest="max(ds)", n_loads="count(*)")
        )
        load_dates = with_columns(
            load_dates,
            n_loads="sum(n_loads) OVER (PARTITION BY series_id ORDER BY run_dt)",
        )
        runs, stats = checkpoint_with_metrics(
            load_dates.join(models, "series_id")
            .where("newest > train_end")
            .select(*_RUN_KEYS, "n_loads"),
            days="coalesce(datediff(max(run_dt), min(run_dt)), 0) + 1",
            copied="coalesce(sum(n_loads), 0)",
        )
        fanout = stats["copied"] / max(loads.count(), 1)
        vintages = (
            build_point_vintages(loads, fanout)
            .map(predict.with_pairing, models, read_calendar(inputs))
            .cached()
        )
        points = get_points_as_of(vintages, runs, stats["days"])
        screened = checkpoint(with_staleness(screen_all(points, runs), models))
        pairs = get_points_as_of(
            vintages.where("is_pair"),
            screened.where("route = 'forecast' AND NOT stale"),
            stats["days"],
        )
        statuses = with_status(
            screened,
            pairs.map(with_features).apply(density.judge_newest),
            "NULL",
            _RUN_KEYS,
        )
        statuses = statuses.join(
            points.apply(lambda df, groups: groups.aggregate(df, n="count(*)")),
            list(_RUN_KEYS),
            "left",
        )
        statuses = with_columns(
            statuses,
            alerts=IS_ALERT,
            alerted=f"lag({IS_ALERT}) OVER (PARTITION BY series_id ORDER BY run_dt)",
        )
        statuses = with_columns(
            statuses,
            run_dt="string(run_dt)",
            n="coalesce(n, 0)",
            alert_change=_ALERT_TRANSITION_EXPR,
        )
        results = statuses.select(
            *_RUN_KEYS,
            "n",
            "ds",
            "y",
            "status",
            "judged_ds",
            "yhat",
            "outlier_pred",
            "alert_change",
        )
        return publish_table(
            results.hint("rebalance", "run_dt"),
            f"{resolve_output_folder(spark, out_dir)}/past_verdicts",
            "run_dt",
        )


def monitor_option_preview(
    spark: SparkSession,
    data_dir: str,
    cycle_day: Sequence[int] = (7,),
    sen_level: Sequence[int] = (99,),
    smooth_n: Sequence[int] = (1,),
    power: Sequence[int] = (1,),
) -> DataFrame:
    """Return every metric's status for each combination of the default and given option values.

    `changed` flags statuses that differ from the status under the defaults. No models are trained: series that
    would need training get the status 'no_model'. Screening is independent of `power` and detection depends on no
    other option, so each stage runs once per combination of its own options.
    """
    candidates = {
        "cycle_day": cycle_day,
        "sen_level": sen_level,
        "smooth_n": smooth_n,
        "power": power,
    }
    grid = {
        name: sorted({*values, getattr(DEFAULT_OPTIONS, name)})
        for name, values in candidates.items()
    }
    screening_exprs = sorted(
        {
            _screening_options_expr(MonitorOptions(**dict(zip(grid, combo))))
            for combo in product(*grid.values())
        }
    )
    inputs = Inputs(spark, data_dir)
    all_series = inputs.read("metric_points").select("series_id").distinct()
    all_series = with_columns(
        all_series, mix=f"explode({sql_number_array(screening_exprs)})"
    )
    with temporary_checkpoints() as retain:
        points = read_points(
            inputs, copies=max(len(screening_exprs), len(grid["power"]))
        ).cached()
        models = read_supplied_state(inputs).where(lifecycle.IS_LOADABLE)
        settings = {name: f"mix.{name}" for name in DEFAULT_OPTIONS.screening}
        screened = screen_all(
            points.repeated("mix", screening_exprs), all_series, **settings
        )
        screened = with_columns(
            with_staleness(screened, models), due="route = 'forecast' AND NOT stale"
        )
        screened = with_columns(
            screened, power=f"explode({sql_number_array(grid['power'])})"
        )
        pairs = points.map(
            predict.forecast_pairs, models, read_calendar(inputs)
        ).repeated("power", grid["power"])
        detections = with_columns(
            pairs.map(with_features, power="power").apply(density.judge_newest),
            due="true",
        )
        statuses = retain(
            with_status(
                screened, detections, "'no_model'", ["series_id", "power", "due"]
            )
        )
    is_default = f"mix = {_screening_options_expr(DEFAULT_OPTIONS)} AND power = {DEFAULT_OPTIONS.power}"
    changed_expr = f"status != max(IF({is_default}, status, NULL)) OVER (PARTITION BY series_id) AS changed"
    result_columns = ("cycle", "diff_cycle", "sen_threshold", "status", "yhat", "eps")
    return statuses.selectExpr(
        "series_id", "mix.*", "power", *result_columns, changed_expr
    )


def _screening_options_expr(options: MonitorOptions) -> str:
    return f"struct({', '.join(f'{value} AS {name}' for name, value in options.screening.items())})"
