"""Summarise flagged points as outlier episodes, daily incident counts and agreement with user labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import aliased_exprs, with_columns
from shelfpulse.operators.groups import GroupedRows, Groups


def find_episodes(flagged: DataFrame, series: Groups) -> DataFrame:
    """Return one row per run of consecutive outliers, with its peak residual. Time gaps do not end a run."""
    df = series.with_running_sum(flagged, "normals", "1 - outlier_pred", ["ds"])
    df = series.with_totals(df, newest="max(ds)").where("outlier_pred = 1")
    peak_expr = "min(struct(-abs(y - yhat), ds, y - yhat AS residual))"
    episodes = series.by("normals").aggregate(
        df,
        start_ds="min(ds)",
        end_ds="max(ds)",
        n_points="count(*)",
        peak_ds=f"{peak_expr}.ds",
        peak_residual=f"{peak_expr}.residual",
        ongoing="bool_or(ds = newest)",
    )
    return episodes.drop("normals")


def compute_label_agreement(flagged: DataFrame, series: Groups) -> DataFrame:
    """Compute per-series precision and recall of the outlier flags against known anomalies (`masked`)."""
    counts = series.aggregate(
        flagged,
        hits="count_if(outlier_pred = 1 AND masked)",
        unmarked="count_if(outlier_pred = 1 AND NOT masked)",
        missed="count_if(outlier_pred = 0 AND masked)",
    )
    return with_columns(
        counts,
        flag_precision="try_divide(hits, hits + unmarked)",
        flag_recall="try_divide(hits, hits + missed)",
    )


def count_daily_incidents(flagged: GroupedRows) -> DataFrame:
    """Count the series with outliers per calendar day, in total and above or below the forecast."""

    def aggregate_daily_flags(df: DataFrame, series: Groups) -> DataFrame:
        return series.by("dt").aggregate(
            with_columns(df, dt="string(to_date(ds))"),
            flagged="bool_or(outlier_pred = 1)",
            above="bool_or(outlier_pred = 1 AND y > yhat)",
            below="bool_or(outlier_pred = 1 AND y < yhat)",
        )

    count_exprs = aliased_exprs(
        n_series="count(*)",
        n_flagged="count_if(flagged)",
        n_above="count_if(above)",
        n_below="count_if(below)",
        flagged_share="count_if(flagged) / count(*)",
    )
    return flagged.apply(aggregate_daily_flags).groupBy("dt").agg(*count_exprs)
