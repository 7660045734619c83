"""DuckDB reference queries for the `forecasts` jobs that do not require model fitting."""

from shelfpulse.plans.series_sql import POINTS, SETTINGS

_CALENDAR = """
    (SELECT DISTINCT ds::DATE + day_offset::INT AS day, day_offset::INT AS day_offset
     FROM (SELECT ds, unnest(range(lower_window, upper_window + 1)) AS day_offset FROM holiday_dates))"""


def build_forecast_ctes(table_name: str) -> str:
    """Build CTEs that compute the stored models' forecast components for each row of `table_name`."""
    return f"""
    timed AS (
        SELECT *, (epoch_us(ds) - epoch_us(train_start)) / (epoch_us(train_end) - epoch_us(train_start)) AS t,
               2 * pi() * epoch_us(ds) / 86400e6 AS d
        FROM {table_name} JOIN model_store USING (series_id)
        LEFT JOIN (SELECT day, list(day_offset) AS offsets FROM {_CALENDAR} GROUP BY day) ON day = ds::DATE),
    forecast AS (
        SELECT *, y_scale * (k * t + m + coalesce(list_sum([c.delta * (t - c.s) FOR c IN changepoints IF t > c.s]), 0))
                   AS trend,
               if(seasonality_mode = 'multiplicative', trend, y_scale) AS unit,
               unit * coalesce(list_sum([
                   w.sin_beta * sin(w.harmonic * d / w.period_days) + w.cos_beta * cos(w.harmonic * d / w.period_days)
                   FOR w IN seasonal_terms]), 0) AS seasonal,
               unit * coalesce(list_sum([h.beta FOR h IN holiday_terms IF list_contains(offsets, h.day_offset)]), 0)
                   AS holiday,
               trend + seasonal + holiday AS yhat
        FROM timed)"""


def build_catch_up_ctes(steps_expr: str) -> str:
    """Build CTEs for the catch-up plan and its timestamps by enumerating the days after each model's `train_end`.

    `steps_expr` is a SQL expression for the number of requested forecast steps.
    """
    return f"""
    newest AS (
        SELECT series_id, ds AS last_ds, {steps_expr} AS p, m.freq, train_start, train_end,
               len([t FOR t IN generate_series(train_end + INTERVAL 1 DAY, ds, INTERVAL 1 DAY)
                    IF m.freq = 'D' OR t::DATE = last_day(t)]) - p AS gap,
               if(gap < 0, NULL, p * (gap + 1)) AS periods
        FROM points JOIN settings USING (series_id) JOIN model_store m USING (series_id) WHERE pos = n - 1),
    steps AS (
        SELECT series_id, ds, (row_number() OVER (PARTITION BY series_id ORDER BY ds))::INT AS step
        FROM (SELECT *, train_end + to_days(unnest(range(1, periods * if(freq = 'M', 31, 1) + 1))::INT) AS ds
              FROM newest)
        WHERE freq = 'D' OR ds::DATE = last_day(ds) QUALIFY step <= periods),
    times AS (
        FROM steps UNION ALL
        SELECT series_id, ds, 0 FROM points JOIN newest USING (series_id)
        WHERE gap >= 0 AND ds BETWEEN train_start AND train_end)"""


PLANNED = """
    planned AS (
        SELECT series_id, ds, yhat FROM metric_plans WHERE isfinite(yhat)
        QUALIFY row_number() OVER (PARTITION BY series_id, ds ORDER BY loaded_at DESC, yhat DESC) = 1)"""

BACKTESTS = f"""{POINTS},
    spans AS (
        SELECT series_id, epoch_us(max(ds)) AS last, last - epoch_us(min(ds)) AS s, s // 86400000000 AS span_days,
               CASE WHEN span_days < 3 THEN 25 WHEN span_days BETWEEN 10 AND 13 THEN 192
                    WHEN span_days BETWEEN 369 AND 699 THEN 8808 END * 3600000000 AS initial,
               coalesce(s - initial, s * 5 // 11) AS horizon
        FROM points GROUP BY series_id),
    cutoffs AS (
        SELECT series_id, span_days, if(horizon > 0, make_timestamp(last - horizon), NULL) AS cutoff,
               CASE WHEN horizon <= 0 THEN NULL WHEN initial IS NULL THEN 9 / 19 ELSE horizon / s END AS weight
        FROM spans),
    backtests AS (
        SELECT series_id, span_days, cutoff, weight,
               if(cutoff IS NULL, NULL, count(*) FILTER (ds <= cutoff AND NOT masked)) AS n_train,
               if(cutoff IS NULL, NULL, count(*) FILTER (ds > cutoff AND NOT masked AND y <> 0)) AS n_test,
               coalesce(n_train >= 2 AND n_test >= 1, false) AS usable
        FROM points JOIN cutoffs USING (series_id) GROUP BY series_id, span_days, cutoff, weight)"""

_ERRORS = f"""{BACKTESTS}, {PLANNED},
    errors AS (
        SELECT series_id, ds, cutoff, weight, abs(yhat / y - 1) AS error
        FROM points JOIN planned USING (series_id, ds) JOIN backtests USING (series_id) WHERE y <> 0 AND NOT masked),
    rolled AS (
        SELECT series_id, ds, (epoch_us(ds) - epoch_us(cutoff)) / 86400e6 AS horizon_days, width,
               avg(error) OVER w AS mape
        FROM (SELECT *, greatest(count(*) OVER (PARTITION BY series_id) // 10, 1) AS width
              FROM errors WHERE ds > cutoff)
        WINDOW w AS (PARTITION BY series_id ORDER BY ds ROWS width - 1 PRECEDING) QUALIFY count(*) OVER w = width)"""

HOLIDAY_FEATURES = f"WITH {POINTS} SELECT series_id, ds, day_offset, y FROM points JOIN {_CALENDAR} ON day = ds::DATE"

FORECAST_COMPONENTS = f"""
    WITH {POINTS}, {build_forecast_ctes("points")} SELECT series_id, ds, trend, seasonal, holiday, yhat FROM forecast"""

_CATCH_UP = f"WITH {POINTS}, {SETTINGS}, {build_catch_up_ctes('predict_freq_num')}"

CATCH_UP_PLAN = f"""{_CATCH_UP}
    SELECT series_id, last_ds, gap, ['stale_data', 'current', 'catch_up'][sign(gap) + 2] AS status, periods,
           (SELECT max(ds) FROM steps s WHERE s.series_id = n.series_id) AS forecast_end
    FROM newest n"""

CATCH_UP_FORECAST = f"{_CATCH_UP}, {build_forecast_ctes('times')} SELECT series_id, ds, step, yhat FROM forecast"

MODEL_DRIFT = f"""
    WITH {POINTS}, {build_forecast_ctes("points")},
    errors AS (
        SELECT series_id, ds > train_end AS new, abs(yhat / y - 1) AS error, y - yhat AS bias
        FROM forecast WHERE y <> 0 AND NOT masked AND ds >= train_start)
    SELECT series_id, count(*) FILTER (NOT new) AS n_train, avg(error) FILTER (NOT new) AS train_mape,
           count(*) FILTER (new) AS n_new, avg(error) FILTER (new) AS new_mape, avg(bias) FILTER (new) AS new_bias,
           new_mape / nullif(train_mape, 0) AS drift_ratio
    FROM model_store LEFT JOIN errors USING (series_id) GROUP BY series_id"""

BACKTEST_PLAN = f"WITH {BACKTESTS} SELECT * FROM backtests"

HORIZON_MAPE = f"WITH {_ERRORS} SELECT * FROM rolled"

BLENDED_SCORE = f"""
    WITH {_ERRORS}
    SELECT series_id, train_mape, holdout_mape, weight, weight * holdout_mape + (1 - weight) * train_mape AS score
    FROM (SELECT series_id, weight, avg(error) AS train_mape FROM errors GROUP BY ALL)
    LEFT JOIN (SELECT series_id, avg(mape) AS holdout_mape FROM rolled GROUP BY ALL) USING (series_id)"""
