"""DuckDB reference queries for the jobs in `series`. Spectra use a direct DFT rather than an FFT."""

POINTS = """
    points AS (
        SELECT *, row_number() OVER w - 1 AS pos, abs(y - lag(y) OVER w) AS step,
               count(*) OVER (PARTITION BY series_id) AS n,
               EXISTS (FROM known_anomalies a WHERE a.series_id = p.series_id AND a.ds = p.ds) AS masked
        FROM (FROM metric_points WHERE isfinite(y)
              QUALIFY row_number() OVER (PARTITION BY series_id, ds ORDER BY loaded_at DESC, y DESC) = 1) p
        WINDOW w AS (PARTITION BY series_id ORDER BY ds))"""


def build_cycles_sql(lengths_expr: str) -> str:
    """Build spectrum, peak and cycle CTEs over each series' first `n` points, for each `n` in the given SQL list."""
    return f"""
    histories AS (
        SELECT series_id, pos, y, unnest({lengths_expr}) AS n,
               if(pos >= 4, avg(y) OVER (PARTITION BY series_id ORDER BY pos ROWS 4 PRECEDING), NULL) AS sma
        FROM points),
    signal AS (
        SELECT series_id, n, pos, n - 4 AS l, max(abs(y)) OVER w AS level,
               sma - avg(sma) OVER w - (pos - (n + 3) / 2) * regr_slope(sma, pos) OVER w AS x
        FROM histories WHERE pos < n AND n >= 6 WINDOW w AS (PARTITION BY series_id, n) QUALIFY pos >= 4),
    sums AS (
        SELECT series_id, n, l, bin, level,
               sum(x * cos(2 * pi() * (bin * pos % l) / l)) ** 2
               + sum(x * sin(2 * pi() * (bin * pos % l) / l)) ** 2 AS p
        FROM (SELECT *, unnest(range(1, l // 2 + 2)) AS bin FROM signal) GROUP BY ALL),
    spectrum AS (
        SELECT series_id, n, l, bin::INT AS bin, l / bin AS period, if(p < (1e-9 * l * level) ** 2, 0, p) AS power
        FROM sums),
    peaks AS (
        SELECT series_id, n, (row_number() OVER (PARTITION BY series_id, n ORDER BY power DESC))::INT AS peak_rank,
               min(bin) AS bin, max(period) AS period, power
        FROM spectrum WHERE bin <= l // 2 GROUP BY series_id, n, power QUALIFY peak_rank <= 5),
    cycles AS (
        SELECT series_id, n, arg_min(c, peak_rank)::INT AS cycle, round_even(max(c), 0)::INT AS cycle_max,
               first(power ORDER BY c DESC, peak_rank) AS cycle_max_power,
               (cycle / n > 0.5 AND cycle / n < 1.5)::INT AS rule_no_cycle
        FROM (SELECT *, if(peak_rank = 1, round_even(period, 0), period) + 1 AS c FROM peaks)
        GROUP BY series_id, n HAVING count(*) = 5)"""


SENSITIVITY_RESULTS = """
    thresholds AS (
        SELECT *, quantile_cont(step, 0.9) OVER (PARTITION BY series_id ORDER BY ds) AS sen_threshold FROM points),
    verdicts AS (
        SELECT p.series_id, p.pos, p.n, p.ds, p.y, p.y - e.y AS diff_cycle, sen_threshold,
               coalesce(abs(diff_cycle) > sen_threshold * (1 + 1e-9), false)::INT AS sen_anomaly
        FROM thresholds p ASOF LEFT JOIN points e ON e.series_id = p.series_id AND p.ds - INTERVAL 365 DAY >= e.ds)"""

_CHECKS = f"""{SENSITIVITY_RESULTS},
    shifts AS (
        SELECT a.series_id, a.n - 1 AS pos, a.cycle, a.cycle_max, a.cycle_max_power, a.rule_no_cycle,
               (a.rule_no_cycle = 0 AND a.cycle_max_power > b.cycle_max_power
                AND a.cycle_max / a.n > 0.5 AND a.cycle_max / a.n < 1.5)::INT AS rule_anomaly_cycle,
               b.cycle_max_power AS before_power
        FROM cycles a JOIN cycles b ON b.series_id = a.series_id AND b.n = a.n - 1),
    checks AS (
        SELECT *, CASE WHEN cycle IS NULL THEN 'insufficient_data' WHEN rule_no_cycle = 1 THEN 'no_cycle'
                       WHEN rule_anomaly_cycle + sen_anomaly = 2 THEN 'trend_anomaly' ELSE 'forecast' END AS route
        FROM verdicts LEFT JOIN shifts USING (series_id, pos))"""

SCREENED = f"""{POINTS}, {build_cycles_sql("[n - 1, n]")}, {_CHECKS},
    screened AS (
        SELECT series_id, ds, y, cycle, cycle_max, cycle_max_power, rule_no_cycle, rule_anomaly_cycle, before_power,
               diff_cycle, sen_threshold, coalesce(sen_anomaly, 0) AS sen_anomaly,
               coalesce(route, 'insufficient_data') AS route
        FROM (SELECT DISTINCT series_id FROM metric_points)
        LEFT JOIN (FROM checks WHERE pos = n - 1) USING (series_id))"""

SETTINGS = """
    settings AS (
        SELECT series_id, d.series_id IS NOT NULL AS has_data, s.series_id IS NOT NULL AS has_settings,
               if(s.freq = 'M', 'M', 'D') AS freq,
               if(s.predict_freq_num > 0, s.predict_freq_num, 1) AS predict_freq_num,
               if(s.cycle_day > 0, s.cycle_day, 365) AS cycle_day,
               if(s.sen_level > 0 AND s.sen_level < 100, s.sen_level, 90) AS sen_level,
               if(s.smooth_n > 0, s.smooth_n, 5) AS smooth_n,
               if(isfinite(s.eps) AND s.eps > 0, s.eps, NULL) AS eps,
               if(s.min_samples > 1, s.min_samples, 10) AS min_samples,
               [name FOR name IN [
                   if(s.freq NOT IN ('D', 'M'), 'freq', NULL), if(s.predict_freq_num < 1, 'predict_freq_num', NULL),
                   if(s.cycle_day < 1, 'cycle_day', NULL), if(s.sen_level NOT BETWEEN 1 AND 99, 'sen_level', NULL),
                   if(s.smooth_n < 1, 'smooth_n', NULL), if(s.eps <= 0 OR NOT isfinite(s.eps), 'eps', NULL),
                   if(s.min_samples < 2, 'min_samples', NULL)] IF name IS NOT NULL] AS rejected
        FROM (SELECT DISTINCT series_id FROM metric_points) d FULL JOIN series_settings s USING (series_id))"""

_LINES = r"""
    parsed AS (
        SELECT *, trim(ds_text, ' ') AS t, trim(y_text, ' ') AS v,
               try_strptime(t, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d']) AS time, try_cast(v AS DOUBLE) AS number,
               if(t IN (strftime(time, '%Y-%m-%d %H:%M:%S'), strftime(time, '%Y-%m-%d')) AND t >= '0001', time, NULL)
                   AS ds,
               if(regexp_full_match(v, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(number), number, NULL)
                   AS y
        FROM metric_feed),
    lines AS (
        SELECT *, CASE WHEN series_id IS NULL THEN 'no_series' WHEN ds IS NULL THEN 'bad_time'
                       WHEN coalesce(v, '') IN ('', 'NaN') THEN 'missing_value'
                       WHEN y IS NULL THEN 'bad_value' ELSE 'ok' END AS status
        FROM parsed)"""

SERIES_FEED_INGEST = (
    f"WITH {_LINES} SELECT line_id, series_id, ds, y, status FROM lines"
)

SERIES_FEED_MERGE = f"""
    WITH {POINTS}, {_LINES},
    merged AS (
        FROM (SELECT series_id, ds, y, loaded_at FROM points
              UNION ALL SELECT series_id, ds, y, loaded_at FROM lines WHERE status = 'ok')
        QUALIFY row_number() OVER (PARTITION BY series_id, ds ORDER BY loaded_at DESC, y DESC) = 1)
    SELECT m.*, CASE WHEN p.y IS NULL THEN 'inserted' WHEN p.y = m.y THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM merged m LEFT JOIN points p USING (series_id, ds)"""

SERIES_PROFILE = f"""
    WITH {POINTS},
    gaps AS (
        SELECT *, (epoch_us(ds) - epoch_us(lag(ds) OVER (PARTITION BY series_id ORDER BY ds))) // 1000000 AS gap,
               max(ds) OVER (PARTITION BY series_id) AS newest
        FROM points)
    SELECT series_id, raw_rows, count(y) AS n, min(ds) AS first_ds, max(ds) AS last_ds,
           (epoch_us(max(ds)) - epoch_us(min(ds))) // 86400000000 AS span_days,
           max(gap) FILTER (ds = newest) AS step_seconds, max(gap) AS max_gap_seconds,
           count(*) FILTER (ds > newest - INTERVAL 365 DAY) AS rows_per_cycle, avg(abs(y)) AS mean_abs_y
    FROM (SELECT series_id, count(*) AS raw_rows FROM metric_points GROUP BY ALL) LEFT JOIN gaps USING (series_id)
    GROUP BY series_id, raw_rows"""

SERIES_SETTINGS_CHECK = f"WITH {SETTINGS} SELECT * FROM settings"

MASKED_SERIES = (
    f"WITH {POINTS} SELECT series_id, ds, if(masked, NULL, y) AS y, masked FROM points"
)

DETRENDED_SERIES = f"""
    WITH {POINTS}, {SETTINGS},
    smoothed AS (
        SELECT series_id, ds, pos, avg(y) OVER (PARTITION BY series_id ORDER BY pos ROWS smooth_n - 1 PRECEDING) AS sma
        FROM points JOIN settings USING (series_id) QUALIFY pos >= smooth_n - 1),
    slopes AS (SELECT series_id, if(count(*) > 1, regr_slope(sma, pos), NULL) AS slope FROM smoothed GROUP BY ALL)
    SELECT *, sma - slope * pos AS detrended FROM smoothed JOIN slopes USING (series_id)"""

_SPECTRA = f"WITH {POINTS}, {build_cycles_sql('[n]')}"

POWER_SPECTRUM = (
    f"{_SPECTRA} SELECT series_id, bin, period, power FROM spectrum WHERE l >= 3"
)

TOP_SPECTRAL_PEAKS = f"{_SPECTRA} SELECT * EXCLUDE (n) FROM peaks"

CYCLE_PROFILE = f"{_SPECTRA} FROM (SELECT DISTINCT series_id, n FROM points) LEFT JOIN cycles USING (series_id, n)"

SENSITIVITY_CHECK = f"""
    WITH {POINTS}, {SETTINGS},
    steps AS (SELECT series_id, list(step ORDER BY step) FILTER (pos > 0) AS s FROM points GROUP BY ALL),
    newest AS (
        SELECT *, (n - 2) * sen_level / 100 AS h, floor(h)::BIGINT + 1 AS below, ceil(h)::BIGINT + 1 AS above
        FROM points JOIN settings USING (series_id) JOIN steps USING (series_id) WHERE pos = n - 1),
    measures AS (
        SELECT series_id, ds, y, cycle_day, sen_level,
               y - (SELECT arg_max(e.y, e.ds) FROM points e WHERE e.series_id = p.series_id
                    AND (epoch_us(p.ds) - epoch_us(e.ds)) // 86400000000 >= cycle_day) AS diff_cycle,
               s[below] + (s[above] - s[below]) * (h - floor(h)) AS sen_threshold
        FROM newest p)
    SELECT *, coalesce(abs(diff_cycle) > sen_threshold * (1 + 1e-9), false)::INT AS sen_anomaly FROM measures"""

CYCLE_CHECK = f"WITH {SCREENED} SELECT * EXCLUDE (route) FROM screened"

SERIES_TRIAGE = f"WITH {SCREENED} SELECT series_id, ds, route FROM screened"

SENSITIVITY_REPLAY = (
    f"WITH {POINTS}, {SENSITIVITY_RESULTS} SELECT * EXCLUDE (pos, n) FROM verdicts"
)

# Runtime is cubic in the series length, so use this for short series only.
ROUTE_SPELLS = f"""
    WITH {POINTS}, {build_cycles_sql("range(14, n + 1)")}, {_CHECKS}
    SELECT series_id, min(ds) AS start_ds, max(ds) AS end_ds, route, count(*) AS n_points
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY series_id, route ORDER BY pos) AS spell FROM checks)
    GROUP BY series_id, route, spell"""

SERIES_JUMPS = f"""
    WITH {POINTS},
    changes AS (
        SELECT series_id, p.ds, lag(p.ds) OVER w AS before_ds, p.y, p.y - lag(p.y) OVER w AS diff, sen_threshold,
               lead(p.y) OVER w - p.y AS next, sen_threshold * (1 + 1e-9) AS bar
        FROM points p JOIN ({SENSITIVITY_CHECK}) USING (series_id) WINDOW w AS (PARTITION BY series_id ORDER BY p.ds))
    SELECT * EXCLUDE (next, bar), abs(next) > bar AND sign(next) <> sign(diff) AS reversed
    FROM changes WHERE abs(diff) > bar"""
