"""DuckDB equivalents of the `traffic` jobs that do not require model fitting."""

from shelfpulse.plans.search_sql import EXPOSURES
from shelfpulse.plans.series_sql import build_cycles_sql

_POINTS = f"""{EXPOSURES},
    hours AS (
        SELECT dt::TIMESTAMP + to_hours(unnest(range(24))) AS ds FROM (SELECT DISTINCT dt FROM search_log)),
    grid AS (
        SELECT query, unnest((SELECT list(ds) FROM hours)) AS ds
        FROM (SELECT query FROM exposures GROUP BY query HAVING count(*) > 1000)),
    seen AS (
        SELECT query, date_trunc('hour', request_time) AS ds, count(*) AS seen
        FROM exposures WHERE request_time::DATE = dt::DATE GROUP BY ALL),
    points AS (
        SELECT query AS series_id, ds, coalesce(seen, 0) AS y, row_number() OVER w - 1 AS pos,
               abs(y - lag(y) OVER w) AS step, count(*) OVER (PARTITION BY query) AS n
        FROM grid LEFT JOIN seen USING (query, ds) WINDOW w AS (PARTITION BY query ORDER BY ds))"""

QUERY_TRAFFIC_SENSITIVITY = f"""
    WITH {_POINTS}
    SELECT p.series_id AS query, p.ds, p.y, p.y - e.y AS diff_cycle,
           quantile_cont(p.step, 0.9) OVER (PARTITION BY p.series_id) AS sen_threshold,
           coalesce(abs(diff_cycle) > sen_threshold * (1 + 1e-9), false)::INT AS sen_anomaly
    FROM points p ASOF LEFT JOIN points e ON e.series_id = p.series_id AND p.ds - INTERVAL 1 DAY >= e.ds"""

QUERY_TRAFFIC_CYCLES = f"""
    WITH {_POINTS}, {build_cycles_sql("[n]")}
    SELECT * RENAME (series_id AS query)
    FROM (SELECT series_id, sum(y)::BIGINT AS total_y, n FROM points GROUP BY ALL)
    LEFT JOIN cycles USING (series_id, n)"""
