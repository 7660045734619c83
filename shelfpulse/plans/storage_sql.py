"""DuckDB reference queries for the row statistics of the jobs in `storage`. File sizes cannot be derived in SQL."""

from shelfpulse.plans.reports_sql import REPORT_ROWS, SHARE_REPORT_LATE_RERUN
from shelfpulse.plans.series_sql import SERIES_FEED_MERGE

_CONTENTS = """
    SELECT '{report}' AS report, dt, count(query) AS n_rows, count(DISTINCT query) AS n_queries,
           coalesce(sum({rank}), 0)::BIGINT AS rank_sum
    FROM (SELECT DISTINCT dt FROM search_log) LEFT JOIN {report}_report USING (dt) GROUP BY dt"""

REPORT_CONTENTS = f"""
    WITH {REPORT_ROWS}
    {_CONTENTS.format(report="rank", rank="query_sku_rank")}
    UNION ALL
    {_CONTENTS.format(report="share", rank="query_rank")}"""

STORED_ROWS = f"""
    WITH days AS (SELECT dt, bool_or(received_at >= dt::DATE + INTERVAL 1 DAY) AS redone FROM search_log GROUP BY dt),
    versions AS (
        (SELECT DISTINCT series_id, ds FROM metric_points WHERE isfinite(y))
        UNION ALL
        (SELECT series_id, ds FROM ({SERIES_FEED_MERGE}) ANTI JOIN metric_points USING (series_id, ds, y, loaded_at)))
    SELECT 'share' AS store, dt, count(query) AS n_rows,
           n_rows + count(first_rank) FILTER (redone) AS rows_before, n_rows AS rows_after
    FROM days LEFT JOIN ({SHARE_REPORT_LATE_RERUN}) USING (dt) GROUP BY dt
    UNION ALL
    SELECT 'history', NULL, count(*), (SELECT count(*) FROM versions), count(*) FROM ({SERIES_FEED_MERGE})"""
