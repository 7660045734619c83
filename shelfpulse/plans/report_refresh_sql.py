"""DuckDB reference query for the refresh log written by `report_refresh`."""

from shelfpulse.plans.reports_sql import REPORT_ROWS

# Expects two tables: `this_run`, a single row with the run number `r`, and `deliveries`, the search log rows with
# the run that ingests each row (`run`) and the run, if any, that detects its removal (`gone`).
REFRESH_LOG = f"""
    WITH search_log AS (FROM deliveries, this_run WHERE run <= r AND (gone IS NULL OR r < gone)),
    {REPORT_ROWS},
    changed AS (
        SELECT r, dt, bool_or(gone IS NOT DISTINCT FROM r) AS recounted
        FROM deliveries, this_run WHERE r IN (run, gone) GROUP BY ALL)
    SELECT c.r::INT AS run, dt, recounted,
           (SELECT count(*) FROM search_log l WHERE l.dt = c.dt AND (recounted OR l.run = c.r)) AS n_read,
           (SELECT count(*) FROM exposures WHERE dt = c.dt) AS impressions,
           (SELECT count(*) FROM counts WHERE dt = c.dt) AS n_pairs,
           (SELECT count(*) FROM share_report WHERE dt = c.dt) AS n_shares,
           (SELECT count(*) FROM rank_report WHERE dt = c.dt) AS n_ranks
    FROM changed c"""
