"""DuckDB reference queries for the streaming tables in `search` after the whole log has been processed."""

from shelfpulse.plans.search_sql import COUNTS, EXPOSURES, RANKS

STREAM_SHARE_REPORT = f"""
    WITH {COUNTS}
    SELECT * EXCLUDE (query_expo), expo_cnt / query_expo AS query_expo_ratio FROM counts WHERE expo_cnt > 1"""

STREAM_SKU_RANK = f"WITH {RANKS} SELECT * FROM moves"

STREAM_QUERY_TRAFFIC = f"""
    WITH {EXPOSURES}
    SELECT query, date_trunc('hour', request_time) AS hour_start, count(*) AS expo_cnt, avg(list_index) AS avg_index,
           count(*) FILTER (received_at > request_time + INTERVAL 1 HOUR) AS late_cnt
    FROM exposures WHERE request_time IS NOT NULL GROUP BY ALL"""

PASSED_EXPOSURES = f"""
    WITH {EXPOSURES}
    SELECT dt, query, sku, pvid FROM exposures
    QUALIFY pvid IS NULL OR row_number() OVER (PARTITION BY dt, query, sku, pvid) = 1"""

STREAM_FIRST_EXPOSURES = f"""
    SELECT dt, query, count(*) AS first_cnt, count(DISTINCT pvid) AS page_views
    FROM ({PASSED_EXPOSURES}) GROUP BY ALL"""
