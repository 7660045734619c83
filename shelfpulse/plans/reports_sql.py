"""DuckDB reference queries for the jobs in `reports`."""

from shelfpulse.plans.search_sql import RANKS

REPORT_ROWS = f"""{RANKS},
    rank_report AS (
        SELECT query, sku, shop_id, supplier_code, item_name, square_pic_path, brand_code, brand_name,
               item_first_cate_name, item_second_cate_name, item_third_cate_name,
               query_sku_rank, rank_change, before_rank, m.dt
        FROM moves m
        LEFT JOIN (SELECT DISTINCT * FROM item_dim WHERE sku_valid_flag = 1) i ON i.dt = m.dt AND i.item_sku_id = sku
        LEFT JOIN (SELECT * FROM item_picture WHERE sku_valid_flag = 1) p ON p.dt = m.dt AND p.item_sku_id = sku),
    share_report AS (
        SELECT query, sku, expo_cnt, sku_avg_index, expo_cnt / query_expo AS query_expo_ratio, r AS query_rank, dt
        FROM listed)"""

SKU_RANK_BACKFILL = f"WITH {REPORT_ROWS} SELECT * FROM rank_report"

SKU_RANK_REPORT = f"{SKU_RANK_BACKFILL} WHERE dt = (SELECT max(dt) FROM search_log)"

SKU_SHARE_REPORT = f"WITH {REPORT_ROWS} SELECT * FROM share_report WHERE dt = (SELECT max(dt) FROM search_log)"

_SIZES = """
    SELECT (dt::DATE + 1)::VARCHAR AS run_date, '{report}' AS report, dt, count(query) AS n_rows,
           count(DISTINCT query) AS n_queries, count(DISTINCT (query, sku)) FILTER (query IS NOT NULL) AS n_pairs,
           {compared} AS n_compared
    FROM (SELECT DISTINCT dt FROM search_log) LEFT JOIN {report}_report USING (dt) GROUP BY dt"""

DAILY_RANKING_RUN = f"""
    WITH {REPORT_ROWS}
    {_SIZES.format(report="rank", compared="count(before_rank)")}
    UNION ALL
    {_SIZES.format(report="share", compared="NULL")}"""

SHARE_REPORT_LATE_RERUN = f"""
    WITH {RANKS},
    on_time AS (
        SELECT dt, query, sku, count(*) AS first_expo_cnt,
               (rank() OVER (
                   PARTITION BY dt, query ORDER BY count(*) DESC, sum(list_index) / count(list_index) NULLS FIRST))::INT
                   AS first_rank
        FROM exposures WHERE received_at < dt::DATE + INTERVAL 1 DAY GROUP BY dt, query, sku HAVING count(*) > 1)
    SELECT l.dt, l.query, l.sku, expo_cnt, r AS query_rank, first_expo_cnt, first_rank
    FROM listed l LEFT JOIN on_time f ON f.dt = l.dt AND f.query = l.query AND f.sku IS NOT DISTINCT FROM l.sku"""
