"""DuckDB reference queries for the jobs in `search`."""

ZERO_PATTERN = r"' *[+-]?(0+(\.0*)?|\.0+) *'"
_CHEAT_TAG_IS_ZERO = f"regexp_full_match(cheat_tag['{{}}'], {ZERO_PATTERN})"

EXPOSURES = f"""
    exposures AS (
        SELECT *, lower(key_word) AS query FROM search_log
        WHERE dim_type = 'app' AND source_code = 0 AND {_CHEAT_TAG_IS_ZERO.format("L1")} AND {_CHEAT_TAG_IS_ZERO.format("L2_pv_logid")}
          AND true_expo = 1 AND key_word <> '' AND sort_type <> 'price')"""

COUNTS = f"""{EXPOSURES},
    counts AS (
        SELECT dt, query, sku, count(*) AS expo_cnt, sum(list_index) / count(list_index) AS sku_avg_index,
               (sum(count(*)) OVER (PARTITION BY dt, query))::BIGINT AS query_expo
        FROM exposures GROUP BY dt, query, sku)"""

RANKS = f"""{COUNTS},
    listed AS (
        SELECT *, (rank() OVER (PARTITION BY dt, query ORDER BY expo_cnt DESC, sku_avg_index NULLS FIRST))::INT AS r
        FROM counts WHERE expo_cnt > 1),
    ranks AS (SELECT * FROM listed WHERE query_expo > 1000 AND r <= 500),
    moves AS (
        SELECT a.dt, a.query, a.sku, a.r AS query_sku_rank, b.r AS before_rank, b.r - a.r AS rank_change
        FROM ranks a LEFT JOIN ranks b ON b.dt::DATE + 1 = a.dt::DATE AND b.query = a.query AND b.sku = a.sku)"""

EXPOSURE_FILTER_AUDIT = f"""
    WITH judged AS (
        SELECT dt, CASE
            WHEN dim_type IS DISTINCT FROM 'app' THEN 'dim_type'
            WHEN source_code IS DISTINCT FROM 0 THEN 'source_code'
            WHEN NOT coalesce({_CHEAT_TAG_IS_ZERO.format("L1")}, false) THEN 'cheat_l1'
            WHEN NOT coalesce({_CHEAT_TAG_IS_ZERO.format("L2_pv_logid")}, false) THEN 'cheat_l2'
            WHEN coalesce(key_word, '') = '' THEN 'key_word'
            WHEN true_expo IS DISTINCT FROM 1 THEN 'true_expo'
            WHEN coalesce(sort_type, 'price') = 'price' THEN 'sort_type'
            ELSE 'valid' END AS outcome
        FROM search_log)
    SELECT dt, outcome, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY dt) AS day_share
    FROM judged GROUP BY dt, outcome"""

EXPOSURE_STATS = f"WITH {COUNTS} SELECT * FROM counts"

REPEATED_EXPOSURE_AUDIT = f"""
    WITH {RANKS},
    firsts AS (
        SELECT * FROM exposures
        QUALIFY pvid IS NULL OR row_number() OVER (
            PARTITION BY dt, query, sku, pvid ORDER BY request_time NULLS LAST, list_index NULLS LAST) = 1),
    first_counts AS (
        SELECT dt, query, sku, count(*) AS first_cnt, sum(list_index) / count(list_index) AS first_avg_index
        FROM firsts GROUP BY ALL)
    SELECT l.dt, l.query, l.sku, expo_cnt, first_cnt, first_avg_index, r AS query_rank,
           (rank() OVER (PARTITION BY l.dt, l.query ORDER BY first_cnt DESC, first_avg_index NULLS FIRST))::INT
               AS first_rank
    FROM listed l JOIN first_counts f ON f.dt = l.dt AND f.query = l.query AND f.sku IS NOT DISTINCT FROM l.sku"""

ITEM_KEY_CONFLICTS = """
    WITH items AS (
        SELECT dt, item_sku_id, count(*) AS item_rows, count(DISTINCT item_dim) AS item_versions
        FROM item_dim WHERE sku_valid_flag = 1 AND item_sku_id IS NOT NULL GROUP BY dt, item_sku_id),
    pictures AS (
        SELECT dt, item_sku_id, count(*) AS picture_rows
        FROM item_picture WHERE sku_valid_flag = 1 AND item_sku_id IS NOT NULL GROUP BY dt, item_sku_id)
    SELECT dt, item_sku_id, coalesce(item_rows, 0) AS item_rows, coalesce(item_versions, 0) AS item_versions,
           coalesce(picture_rows, 0) AS picture_rows,
           coalesce(items.item_versions, 1) * coalesce(pictures.picture_rows, 1) AS fan_out
    FROM items FULL JOIN pictures USING (dt, item_sku_id) WHERE fan_out > 1"""

_SNAPSHOT_STATUS = """CASE
    WHEN EXISTS (FROM {0} s WHERE s.dt = e.dt AND s.item_sku_id = e.sku AND s.sku_valid_flag = 1) THEN 'valid'
    WHEN EXISTS (FROM {0} s WHERE s.dt = e.dt AND s.item_sku_id = e.sku) THEN 'invalid'
    ELSE 'unknown' END"""

CATALOG_COVERAGE = f"""
    WITH {EXPOSURES},
    states AS (
        SELECT dt, query, sku, {_SNAPSHOT_STATUS.format("item_dim")} AS item_state,
               {_SNAPSHOT_STATUS.format("item_picture")} AS picture_state
        FROM exposures e)
    SELECT dt, item_state, picture_state, count(*) AS expo_cnt, count(DISTINCT sku) AS n_skus,
           count(DISTINCT query) AS n_queries, count(*) / sum(count(*)) OVER (PARTITION BY dt) AS day_share
    FROM states GROUP BY dt, item_state, picture_state"""

BRAND_EXPOSURE_SHARE = f"""
    WITH {COUNTS},
    brands AS (
        SELECT dt, item_sku_id AS sku, min(brand_code) AS brand_code
        FROM item_dim WHERE sku_valid_flag = 1 GROUP BY ALL)
    SELECT dt, query, brand_code, sum(expo_cnt)::BIGINT AS expo_cnt, count(DISTINCT sku) AS n_skus,
           sum(expo_cnt) / query_expo AS brand_share,
           (rank() OVER (PARTITION BY dt, query ORDER BY sum(expo_cnt) DESC))::INT AS brand_rank
    FROM counts LEFT JOIN brands USING (dt, sku) WHERE query_expo > 1000 GROUP BY dt, query, brand_code, query_expo"""

CATEGORY_EXPOSURE_TOTALS = f"""
    WITH {EXPOSURES},
    paths AS (
        SELECT dt, item_sku_id AS sku, item_first_cate_name AS a, item_second_cate_name AS b, item_third_cate_name AS c
        FROM item_dim WHERE sku_valid_flag = 1
        QUALIFY row_number() OVER (PARTITION BY dt, sku ORDER BY a NULLS LAST, b NULLS LAST, c NULLS LAST) = 1)
    SELECT dt, depth, if(depth >= 1, a, NULL) AS item_first_cate_name,
           if(depth >= 2, b, NULL) AS item_second_cate_name, if(depth >= 3, c, NULL) AS item_third_cate_name,
           count(*) AS expo_cnt, count(DISTINCT sku) AS n_skus, count(DISTINCT query) AS n_queries
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM exposures LEFT JOIN paths USING (dt, sku)) GROUP BY ALL"""

SHOP_RANK_SCORECARD = f"""
    WITH {RANKS},
    shops AS (SELECT DISTINCT dt, item_sku_id AS sku, shop_id FROM item_dim WHERE sku_valid_flag = 1)
    SELECT dt, shop_id, count(*) AS n_pairs, count(DISTINCT query) AS n_queries, count(DISTINCT sku) AS n_skus,
           count(*) FILTER (r <= 10) AS top10_pairs, min(r) AS best_rank, sum(expo_cnt)::BIGINT AS expo_cnt
    FROM ranks JOIN shops USING (dt, sku) WHERE shop_id IS NOT NULL GROUP BY ALL"""

RANK_MOVERS = f"""
    WITH {RANKS}
    SELECT dt, query, if(rank_change > 0, 'up', 'down') AS direction,
           (row_number() OVER (
               PARTITION BY dt, query, rank_change > 0 ORDER BY abs(rank_change) DESC, query_sku_rank, sku))::INT
               AS place,
           sku, query_sku_rank, before_rank, rank_change
    FROM moves WHERE rank_change <> 0 QUALIFY place <= 10"""

RANK_CHURN = f"""
    WITH {RANKS},
    today AS (SELECT dt, query, sku, r AS a FROM ranks WHERE sku IS NOT NULL),
    yesterday AS (SELECT (dt::DATE + 1)::VARCHAR AS dt, query, sku, a AS b FROM today)
    SELECT dt, query, count(*) FILTER (b IS NULL) AS entered, count(*) FILTER (a IS NULL) AS exited,
           count(*) FILTER (a < b) AS moved_up, count(*) FILTER (a > b) AS moved_down,
           count(*) FILTER (a = b) AS unchanged, avg(abs(a - b)) AS mean_abs_change
    FROM today FULL JOIN yesterday USING (dt, query, sku) WHERE dt IN (SELECT dt FROM search_log) GROUP BY ALL"""

RANK_STABILITY = f"""
    WITH {RANKS},
    streaks AS (
        SELECT *, 1 + dt::DATE - max(if(before_rank IS NULL, dt::DATE, NULL))
                  OVER (PARTITION BY query, sku ORDER BY dt) AS streak
        FROM moves WHERE sku IS NOT NULL)
    SELECT query, sku, count(*) AS days_ranked, min(dt) AS first_dt, max(dt) AS last_dt,
           min(query_sku_rank) AS best_rank, max(query_sku_rank) AS worst_rank, avg(query_sku_rank) AS mean_rank,
           max(streak) AS longest_streak
    FROM streaks GROUP BY ALL"""

SKU_TOP_QUERIES = f"""
    WITH {EXPOSURES}
    SELECT sku, (row_number() OVER (PARTITION BY sku ORDER BY count(*) DESC, query))::INT AS place, query,
           count(*) AS expo_cnt, avg(list_index) AS sku_avg_index,
           count(*) / sum(count(*)) OVER (PARTITION BY sku) AS sku_share
    FROM exposures WHERE sku IS NOT NULL GROUP BY sku, query QUALIFY place <= 10"""

QUERY_CONCENTRATION = f"""
    WITH {COUNTS},
    placed AS (
        SELECT *, row_number() OVER w AS place, sum(expo_cnt) OVER w AS reached FROM counts
        WINDOW w AS (PARTITION BY dt, query ORDER BY expo_cnt DESC, sku))
    SELECT dt, query, query_expo, count(*) AS n_skus, sum(expo_cnt / query_expo) FILTER (place <= 10) AS top10_share,
           sum((expo_cnt / query_expo) ** 2) AS hhi, min(place) FILTER (2 * reached >= query_expo) AS skus_for_half
    FROM placed GROUP BY ALL"""

QUERY_SHARE_SHIFT = f"""
    WITH {COUNTS},
    today AS (SELECT dt, query, coalesce('=' || sku, '') AS sku, expo_cnt AS n, expo_cnt / query_expo AS a FROM counts),
    yesterday AS (SELECT (dt::DATE + 1)::VARCHAR AS dt, query, sku, n AS m, a AS b FROM today)
    SELECT dt, query, sum(n)::BIGINT AS query_expo, sum(m)::BIGINT AS before_expo,
           sum(abs(coalesce(a, 0) - coalesce(b, 0))) / 2 AS share_shift,
           coalesce(sum(a) FILTER (b IS NULL), 0) AS new_share
    FROM today FULL JOIN yesterday USING (dt, query, sku) GROUP BY ALL HAVING sum(n) > 0 AND sum(m) > 0"""

EXACT_QUERY_REACH = f"""
    WITH {EXPOSURES}
    SELECT query, coalesce(dt, 'all') AS dt, count(*) AS expo_cnt, count(DISTINCT pvid) AS page_views,
           count(DISTINCT sku) AS n_skus
    FROM exposures GROUP BY query, ROLLUP (exposures.dt)"""

EXACT_QUERY_TOTALS = f"""
    WITH {EXPOSURES}
    SELECT dt, query, count(*) AS query_expo, (sum(count(*)) OVER (PARTITION BY dt))::BIGINT AS day_expo
    FROM exposures GROUP BY dt, query"""
