"""DuckDB reference queries for the jobs in `stages`."""

from shelfpulse.plans.forecasts_sql import build_catch_up_ctes, build_forecast_ctes
from shelfpulse.plans.search_sql import EXPOSURES, RANKS, ZERO_PATTERN
from shelfpulse.plans.series_sql import POINTS, SETTINGS

NORMALIZE_QUERY = "SELECT key_word, count(*) AS n_rows, lower(key_word) AS query FROM search_log GROUP BY key_word"

FRAUD_TAG_LOOKUP = f"""
    SELECT *, count(*) AS n_rows, coalesce(regexp_full_match(verdict, {ZERO_PATTERN}), false) AS is_clean
    FROM (SELECT dt, unnest(map_keys(cheat_tag)) AS tag, unnest(map_values(cheat_tag)) AS verdict FROM search_log)
    GROUP BY dt, tag, verdict"""

VALID_EXPOSURES = f"WITH {EXPOSURES} SELECT dt, query, sku, list_index, pvid, request_time FROM exposures"

SKU_RANK = f"""
    WITH {RANKS}
    SELECT * EXCLUDE (query_expo, r), expo_cnt / query_expo AS query_expo_ratio, r AS query_rank, query_expo
    FROM listed"""

TOP_SKUS_PER_QUERY = f"WITH {RANKS} SELECT * EXCLUDE (query_expo) RENAME (r AS query_sku_rank) FROM ranks"

RANK_CHANGE = f"WITH {RANKS} SELECT * FROM moves"

ITEM_DISTINCT = """
    SELECT DISTINCT dt, * EXCLUDE (dt, sku_valid_flag) RENAME (item_sku_id AS sku)
    FROM item_dim WHERE sku_valid_flag = 1 AND item_sku_id IS NOT NULL"""

FIRST_DIFFERENCE = f"""
    WITH {POINTS}
    SELECT series_id, ds, y, pos, y - lag(y) OVER (PARTITION BY series_id ORDER BY ds) AS diff FROM points
    QUALIFY pos > 0"""

HISTORY_BEFORE_LATEST = (
    f"WITH {POINTS} SELECT series_id, ds, y FROM points WHERE pos < n - 1"
)

MODEL_LOAD = """
    SELECT series_id, freq, seasonality_mode, train_start, train_end, len(changepoints)::INT AS n_changepoints,
           len(seasonal_terms)::INT AS n_seasonal_terms, len(holiday_terms)::INT AS n_holiday_terms
    FROM model_store JOIN model_conf USING (series_id) WHERE model_tag <> 'offline'"""

FUTURE_FRAME = f"WITH {POINTS}, {SETTINGS}, {build_catch_up_ctes('predict_freq_num')} SELECT * FROM times"

JOIN_ACTUAL_FORECAST = f"""
    WITH {POINTS}, {SETTINGS}, {build_catch_up_ctes("1")},
    wanted AS (
        SELECT series_id, ds, y FROM points JOIN model_store USING (series_id)
        WHERE ds BETWEEN train_start AND train_end OR (series_id, ds) IN (SELECT (series_id, ds) FROM steps)),
    {build_forecast_ctes("wanted")}
    SELECT series_id, ds, y, yhat FROM forecast"""
