"""Schemas for the input tables, the monitor's state and results, and the two reports."""

SEARCH_LOG = """
    pvid STRING, request_time TIMESTAMP_NTZ, key_word STRING, sku STRING, list_index INT,
    dim_type STRING, source_code INT, cheat_tag MAP<STRING, STRING>, true_expo INT, sort_type STRING,
    received_at TIMESTAMP_NTZ, dt STRING"""

ITEM_DIM = """
    item_sku_id STRING, shop_id STRING, supplier_code STRING, item_name STRING, brand_code STRING,
    brand_name STRING, item_first_cate_name STRING, item_second_cate_name STRING,
    item_third_cate_name STRING, sku_valid_flag INT, dt STRING"""

ITEM_PICTURE = (
    "item_sku_id STRING, square_pic_path STRING, sku_valid_flag INT, dt STRING"
)

METRIC_KEY_TYPE = "BIGINT"

METRIC_POINTS = "series_id BIGINT, ds TIMESTAMP_NTZ, y DOUBLE, loaded_at TIMESTAMP_NTZ"

HISTORY = f"{METRIC_POINTS}, origin BIGINT"

HISTORY_COUNTS = "series_id BIGINT, n_read BIGINT, n_inserted BIGINT, n_updated BIGINT, n_removed BIGINT"

HISTORY_REVISIONS = (
    "run INT, series_id BIGINT, ds TIMESTAMP_NTZ, y_before DOUBLE, y DOUBLE"
)

HISTORY_LOG = f"run INT, {HISTORY_COUNTS}, n_points BIGINT, ds TIMESTAMP_NTZ, y DOUBLE"

METRIC_PLANS = (
    "series_id BIGINT, ds TIMESTAMP_NTZ, yhat DOUBLE, loaded_at TIMESTAMP_NTZ"
)

METRIC_FEED = "line_id BIGINT, series_id BIGINT, ds_text STRING, y_text STRING, loaded_at TIMESTAMP_NTZ"

SERIES_SETTINGS = """
    series_id BIGINT, metric_name STRING, freq STRING, predict_freq_num INT, cycle_day INT,
    sen_level INT, smooth_n INT, eps DOUBLE, min_samples INT"""

KNOWN_ANOMALIES = "series_id BIGINT, ds TIMESTAMP_NTZ"

HOLIDAY_DATES = "ds TIMESTAMP_NTZ, lower_window INT, upper_window INT"

MODEL_CONF = "series_id BIGINT, model_tag STRING, model_params MAP<STRING, STRING>"

MODEL_COEFFICIENTS = """
    k DOUBLE, m DOUBLE, sigma_obs DOUBLE,
    changepoints ARRAY<STRUCT<s: DOUBLE, delta: DOUBLE>>,
    seasonal_terms ARRAY<STRUCT<period_days: DOUBLE, harmonic: INT, sin_beta: DOUBLE, cos_beta: DOUBLE>>,
    holiday_terms ARRAY<STRUCT<day_offset: INT, beta: DOUBLE>>"""

MODEL_STORE = f"""
    series_id BIGINT, freq STRING, seasonality_mode STRING, train_start TIMESTAMP_NTZ,
    train_end TIMESTAMP_NTZ, y_scale DOUBLE, {MODEL_COEFFICIENTS}"""

MODEL_STATE = f"{MODEL_STORE}, model_tag STRING, model_params MAP<STRING, STRING>"

MONITOR_RESULTS = """
    series_id BIGINT, ds TIMESTAMP_NTZ, y DOUBLE, cycle INT, cycle_max INT, cycle_max_power DOUBLE,
    rule_no_cycle INT, rule_anomaly_cycle INT, before_power DOUBLE, diff_cycle DOUBLE, sen_threshold DOUBLE,
    sen_anomaly INT, status STRING, judged_ds TIMESTAMP_NTZ, yhat DOUBLE, outlier_pred INT, n_pairs BIGINT,
    eps DOUBLE"""

INPUT_TABLES = {
    "search_log": SEARCH_LOG,
    "item_dim": ITEM_DIM,
    "item_picture": ITEM_PICTURE,
    "metric_points": METRIC_POINTS,
    "metric_plans": METRIC_PLANS,
    "metric_feed": METRIC_FEED,
    "series_settings": SERIES_SETTINGS,
    "known_anomalies": KNOWN_ANOMALIES,
    "holiday_dates": HOLIDAY_DATES,
    "model_conf": MODEL_CONF,
    "model_store": MODEL_STORE,
}

# The reports are partitioned by `dt`, which follows these columns.
RANK_REPORT = """
    query STRING COMMENT 'Search key word in lower case',
    sku STRING COMMENT 'Product id',
    shop_id STRING COMMENT 'Shop that sells the product',
    supplier_code STRING COMMENT 'Main supplier',
    item_name STRING COMMENT 'Product name',
    square_pic_path STRING COMMENT 'Relative path of the product picture',
    brand_code STRING COMMENT 'Brand id',
    brand_name STRING COMMENT 'Brand name',
    item_first_cate_name STRING COMMENT 'Top-level category',
    item_second_cate_name STRING COMMENT 'Second-level category',
    item_third_cate_name STRING COMMENT 'Third-level category',
    query_sku_rank INT COMMENT 'Rank of the product under the query, by exposure',
    rank_change INT COMMENT 'Places gained since the comparison day',
    before_rank INT COMMENT 'Rank on the comparison day'"""

SHARE_REPORT = """
    query STRING COMMENT 'Search key word in lower case',
    sku STRING COMMENT 'Product id',
    expo_cnt BIGINT COMMENT 'Valid impressions of the product under the query',
    sku_avg_index DOUBLE COMMENT 'Mean position in the result list',
    query_expo_ratio DOUBLE COMMENT 'Share of all valid impressions of the query',
    query_rank INT COMMENT 'Rank of the product under the query, by exposure'"""

EXPOSURE_SUMS = """
    query STRING COMMENT 'Search key word in lower case',
    sku STRING COMMENT 'Product id',
    expo_cnt BIGINT COMMENT 'Valid impressions of the product under the query',
    index_sum BIGINT COMMENT 'Sum of their positions in the result list',
    index_cnt BIGINT COMMENT 'Those of them that have a position'"""

LOG_FILE_DAYS = "run INT, origin BIGINT, dt STRING, n_rows BIGINT"

REFRESH_LOG = """
    run INT, dt STRING, recounted BOOLEAN, n_read BIGINT, impressions BIGINT, n_pairs BIGINT, n_shares BIGINT,
    n_ranks BIGINT"""


def with_series_key_type(key_type: str, schema: str) -> str:
    """Return a metric schema with `series_id` changed to `key_type`, such as a struct for a composite key."""
    return schema.replace(f"series_id {METRIC_KEY_TYPE}", f"series_id {key_type}")
