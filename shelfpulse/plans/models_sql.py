"""DuckDB reference queries for the `models` jobs whose output does not depend on fitted values."""

from shelfpulse.plans.forecasts_sql import BACKTESTS

_PARAM_TEXT = "trim(model_params['{0}'], ' ')"
_PARSE_FLAG = (
    f"if({_PARAM_TEXT} IN ('True', 'False'), {_PARAM_TEXT} = 'True', NULL) AS {{0}}"
)
_PARSE_NUMBER = f"try_cast({_PARAM_TEXT} AS DOUBLE)"
_IS_VALID_SCALE = f"regexp_full_match({_PARAM_TEXT}, '[0-9.]+') AND {_PARSE_NUMBER} > 0 AND isfinite({_PARSE_NUMBER})"
_PARSE_SCALE = f"if({_IS_VALID_SCALE}, {_PARSE_NUMBER}, NULL) AS {{0}}"

MODEL_PARAMS_RESTORE = f"""
    SELECT * EXCLUDE (stored),
           CASE WHEN model_tag = 'offline' THEN 'offline' WHEN NOT stored THEN 'model_missing'
                WHEN list_count([yearly_seasonality, weekly_seasonality, daily_seasonality, seasonality_mode <> '',
                                 changepoint_prior_scale + holidays_prior_scale + seasonality_prior_scale > 0]) < 5
                THEN 'bad_params' ELSE 'ready' END AS status
    FROM (
        SELECT series_id, coalesce(model_tag, 'offline') AS model_tag, {_PARSE_FLAG.format("yearly_seasonality")},
               {_PARSE_FLAG.format("weekly_seasonality")}, {_PARSE_FLAG.format("daily_seasonality")},
               nullif(regexp_extract(model_params['seasonality_mode'], '^ *(additive|multiplicative) *$', 1), '')
                   AS seasonality_mode,
               {_PARSE_SCALE.format("changepoint_prior_scale")}, {_PARSE_SCALE.format("holidays_prior_scale")},
               {_PARSE_SCALE.format("seasonality_prior_scale")}, k IS NOT NULL AS stored
        FROM model_conf FULL JOIN model_store USING (series_id))"""

MODEL_LIFECYCLE = f"""
    WITH {BACKTESTS},
    known AS (
        SELECT series_id FROM metric_points UNION SELECT series_id FROM model_conf
        UNION SELECT series_id FROM model_store)
    SELECT series_id, coalesce(model_tag, 'offline') AS tag_before,
           CASE WHEN ds IS NULL THEN 'idle' WHEN k IS NOT NULL AND tag_before <> 'offline' THEN 'loaded'
                WHEN usable THEN 'trained' ELSE 'untrainable' END AS outcome,
           CASE outcome WHEN 'idle' THEN tag_before WHEN 'loaded' THEN 'load' WHEN 'trained' THEN 'started'
                ELSE 'offline' END AS tag_after,
           if(outcome = 'trained', ds, model_store.train_end) AS train_end
    FROM known LEFT JOIN model_conf USING (series_id) LEFT JOIN model_store USING (series_id)
    LEFT JOIN backtests USING (series_id) LEFT JOIN (FROM points WHERE pos = n - 1) USING (series_id)"""
