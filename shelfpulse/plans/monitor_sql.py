"""DuckDB reference query for the monitoring results, which do not depend on newly fitted values."""

from shelfpulse.plans.forecasts_sql import (
    BACKTEST_PLAN,
    build_catch_up_ctes,
    build_forecast_ctes,
)
from shelfpulse.plans.outliers_sql import FEATURES, build_outlier_flag_ctes
from shelfpulse.plans.series_sql import SCREENED, SETTINGS

ANOMALY_MONITOR = f"""
    WITH {SCREENED}, {SETTINGS}, {build_catch_up_ctes("1")}, {build_forecast_ctes("times")},
    loaded AS (
        SELECT series_id, gap FROM newest JOIN model_conf USING (series_id) JOIN screened USING (series_id)
        WHERE model_tag <> 'offline' AND route = 'forecast'),
    pairs AS (
        SELECT series_id, ds, y, yhat FROM points JOIN forecast USING (series_id, ds) JOIN loaded USING (series_id)),
    {FEATURES}, {build_outlier_flag_ctes()}
    SELECT s.* EXCLUDE (route),
           CASE WHEN route <> 'forecast' THEN route WHEN gap IS NULL AND usable THEN 'trained'
                WHEN gap < 0 THEN 'stale_data' WHEN outlier_pred IS NULL THEN 'insufficient_data'
                WHEN outlier_pred = 1 THEN 'outlier' ELSE 'normal' END AS status,
           f.ds AS judged_ds, yhat, outlier_pred
    FROM screened s LEFT JOIN loaded USING (series_id) LEFT JOIN ({BACKTEST_PLAN}) USING (series_id)
    LEFT JOIN (FROM flags WHERE is_latest) f USING (series_id)"""
