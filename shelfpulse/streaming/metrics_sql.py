"""DuckDB reference queries for the streaming tables in `metrics` after all points have been processed."""

from shelfpulse.plans.forecasts_sql import build_forecast_ctes
from shelfpulse.plans.series_sql import POINTS, SENSITIVITY_RESULTS

STREAM_SENSITIVITY_CHECK = f"WITH {POINTS}, {SENSITIVITY_RESULTS} SELECT * EXCLUDE (pos) FROM verdicts WHERE pos = n - 1"

STREAM_FORECAST_RESIDUALS = f"""
    WITH {POINTS}, {build_forecast_ctes("points")}
    SELECT series_id, ds, y, yhat, y - yhat AS residual FROM forecast WHERE ds > train_end"""
