"""Per-series model state persisted between runs.

The state has one row per series: its tag, its serialized parameters and its model (null if it has none).
Storing them in one row means a failure cannot leave a tag inconsistent with its model. The tags are:

- offline: there is no usable model, and the next run tunes one
- started: the model was tuned and fitted
- load: the model was used for a forecast without refitting
- online: the model was refitted, warm-started from its previous coefficients
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfpulse.functions.columns import with_columns
from shelfpulse.functions.times import epoch_micros
from shelfpulse.operators.forecast import params
from shelfpulse.operators.forecast.fit import fit_models
from shelfpulse.operators.forecast.predict import COEFFICIENTS
from shelfpulse.operators.forecast.tuning import tune_models
from shelfpulse.operators.groups import GroupedRows
from shelfpulse.operators.series.settings import with_settings

MODEL_COLUMNS = (
    "freq",
    "seasonality_mode",
    "train_start",
    "train_end",
    "sigma_obs",
    *COEFFICIENTS,
)
STATE_COLUMNS = ("series_id", "model_tag", "model_params", *MODEL_COLUMNS)

MODEL_TAG_EXPR = "coalesce(model_tag, 'offline')"
HAS_MODEL = "train_end IS NOT NULL"
IS_LOADABLE = f"{HAS_MODEL} AND {MODEL_TAG_EXPR} != 'offline'"


def build_model_state(conf: DataFrame, models: DataFrame) -> DataFrame:
    """Build the state with a full outer join of the tag and model tables, as either may be missing a series."""
    return conf.join(models, "series_id", "full").selectExpr(*STATE_COLUMNS)


def with_restored_params(state: DataFrame) -> DataFrame:
    """Add typed `params`, and a `status` that is 'ready' or says why the model cannot be refitted."""
    has_invalid_params = " OR ".join(
        f"params.{name} IS NULL" for name in params.PARAMETERS
    )
    status = f"""CASE
        WHEN model_tag = 'offline' THEN 'offline'
        WHEN NOT {HAS_MODEL} THEN 'model_missing'
        WHEN {has_invalid_params} THEN 'bad_params'
        ELSE 'ready' END"""
    return with_columns(
        with_columns(
            state, model_tag=MODEL_TAG_EXPR, params=params.parse_params("model_params")
        ),
        status=status,
    )


def trained_state(
    points: GroupedRows, settings: DataFrame, calendar: DataFrame | None
) -> DataFrame:
    """Tune every eligible series and return its 'started' state row along with the tuning results."""
    models = points.map(tune_models, calendar).apply(with_settings, settings, "freq")
    return with_columns(
        models, model_tag="'started'", model_params=params.serialize_params("params")
    )


def refit_models(
    points: GroupedRows, state: DataFrame, calendar: DataFrame | None
) -> DataFrame:
    """Refit every 'ready' series from its stored parameters and coefficients, returning 'online' state rows."""
    ready_state = with_restored_params(state).where("status = 'ready'")
    train_range = (
        f"{epoch_micros('train_start')} AS start, {epoch_micros('train_end')} AS end"
    )
    prev_model = f"struct({', '.join(COEFFICIENTS)}, sigma_obs, seasonality_mode, {train_range}) AS earlier"
    warm_starts = ready_state.selectExpr(
        "series_id",
        "'online' AS model_tag",
        "model_params",
        "freq",
        "params",
        prev_model,
    )
    return points.apply(fit_models, calendar, warm_starts)


def select_saveable_models(fitted: DataFrame) -> DataFrame:
    """Select the state rows that may be persisted: those of newly tuned or refitted models."""
    return fitted.where("model_tag IN ('started', 'online')").selectExpr(*STATE_COLUMNS)


def build_state_upserts(
    state: DataFrame, due: DataFrame, fitted: DataFrame
) -> DataFrame:
    """Build the rows to upsert after a run over the `due` series, some of which were newly `fitted`.

    The rest keep their coefficients and parameters, and are tagged 'load' if loadable or 'offline' otherwise.
    """
    unfitted = (
        due.select("series_id")
        .join(fitted, "series_id", "left_anti")
        .join(state, "series_id", "left")
    )
    tag_expr = f"IF({IS_LOADABLE}, 'load', 'offline')"
    retagged = with_columns(
        unfitted.where(f"model_tag IS DISTINCT FROM {tag_expr}"), model_tag=tag_expr
    )
    return retagged.selectExpr(*STATE_COLUMNS).unionByName(
        select_saveable_models(fitted)
    )
