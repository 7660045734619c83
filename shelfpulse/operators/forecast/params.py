"""The seven tuned hyperparameters, and their serialization to and from strings."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from shelfpulse.functions.columns import text_literal
from shelfpulse.functions.text import parse_positive_decimal, parse_boolean

SEASONALITY_FLAGS = ("yearly_seasonality", "weekly_seasonality", "daily_seasonality")
SEASONALITY_MODES = ("additive", "multiplicative")
PRIOR_SCALES = (
    "changepoint_prior_scale",
    "holidays_prior_scale",
    "seasonality_prior_scale",
)
PARAMETERS = (*SEASONALITY_FLAGS, "seasonality_mode", *PRIOR_SCALES)


@dataclass(frozen=True)
class ModelParams:
    yearly_seasonality: bool = True
    weekly_seasonality: bool = True
    daily_seasonality: bool = True
    seasonality_mode: str = "additive"
    changepoint_prior_scale: float = 0.05
    holidays_prior_scale: float = 10.0
    seasonality_prior_scale: float = 10.0

    def sql(self) -> str:
        """Return the parameters as a SQL struct literal."""
        values = asdict(self) | {
            name: f"double({getattr(self, name)})" for name in PRIOR_SCALES
        }
        return as_struct(
            values | {"seasonality_mode": text_literal(self.seasonality_mode)}
        )


def as_struct(exprs: dict[str, str]) -> str:
    """Build a parameter struct from one SQL expression per parameter."""
    return f"struct({', '.join(f'{exprs[name]} AS {name}' for name in PARAMETERS)})"


def parse_params(map_col: str) -> str:
    """Return SQL that parses a string map into a parameter struct. Missing or invalid values become null."""
    mode = f"trim({map_col}['seasonality_mode'])"
    return as_struct(
        {name: parse_boolean(f"{map_col}['{name}']") for name in SEASONALITY_FLAGS}
        | {"seasonality_mode": f"IF({mode} IN {SEASONALITY_MODES}, {mode}, NULL)"}
        | {
            name: parse_positive_decimal(f"{map_col}['{name}']")
            for name in PRIOR_SCALES
        }
    )


def serialize_params(struct_col: str) -> str:
    """Return SQL that serializes a parameter struct into the string map that `parse_params` reads."""
    exprs = (
        {
            name: f"IF({struct_col}.{name}, 'True', 'False')"
            for name in SEASONALITY_FLAGS
        }
        | {"seasonality_mode": f"{struct_col}.seasonality_mode"}
        | {
            name: f"format_number({struct_col}.{name}, '0.###############')"
            for name in PRIOR_SCALES
        }
    )
    return f"map({', '.join(f'{text_literal(name)}, {expr}' for name, expr in exprs.items())})"
