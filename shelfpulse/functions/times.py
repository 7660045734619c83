"""Date and time arithmetic on `TIMESTAMP_NTZ` values and `yyyy-MM-dd` date strings."""

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _units_between(start: str, end: str, unit: str) -> str:
    # Avoid `timestampdiff`: it uses the session time zone and is off by an hour at DST transitions.
    return f"((({end}) - ({start})) div INTERVAL 1 {unit})"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from `start` to `end`."""
    return _units_between(start, end, "MICROSECOND")


def seconds_between(start: str, end: str) -> str:
    """Return the number of whole seconds from `start` to `end`."""
    return _units_between(start, end, "SECOND")


def days_between(start: str, end: str) -> str:
    """Return the number of whole 24-hour days from `start` to `end`."""
    return _units_between(start, end, "DAY")


def epoch_micros(timestamp: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between("TIMESTAMP_NTZ '1970-01-01'", timestamp)


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"timestampadd(HOUR, hour({timestamp}), CAST(to_date({timestamp}) AS TIMESTAMP_NTZ))"


def shift_day(day: str, days: int) -> str:
    """Add `days` to a date and return it as a `yyyy-MM-dd` string."""
    return f"CAST(date_add(to_date({day}), {days}) AS STRING)"


def step_time(origin: str, freq: str, step: str) -> str:
    """Return the timestamp of a forecast step (1-based).

    Steps are days or, for freq 'M', the month ends after the origin's date. Both preserve the origin's
    time of day. For freq 'H', steps are hours.
    """
    month_end = (
        f"last_day(add_months(date_add(to_date({origin}), 1), CAST({step} AS INT) - 1))"
    )
    days = f"IF({freq} = 'M', datediff({month_end}, to_date({origin})), {step})"
    return f"timestampadd(HOUR, IF({freq} = 'H', {step}, 24L * {days}), {origin})"


def steps_until(origin: str, freq: str, timestamp: str) -> str:
    """Count the forecast steps after `origin` that fall at or before `timestamp`."""
    days = f"greatest({days_between(origin, timestamp)}, 0)"
    first_month = f"trunc(date_add(to_date({origin}), 1), 'MONTH')"
    incomplete_month = (
        f"trunc(date_add(to_date({origin}), CAST({days} AS INT) + 1), 'MONTH')"
    )
    months = f"(year({incomplete_month}) - year({first_month})) * 12 + month({incomplete_month}) - month({first_month})"
    hours = f"greatest({_units_between(origin, timestamp, 'HOUR')}, 0)"
    return f"CASE {freq} WHEN 'M' THEN {months} WHEN 'H' THEN {hours} ELSE {days} END"
