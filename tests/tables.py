"""Builders for test input tables. All data is synthetic, including the malformed text."""

import os
from datetime import datetime, timedelta
from math import inf, nan, pi, sin
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from shelfpulse.sources.schemas import INPUT_TABLES

START = datetime(2023, 1, 1)
LOADED_AT = datetime(2025, 1, 1)
DAY, HOUR = timedelta(days=1), timedelta(hours=1)
WEEKLY_PATTERN = (0, 20, 40, 60, 40, -60, -100)

# The third date has New York's DST transition (02:00 to 03:00), and the fourth follows a missing day.
LOG_DAYS = ("2024-03-08", "2024-03-09", "2024-03-10", "2024-03-12", "2024-03-13")

WEEKLY, SPIKE, NO_CYCLE, TREND_BREAK, RATIO, FLAT, SHORT, MONTHLY, HOURLY = range(1, 10)
NO_VALUES, SINGLE, ZEROS, REGIMES, STALE, NEW, UNKNOWN = range(10, 17)


def write_file(path, table, rows):
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(DataType.fromDDL(INPUT_TABLES[table]))
        ),
        path,
    )


def write(folder, **rows):
    for table in INPUT_TABLES:
        write_file(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def corrupt_preserving_metadata(path):
    """Overwrite a file with invalid bytes, preserving its size and mtime, so any run that rereads it fails."""
    file_stat = path.stat()
    path.write_bytes(b"x" * file_stat.st_size)
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def make_impression(dt, key_word, sku, list_index=1, **changes):
    """Build a search log row with valid defaults, overridden by `changes`."""
    request_time = changes.get("request_time") or datetime.fromisoformat(dt) + 12 * HOUR
    valid_defaults = {
        "dim_type": "app",
        "source_code": 0,
        "cheat_tag": {"L1": "0", "L2_pv_logid": "0"},
        "true_expo": 1,
    }
    row = {
        "pvid": "view",
        "request_time": request_time,
        "received_at": request_time,
        "sort_type": "default",
    }
    return (
        valid_defaults
        | row
        | {"dt": dt, "key_word": key_word, "sku": sku, "list_index": list_index}
        | changes
    )


def item(dt, sku, **changes):
    return {"dt": dt, "item_sku_id": sku, "sku_valid_flag": 1} | changes


def points(series_id, values, start=START, step=DAY, column="y"):
    return [
        make_point(series_id, start + i * step, value, column=column)
        for i, value in enumerate(values)
    ]


def make_point(series_id, ds, value, loaded_at=LOADED_AT, column="y"):
    return {"series_id": series_id, "ds": ds, column: value, "loaded_at": loaded_at}


def make_weekly_series(length):
    return [1000 + i / 8 + WEEKLY_PATTERN[i % 7] for i in range(length)]


def add_noise(values, stddev, seed=0):
    rng = Random(seed)
    return [value + rng.gauss(0, stddev) for value in values]


def make_model(series_id, train_end, **changes):
    metadata = {
        "freq": "D",
        "seasonality_mode": "additive",
        "train_start": START,
        "train_end": train_end,
    }
    fitted_params = {"y_scale": 1000.0, "k": 0.0, "m": 1.0, "sigma_obs": 0.01}
    terms = {"changepoints": [], "seasonal_terms": [], "holiday_terms": []}
    return {"series_id": series_id} | metadata | fitted_params | terms | changes


def conf(series_id, model_tag, **changes):
    seasonality_flags = {
        "yearly_seasonality": "False",
        "weekly_seasonality": "True",
        "daily_seasonality": " False ",
    }
    prior_scales = {
        "changepoint_prior_scale": "0.05",
        "holidays_prior_scale": "10",
        "seasonality_prior_scale": "10.",
    }
    params = (
        seasonality_flags | {"seasonality_mode": "additive"} | prior_scales | changes
    )
    return {"series_id": series_id, "model_tag": model_tag, "model_params": params}


def make_edge_case_search_tables():
    rng, log, items, pictures = Random(1), [], [], []
    for dt in LOG_DAYS:
        log += _make_high_volume_query_rows(dt, rng) + _make_invalid_rows(dt)
        # The impression count equals the threshold on the first day and is just above it afterwards.
        log += [
            make_impression(dt, "edge", f"sku{i % 3}", None if i % 3 else 2)
            for i in range(1000 + (dt > LOG_DAYS[0]))
        ]
        log += [
            make_impression(dt, query, "sku1")
            for query in ("tv", "TV", "tv ", " ", " ", "ÉTÉ", "été", "a\tb", "a\tb")
        ]
        for sku_index in range(60):
            sku, category_path = f"sku{sku_index}", [
                rng.choice(["a", "b", "é", "", None]) for _ in range(3)
            ]
            categories = dict(
                zip(
                    (
                        "item_first_cate_name",
                        "item_second_cate_name",
                        "item_third_cate_name",
                    ),
                    category_path,
                )
            )
            row = item(
                dt,
                sku,
                shop_id=rng.choice(["s1", "s2", None]),
                brand_code=rng.choice(["b", "B", None]),
            )
            row |= categories | {"sku_valid_flag": rng.choice([1, 1, 1, 0, None])}
            conflicting_row = row | {
                "shop_id": "s3",
                "brand_code": "a",
                "item_first_cate_name": None,
            }
            items += rng.choice([[], [row], [row], [row, row], [row, conflicting_row]])
            flags = rng.choices([1, 1, 0], k=rng.randrange(3))
            pictures += [
                item(dt, sku, square_pic_path=f"{sku}.jpg", sku_valid_flag=flag)
                for flag in flags
            ]
        items += [item(dt, None, shop_id="s1"), item(dt, None, shop_id="s2")]
    rng.shuffle(log)
    return {"search_log": log, "item_dim": items, "item_picture": pictures}


def _make_high_volume_query_rows(dt, rng):
    """Build impressions exceeding the report's SKU limit, with ties at the cutoff, late arrivals and clock skew."""
    midnight, rows = datetime.fromisoformat(dt), []
    for sku in [None, *(f"sku{sku_index}" for sku_index in range(560))]:
        for _ in range(
            rng.choice([1, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 2, 3, 3, 4, 5, 9])
        ):
            request_time = midnight + rng.triangular(-0.5, 24.5, 14) * HOUR
            received_at = rng.choice(
                [
                    request_time,
                    request_time,
                    request_time + HOUR,
                    request_time + 2 * HOUR,
                    midnight + DAY,
                    request_time + 3 * DAY,
                ]
            )
            changes = {
                "request_time": rng.choice([request_time] * 20 + [None]),
                "received_at": received_at,
            }
            changes["pvid"] = rng.choice(
                [None, "", "v1", "v2", f"v{rng.randrange(500)}"]
            )
            rows.append(
                make_impression(
                    dt,
                    rng.choice(["phone", "Phone"]),
                    sku,
                    rng.choice([1, 2, None]),
                    **changes,
                )
            )
    return rows


def _make_invalid_rows(dt):
    tag_values = (
        "00",
        " 0.0 ",
        "-0",
        ".0",
        "0.",
        "1",
        "0d",
        "0x0",
        "0\n",
        ".",
        "",
        None,
    )
    tags = [{"L1": tag_value, "L2_pv_logid": "0"} for tag_value in tag_values] + [
        {"L1": "0"},
        {"l1": "0"},
        {},
        None,
    ]
    changes = [{"cheat_tag": tag} for tag in tags]
    invalid_values = {
        "dim_type": "App",
        "source_code": 1,
        "true_expo": 0,
        "sort_type": "price",
        "key_word": "",
    }
    changes += [
        {column: value}
        for column, invalid_value in invalid_values.items()
        for value in (invalid_value, None)
    ]
    return [make_impression(dt, "spoilt", "sku1") | change for change in changes]


def make_edge_case_metric_tables():
    baseline, rng = make_weekly_series(400), Random(2)
    regimes = [rng.choice([10, 14, 30]) + rng.gauss(0, 1.2) for _ in range(260)]
    month_ends = [
        datetime(2021 + (month + 1) // 12, (month + 1) % 12 + 1, 1, 6) - DAY
        for month in range(38)
    ]
    hourly_values = [50 + 20 * sin(2 * pi * hour / 24) for hour in range(150)]
    plans = {
        WEEKLY: baseline,
        SPIKE: baseline[:120],
        RATIO: [value / 1060 for value in baseline[:150]],
        FLAT: [0.1] * 40,
        SHORT: baseline[:9],
        SINGLE: [7.0, 8.0],
        ZEROS: [0.0] * 25 + [1.0] * 5,
        REGIMES: regimes,
    }
    actuals = {
        WEEKLY: add_noise(baseline, 2),
        SPIKE: add_noise(baseline[:119], 2, seed=1) + [baseline[119] + 600],
        NO_CYCLE: add_noise([1000 + (i - 60) ** 2 / 4 for i in range(120)], 2),
        TREND_BREAK: add_noise(
            [value + 3 * max(i - 359, 0) for i, value in enumerate(baseline)], 2
        ),
        RATIO: add_noise(
            [value * (1.2 if i < 30 else 1) for i, value in enumerate(plans[RATIO])],
            0.01,
        ),
        FLAT: [0.1] * 40,
        SHORT: add_noise(baseline[:14], 2),
        NO_VALUES: [None, nan, inf],
        SINGLE: [-3.0],
        ZEROS: [0.0] * 30,
        REGIMES: add_noise(regimes, 0.35),
        STALE: add_noise(baseline[:60], 2),
        NEW: add_noise(baseline[:80], 2),
    }
    point_rows = [
        row
        for series_id, series in actuals.items()
        for row in points(series_id, series)
    ]
    point_rows += [
        make_point(MONTHLY, ds, 100 + 30 * sin(i * pi / 6) + rng.random())
        for i, ds in enumerate(month_ends)
    ]
    point_rows += points(
        HOURLY, add_noise(hourly_values, 1), datetime(2024, 3, 7, 0, 30), HOUR
    )
    point_rows += rng.sample(point_rows, 50)
    point_rows += [
        make_point(WEEKLY, START + 5 * DAY, value, LOADED_AT + DAY)
        for value in (900.0, 950.0)
    ]
    point_rows += [
        make_point(WEEKLY, START + 6 * DAY, value, LOADED_AT + DAY)
        for value in (None, nan, -inf)
    ]
    point_rows += [
        make_point(WEEKLY, START + 7 * DAY, 5000.0, LOADED_AT - DAY),
        make_point(WEEKLY, START + 400 * DAY, nan),
    ]
    rng.shuffle(point_rows)
    plan_rows = [
        row
        for series_id, series in plans.items()
        for row in points(series_id, series, column="yhat")
    ]
    plan_rows += (
        points(HOURLY, hourly_values[:-9], datetime(2024, 3, 7, 0, 30), HOUR, "yhat")
        + plan_rows[:3]
    )
    plan_rows += [
        make_point(WEEKLY, START, nan, LOADED_AT + DAY, "yhat"),
        make_point(UNKNOWN, START, 1.0, column="yhat"),
    ]
    known_anomalies = [
        (WEEKLY, START),
        (WEEKLY, START + 380 * DAY),
        (WEEKLY, START + 380 * DAY),
        (WEEKLY, START + HOUR),
    ]
    known_anomalies += [
        (SPIKE, START + 119 * DAY),
        (NEW, START + 79 * DAY),
        (SHORT, None),
        (UNKNOWN, START),
    ]
    return {
        "metric_points": point_rows,
        "metric_plans": plan_rows,
        "known_anomalies": [
            {"series_id": series_id, "ds": ds} for series_id, ds in known_anomalies
        ],
        "metric_feed": _make_edge_case_feed(),
        "holiday_dates": _make_edge_case_holidays(),
        "series_settings": _make_edge_case_settings(),
        **_make_edge_case_models(month_ends),
    }


def _make_edge_case_feed():
    ds_texts = (
        " 2023-01-02 ",
        "2023-01-03 00:00:00",
        "2024-03-10 02:30:00",
        "2023-02-29",
        "2023-01-01 24:00:00",
    )
    ds_texts += (
        "2023-1-1",
        "2023-01-01T00:00:00",
        "2023-01-01 00:00:60",
        "0000-01-01",
        "2023-01-01\n",
        "",
        None,
    )
    y_texts = ("1", " -2.5e3 ", ".5", "5.", "+0", "1,5", "7d", "inf", "1e999")
    y_texts += ("NaN", " NaN", "nan", "٣", "1\t", "", None)
    lines = [(WEEKLY, ds_text, "2000") for ds_text in ds_texts] + [
        (SHORT, "2023-01-04", y_text) for y_text in y_texts
    ]
    lines += [
        (None, "bad", "bad"),
        (UNKNOWN, "2023-01-01", "1"),
        (FLAT, "2023-01-01", "0.1"),
    ]
    columns = ("line_id", "series_id", "ds_text", "y_text", "loaded_at")
    return [
        dict(zip(columns, (i, *line, LOADED_AT + (i % 3 - 1) * DAY)))
        for i, line in enumerate(lines)
    ]


def _make_edge_case_holidays():
    entries = [
        (START + 20 * DAY, -1, 1),
        (START + 20 * DAY, -1, 1),
        (START + 21 * DAY + 9 * HOUR, 0, 2),
    ]
    entries += [
        (START + 385 * DAY, 0, 0),
        (START + 50 * DAY, 1, -1),
        (START + 60 * DAY, None, 1),
        (None, 0, 0),
    ]
    return [
        dict(zip(("ds", "lower_window", "upper_window"), entry)) for entry in entries
    ]


def _make_edge_case_settings():
    return [
        {
            "series_id": WEEKLY,
            "metric_name": "orders",
            "predict_freq_num": 3,
            "cycle_day": 7,
            "smooth_n": 7,
        },
        {
            "series_id": SPIKE,
            "cycle_day": 7,
            "sen_level": 99,
            "smooth_n": 1,
            "eps": nan,
            "min_samples": 2,
        },
        {
            "series_id": REGIMES,
            "sen_level": 1,
            "eps": 0.3,
            "min_samples": 4,
            "cycle_day": 2**31 - 1,
        },
        {"series_id": MONTHLY, "freq": "M", "predict_freq_num": 2},
        {"series_id": SHORT, "smooth_n": 14, "min_samples": 2**31 - 1},
        {"series_id": FLAT, "smooth_n": 2**31 - 1, "eps": inf},
        {
            "series_id": RATIO,
            "freq": "d",
            "predict_freq_num": 0,
            "cycle_day": -7,
            "sen_level": 100,
            "smooth_n": 0,
        },
        {"series_id": UNKNOWN, "eps": 0.0, "min_samples": 1},
    ]


def _make_edge_case_models(month_ends):
    terms = {
        "k": 0.05,
        "changepoints": [(0.3, 0.1), (0.6, 0.0), (0.7, -0.2)],
        "seasonal_terms": [
            (7.0, 1, 0.05, -0.02),
            (7.0, 2, 0.0, 0.0),
            (365.25, 3, -0.001, 0.0),
        ],
        "holiday_terms": [(-1, 0.01), (0, 0.02), (0, 0.005), (1, 0.03), (9, 1.0)],
    }
    models = [
        make_model(
            WEEKLY, START + 392 * DAY, seasonality_mode="multiplicative", **terms
        ),
        make_model(SPIKE, START + 118 * DAY, train_start=START + 10 * DAY, **terms),
        make_model(
            MONTHLY,
            month_ends[-5] - 10 * DAY,
            freq="M",
            train_start=month_ends[0],
            y_scale=100.0,
        ),
        make_model(
            HOURLY,
            datetime(2024, 3, 9, 2, 30),
            y_scale=50.0,
            seasonal_terms=[(1.0, 1, 0.4, 0.0)],
        ),
        make_model(STALE, START + 59 * DAY),
        make_model(RATIO, START + 100 * DAY),
        make_model(ZEROS, START + 10 * DAY),
        make_model(UNKNOWN, START + DAY),
    ]
    model_configs = [
        conf(WEEKLY, "load", seasonality_mode=" multiplicative "),
        conf(SPIKE, "started", remark="kept"),
        conf(MONTHLY, "online", yearly_seasonality="True"),
        conf(
            HOURLY,
            "Offline",
            daily_seasonality="TRUE",
            seasonality_mode="auto",
            holidays_prior_scale="1e1",
        ),
        conf(STALE, "load", changepoint_prior_scale="0", seasonality_prior_scale=None),
        conf(RATIO, None),
        conf(ZEROS, "offline") | {"model_params": None},
        conf(NEW, "load"),
    ]
    return {"model_store": models, "model_conf": model_configs}
