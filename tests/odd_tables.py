"""Edge-case rows for every input table. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from hazeline.schemas import AIR, WEATHER, Feed

START = datetime(2025, 2, 20)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)

# Location IDs: one series has every kind of gap, and the others each cover one degenerate case.
GAPPY = 1
CONSTANT = 2
AIR_ONLY = 3
SINGLE_ROW = 4
NO_SO2 = 5
WEEKLY = -7
EDGE_CASE_TEXTS = [
    'a "b", c',
    "back\\slash\\",
    '\\"',
    " padded ",
    "one\ntwo",
    "cr\rlf\r\n",
    "Écart ✓",
    "",
]


def write_edge_case_tables(source: Path, target: Path) -> None:
    rows_by_table = {
        "locations": _locations(),
        "air_readings": readings(AIR),
        "weather_readings": readings(WEATHER),
        "ingest_requests": _ingest_requests(),
        "feed_responses": _feed_responses(),
        "csv_files": _csv_files(),
        "forecast_requests": _forecast_requests(),
        "logged_predictions": _logged_predictions(),
        "model_scores": _model_scores(),
        "series_models": _series_models(),
        "stored_models": [],
        "training_files": [
            {"location_id": GAPPY, "file_name": "a.csv", "content": "datetime"}
        ],
        "aqi_categories": [],
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(source / f"{name}.parquet")
        extended = pa.concat_tables([pa.Table.from_pylist(rows, table.schema), table])
        pq.write_table(extended, target / f"{name}.parquet")


def readings(feed: Feed) -> list[dict]:
    rng = np.random.default_rng(len(feed.measures))

    def make_series(
        location_id: int, hours: list[datetime], constant: bool = False
    ) -> list[dict]:
        random_walk = 60 + rng.normal(0, 2, (len(hours), len(feed.measures))).cumsum(
            axis=0
        ).round(1)
        return [
            {"location_id": location_id, "datetime": hour, "fetched_at": hour + HOUR}
            | dict(
                zip(feed.measures, [0.1] * len(values) if constant else values.tolist())
            )
            for hour, values in zip(hours, random_walk)
        ]

    timestamps = [START + step * HOUR for step in range(700)]
    gappy = make_series(
        GAPPY, timestamps[:500] + [hour + 90 * DAY for hour in timestamps[500:]]
    )
    gap_column = feed.measures[-1] if feed is AIR else "rain"
    for start, length in [(0, 5), (20, 1), (30, 6), (40, 7), (60, 8), (695, 5)]:
        for row in gappy[start : start + length]:
            row[gap_column] = None
    for row in gappy[148:452] if feed is AIR else []:
        row["european_aqi"] = None
    extremes = [nan, inf, -inf, -3.0, 50.0, 50.01, 300.0, 612.0, 337.5, -22.5]
    for row, value in zip(gappy[100:], extremes):
        row.update(dict.fromkeys(feed.measures, value))
    gappy[300]["fetched_at"] += 200 * DAY
    gappy[310]["fetched_at"] += 2 * DAY
    gappy[-1]["fetched_at"] = START
    revisions = [
        row | {"fetched_at": row["fetched_at"] + HOUR, gap_column: value}
        for row, value in zip(
            gappy[18:23], [None, nan, 7.0, 8.0, gappy[22][gap_column]]
        )
    ]
    return [
        *revisions,
        *gappy,
        *gappy[::50],
        *make_series(CONSTANT, timestamps[:260], constant=True),
        *make_series(AIR_ONLY, timestamps[:200] if feed is AIR else []),
        *make_series(SINGLE_ROW, timestamps[:1]),
        *(
            row | {"sulphur_dioxide": None}
            for row in make_series(NO_SO2, timestamps[:200])
        ),
        *make_series(
            WEEKLY, [START - 7 * step * DAY for step in range(20)] + timestamps[1:190]
        ),
    ]


def make_payload(times: object, **measures: object) -> str:
    return json.dumps({"took_ms": 1, "hourly": {**measures, "time": times}})


TIMES = ["2025-03-09T01:00", "2025-03-09T02:00:00", "2025-03-09T01:00"]
GOOD_BODY = make_payload(
    TIMES, pm10=[1, None, 3e2], rain=[0.1, 0.2, 0.3], PM10="ignored"
)
BODIES = [
    ("valid", GOOD_BODY),
    ("valid", f" \n{json.dumps(json.loads(GOOD_BODY), indent=2)}\t"),
    ("valid", make_payload([], pm10=[])),
    ("valid", make_payload(TIMES, rain=[1])),
    ("valid", '{"x":1,"x":2,"hourly":{"y":{"z":1,"z":2},"time":["2025-01-01T00:00"]}}'),
    ("bad_json", None),
    ("bad_json", ""),
    ("bad_json", "null"),
    ("bad_json", f"[{GOOD_BODY}]"),
    ("bad_json", GOOD_BODY[:-1]),
    ("bad_json", f"{GOOD_BODY} and more"),
    ("bad_json", f"{GOOD_BODY},{GOOD_BODY}"),
    ("bad_json", GOOD_BODY.replace('"', "'")),
    ("no_hourly", GOOD_BODY.replace("hourly", "Hourly")),
    ("no_hourly", '{"hourly": [1]}'),
    ("no_time", '{"hourly": {}}'),
    ("no_time", make_payload(TIMES[0])),
    ("ragged", make_payload(TIMES, pm10=[1, 2])),
    ("ragged", make_payload(TIMES, pm10=None)),
    ("ragged", make_payload(["never"], pm10="[1]")),
    ("bad_time", make_payload(["2025-02-30T01:00"])),
    ("bad_time", make_payload(["2025-03-09 01:00"])),
    ("bad_time", make_payload([TIMES[0], None])),
    ("bad_time", make_payload([20250309])),
]


def _rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _locations() -> list[dict]:
    return _rows(
        "location_id name latitude longitude timezone",
        (GAPPY, ' "St. John\'s",\nÉ\\ ', 47.5, -52.7, "America/St_Johns"),
        (CONSTANT, None, 0.0, 0.0, None),
    )


def _ingest_requests() -> list[dict]:
    now = datetime(2025, 3, 9, 2, 30)
    day = date(2025, 3, 9)
    return _rows(
        "request_id location_id requested_at start_date end_date lookback_days",
        (1, GAPPY, now + HOUR, day, day, -5),
        (2, GAPPY, now, None, None, 0),
        (3, GAPPY, now, date(2025, 2, 28), date(2025, 4, 1), None),
        (4, GAPPY, now, day, None, None),
        (5, GAPPY, now, day, day - DAY, None),
        (6, GAPPY, now, None, None, -1),
        (7, WEEKLY, now, date(2024, 11, 1), date(2024, 11, 2), None),
    )


def _feed_responses() -> list[dict]:
    no_coverage_body = '{"reason": "No data is available for this location"}'
    day = date(2025, 3, 9)
    february = date(2025, 2, 28)
    april = date(2025, 4, 1)
    attempts = [
        (1, AIR.name, "regional", day, None, None),
        (1, AIR.name, "regional", day, 400, no_coverage_body),
        (1, AIR.name, None, day, 200, GOOD_BODY),
        (1, WEATHER.name, None, day, 503, GOOD_BODY),
        (1, WEATHER.name, None, day, 200, GOOD_BODY),
        (8, AIR.name, "regional", day, 400, no_coverage_body.lower()),
        (8, AIR.name, None, day, 200, GOOD_BODY),
        (9, AIR.name, None, day, 200, GOOD_BODY),
        *(
            (
                request_id,
                feed,
                coverage,
                start,
                200,
                make_payload([f"{start}T01:00"], ozone=[5], rain=[6]),
            )
            for request_id, start in [(2, day), (3, february), (3, april)]
            for feed, coverage in [(AIR.name, "regional"), (WEATHER.name, None)]
        ),
        *(
            (100 + n, AIR.name, "regional", day, 200, body)
            for n, (_, body) in enumerate(BODIES)
        ),
    ]
    rows = [
        dict(
            row,
            response_id=n,
            location_id=GAPPY,
            end_date=row["start_date"],
            fetched_at=START,
        )
        for n, row in enumerate(
            _rows("request_id feed coverage start_date http_status body", *attempts)
        )
    ]
    return rows + rows[:5]


def _csv_files() -> list[dict]:
    cells = [
        " 41.5 ",
        "1.2e2",
        "-.5",
        "+7.",
        "n/a",
        "inf",
        "NaN",
        "1d",
        "0x10",
        "1e999",
        "1 2",
        "",
    ]
    numeric_lines = "".join(
        f"x,{cell},2025-03-09 {hour:02}:00:00\r\n" for hour, cell in enumerate(cells)
    )
    malformed_lines = "\n\n1,2\n,3,2025-02-30 00:00:00\n,4,2025-03-09T20:00:00\n,5,2025-03-09 00:00:00,more"
    timestamps = [
        f"2025-03-09{t}"
        for t in ("T02:00:00Z", " 09:00:00+07:00", " 00:00:00-03:30", "")
    ]
    history_csv = "so2,co,o3,no2,pm10,pm25,us_aqi,datetime,rain\n" + "\n".join(
        f"1,2,3,4,5,6,{n},{timestamp}" for n, timestamp in enumerate(timestamps)
    )
    names = [
        "_b.csv.gz",
        ".hidden",
        "Z (1)+50%.csv",
        "é=a:b/c.csv",
        "",
        "空气质量" * 80,
    ]
    day = "2025-03-10"
    files = [
        (
            AIR.name,
            "a.csv",
            f"unknown,pm10,datetime\r\n{numeric_lines}{malformed_lines}",
        ),
        (AIR.name, "empty.csv", ""),
        (AIR.name, "misnamed.csv", "Datetime,pm10\n2025-03-11 00:00:00,1\n"),
        *(
            (
                AIR.name,
                name,
                f"datetime,ozone\n{day} 00:00:00,{n}\n{day} 0{n + 1}:00:00\n",
            )
            for n, name in enumerate(names)
        ),
        (WEATHER.name, "w.csv", f"unknown,rain,datetime\n{numeric_lines}"),
        ("training", "h.csv", history_csv),
        ("training", "a.csv", history_csv.replace("pm25", " pm25")),
        ("training", "empty.csv", ""),
    ]
    rows = _rows("folder file_name content", *files)
    return [row | {"file_id": n, "location_id": GAPPY} for n, row in enumerate(rows)]


def _forecast_requests() -> list[dict]:
    requests = [
        *(
            (GAPPY, START + hours * HOUR, 8)
            for hours in (-1, 0, 66, 167, 168, 168, 411)
        ),
        *((GAPPY, START + 20 * DAY, days) for days in (None, 7, 30, 31, -(2**31))),
        *(
            (location, START + 8 * DAY, 30)
            for location in (CONSTANT, AIR_ONLY, NO_SO2, WEEKLY, 99)
        ),
        *((AIR_ONLY, START + hours * HOUR, 8) for hours in (2.9, 3, 390, 410)),
        (SINGLE_ROW, START + DAY, None),
    ]
    rows = _rows("location_id requested_at history_days", *requests)
    return [row | {"forecast_id": n} for n, row in enumerate(rows)]


def _logged_predictions() -> list[dict]:
    invalid_pairs = [(nan, 1), (1, inf), (None, 1)]
    logs = {
        (GAPPY, 1, "MARS"): [
            (40, -10),
            (60, 110),
            (120, 130),
            (490, 520),
            *invalid_pairs,
        ],
        (GAPPY, 1, "mars"): [(70, 70)] * 3,
        (GAPPY, 6, "SVMR"): [(70.1, 72)] * 7,
        (GAPPY, 24, "MLP"): [(600, 700)],
        (CONSTANT, 1, "MLP"): [(None, 5)],
        **{
            (NO_SO2, n, name): [(1, 2), (3, 5)]
            for n, name in enumerate(EDGE_CASE_TEXTS)
        },
    }
    rows = [
        (*key, START + n * HOUR, *pair)
        for key, log in logs.items()
        for n, pair in enumerate(log)
    ]
    return _rows(
        "location_id horizon model_name datetime y_true y_pred", *rows, *rows[:3]
    )


def _model_scores() -> list[dict]:
    return _rows(
        "location_id horizon model_name rmse mae notes",
        (GAPPY, 1, "Baseline_Persistence", 0.0, 2.0, None),
        (GAPPY, 1, "mars", 1.0005, inf, None),
        (GAPPY, 1, "MARS", 1.0005, nan, None),
        (GAPPY, 1, "MLP", -inf, 1e-300, None),
        (GAPPY, 6, "MARS", 600.0, 1.0, None),
        (GAPPY, 6, "SVMR", 600.0, 1.0, None),
        (GAPPY, 24, "MLP", 2.0, None, None),
        (GAPPY, 48, "Baseline_Daily", 2.0, 1.0, None),
        (CONSTANT, 1, "MLP", 0.1, 0.1, None),
        (CONSTANT, 6, "ARIMA", 3.0, 0.1, None),
        (CONSTANT, 6, "MLP", 3.0, 0.1, None),
        (CONSTANT, 24, "VARMA", 1.0, 0.1, None),
        (CONSTANT, 24, "MARS", 2.0, 0.1, None),
        *((AIR_ONLY, horizon, "ARIMA", 4.0, 0.1, None) for horizon in (1, 24, 48)),
        (SINGLE_ROW, 1, "ARIMA", 4.0, 0.1, None),
        (NO_SO2, 24, "MLP", 0.1, 0.1, None),
        *((NO_SO2, n, text, 1.0, 1.0, text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    )


def _series_models() -> list[dict]:
    return _rows(
        "model_id location_id model_name d signal_mean signal_scale intercept ar ma",
        # These MA errors never decay, so state must be carried across segments exactly.
        (1, GAPPY, "ARIMA", 1, [0], [1], [0.01], [[0.3]], [[0.0], [-1.0]]),
        (2, CONSTANT, "ARIMA", 0, [0], [1], [3.0], [], []),
        (3, SINGLE_ROW, "ARIMA", 1, [0], [1], [0.0], [[0.1]] * 3, [[0.2]]),
        (4, 99, "ARIMA", 0, [0], [1], [0.0], [[0.5]], []),
        (5, AIR_ONLY, "ARIMA", 1, [0], [1], [0.0], [[0.2]] * 3, [[0.0], [-1.0]]),
    )
