"""Builds a test copy of the input tables with synthetic hot keys and edge-case rows."""

from datetime import datetime
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from curbtime.schema import TABLES, TRIPS
from curbtime.sources.tables import get_table_path
from tests.rows import HEADER, trip, make_trip_line

DST_GAP_TIMESTAMP = datetime(2016, 3, 13, 2, 30, 0, 123456)
EDGE_CASE_STRINGS = ["", " ", "y", 'N,"x"', "a\nb", "a\r\nb", "\\", '"', "Ｎ" * 5000]


def _trips(num_hot_rows: int) -> list[dict]:
    return [
        *[trip("hot", trip_duration=777)] * num_hot_rows,
        *(trip(f"no-{name}", **{name: None}) for name in TRIPS.names[1:]),
        *[dict.fromkeys(TRIPS.names) | {"id": "blank"}] * 2,
        *[trip("nan", pickup_latitude=nan, dropoff_longitude=nan)] * 2,
        trip("gap", pickup_datetime=DST_GAP_TIMESTAMP),
        trip("twice", pickup_datetime=datetime(2016, 11, 6, 1, 30)),
        trip("future", pickup_datetime=datetime(2031, 1, 1, 0, 0)),
        trip(
            "still", dropoff_longitude=-73.98, dropoff_latitude=40.75, trip_duration=0
        ),
        trip("south", dropoff_longitude=-73.98, dropoff_latitude=40.70),
        trip("corner", pickup_latitude=40.5774, pickup_longitude=-73.7004),
        trip("zero", pickup_latitude=0.0, pickup_longitude=-0.0),
        trip("ünï", vendor_id=300, passenger_count=0),
        *(
            trip(f"lasts{s}", trip_duration=s)
            for s in (-90, -1, 59, 60, 75, 10_800, 10_801)
        ),
        *(
            trip(f"flag{i}", store_and_fwd_flag=text)
            for i, text in enumerate(EDGE_CASE_STRINGS)
        ),
    ]


def _make_file_lines() -> list[dict]:
    files = {
        "odd values.csv": [
            HEADER,
            make_trip_line("a1"),
            make_trip_line("a2", store_and_fwd_flag='"N,""x"""'),
            make_trip_line("a3", store_and_fwd_flag='5" tall'),
            make_trip_line("a4", store_and_fwd_flag='"unclosed'),
            make_trip_line("a5", store_and_fwd_flag="a\rb"),
            make_trip_line("a6", vendor_id="2147483648"),
            make_trip_line("a7", vendor_id="+1"),
            make_trip_line("a8", vendor_id=" 1"),
            make_trip_line("a9", vendor_id="-007"),
            make_trip_line("b1", pickup_latitude="4e1"),
            make_trip_line("b2", pickup_latitude="NaN"),
            make_trip_line("b3", pickup_latitude="9" * 400),
            make_trip_line("b4", pickup_datetime="2016-03-13 02:30:00"),
            make_trip_line("b5", pickup_datetime="2016-02-30 08:15:00"),
            make_trip_line("b6", pickup_datetime="2016-02-03 24:00:00"),
            make_trip_line("b7", pickup_datetime="2016-02-03 23:59:60"),
            make_trip_line("b8", pickup_datetime="2016-2-3 8:15:00"),
            make_trip_line('""'),
            make_trip_line("b9") + ",",
            "\r",
            None,
            HEADER,
            make_trip_line("a1", trip_duration=""),
        ],
        "007": [HEADER + "\r", make_trip_line("a2", trip_duration=61) + "\r"],
        "a/b=c%20.csv": [
            ",".join(f'"{name}"' for name in TRIPS.names),
            make_trip_line("c1"),
        ],
        "blank header.csv": ["", HEADER, make_trip_line("d1")],
        "empty.csv": [None],
    }
    numbered = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    numbered += [
        ("lost header.csv", 2, HEADER),
        ("lost header.csv", 5, make_trip_line("e1")),
    ]
    delivered_at = datetime(2016, 3, 13, 2, 30)
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "delivered_at": delivered_at,
            "line_text": text,
        }
        for name, line_no, text in numbered
    ]


def _make_requests(num_hot_rows: int) -> list[dict]:
    def make_request(request_id: int, **overrides) -> dict:
        return {
            "request_id": request_id,
            "requested_at": datetime(2016, 3, 1),
            "pickup_lat": 40.6413,
            "pickup_lon": -73.7781,
            "dropoff_lat": 40.7769,
            "dropoff_lon": -73.8740,
            "pickup_datetime": datetime(2016, 3, 13, 2, 0),
            "passenger_count": 2,
            "vendor_id": 1,
        } | overrides

    selections = [[], [None], ["nope"], ["boosting_seconds"], ["boosting_light"] * 2]
    return [
        *[make_request(1)] * num_hot_rows,
        *(
            make_request(2 + i, selected_models=names)
            for i, names in enumerate(selections)
        ),
        make_request(10, pickup_lat=nan, pickup_datetime=None),
        make_request(11, dropoff_lat=40.6413, dropoff_lon=-73.7781),
        {"request_id": 12, "requested_at": datetime(2016, 3, 1)},
    ]


def _make_predictions(num_hot_rows: int) -> list[dict]:
    def make_prediction(
        prediction_id: int, trip_id: str | None, value: float | None
    ) -> dict:
        return {
            "prediction_id": prediction_id,
            "trip_id": trip_id,
            "model_name": "lonely" if trip_id == "gap" else "busy",
            "predicted_at": DST_GAP_TIMESTAMP,
            "predicted_log": value,
        }

    return [
        *(
            make_prediction(100 + i, "hot", 6 + i % 13 / 10)
            for i in range(num_hot_rows)
        ),
        *[make_prediction(1, "south", 6.1)] * 50,
        *(
            make_prediction(2 + i, "gap", x)
            for i, x in enumerate([None, nan, inf, -inf, 800, -2, 0])
        ),
        make_prediction(20, None, 6.0),
        make_prediction(21, "HOT", 6.0),
    ]


def write_edge_case_tables(data_dir: str, output_dir: str) -> None:
    """Copy the tables and add edge-case rows. One hot key is about a third of each large table."""
    row_factories = {
        "trips": _trips,
        "unlabelled_trips": _trips,
        "trip_file_lines": lambda _: _make_file_lines(),
        "trip_requests": _make_requests,
        "prediction_log": _make_predictions,
    }
    for name in TABLES:
        table = pq.read_table(get_table_path(data_dir, name))
        rows = row_factories[name](table.num_rows // 2) if name in row_factories else []
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), get_table_path(output_dir, name)
        )
