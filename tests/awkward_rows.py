"""Edge-case rows for every input table. All of them are synthetic test data,
including the deliberately corrupted lines, messages and pages."""

import json
from math import inf, nan

from tests.support import after, green_payload, make_trip, yellow_payload


def _trips(fleet):
    def make_row(pickup="2025-02-03 10:00:00", **columns):
        return make_trip(fleet, pickup, **columns)

    numeric_columns = (
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "total_amount",
        "extra",
    )
    boundary_timestamps = (
        "2019-01-01 00:00:00",
        "2025-03-10 12:00:00",
        "2025-04-01 00:00:00",
        "2025-06-20 12:00:00",
        "2025-10-01 00:00:00",
        "2025-11-15 00:00:00",
        "2025-11-16 00:00:00",
        "2025-12-01 00:00:00",
    )
    return [
        {"source_file": f"{fleet}_tripdata_2025-03.parquet"},
        {"source_file": f"{fleet}_tripdata_2025-11.parquet"},
        *(
            make_row(**{name: value})
            for name in numeric_columns
            for value in (nan, inf, -inf, None, -0.0, 0.0)
        ),
        *(
            make_row(pickup, month="2025-11", total_amount=0.0)
            for pickup in boundary_timestamps
        ),
        # Half-cent amounts, which round away from zero.
        make_row("2025-02-04 10:00:00", total_amount=1.005, fare_amount=2.675),
        make_row("2025-02-04 10:00:00", total_amount=-1.005, fare_amount=-0.125),
        # Numbers formatted in scientific notation by default.
        make_row("2025-02-05 10:00:00", fare_amount=25_000_000.0, trip_distance=0.0005),
        make_row("2025-02-05 10:00:00", fare_amount=25_000_000.0, trip_distance=0.0005)
        | {"pu_location_id": 12, "do_location_id": 3},
        # New York DST gaps and overlaps, fractional seconds, and a pre-epoch timestamp.
        make_row("2025-03-09 02:30:00", minutes=45),
        make_row("2025-03-09 01:55:00.750", minutes=20_000.01),
        make_row("2025-11-02 01:30:00", minutes=90),
        make_row("1969-12-31 23:59:58.500500", month="2025-05", minutes=30_000),
        make_row("2024-12-30 23:00:00", month="2025-01", minutes=6000),
        # Source files without a valid month, or from another year.
        make_row(source_file=f"{fleet}_extra 100%.parquet"),
        make_row(month="2025-00"),
        make_row(month="2024-12"),
        # Successive corrections to one trip, and a heavily duplicated trip.
        make_row("2025-02-06 10:00:00"),
        make_row("2025-02-06 10:00:00", month="2025-03", fare_amount=13.0),
        make_row(
            "2025-02-06 10:00:00", month="2025-08", fare_amount=13.0, trip_distance=2.6
        ),
        make_row(
            "2025-02-06 10:00:00", month="2025-11", fare_amount=14.0, trip_distance=2.6
        ),
        *[make_row("2025-02-06 10:00:00", vendor_id=None, fare_amount=None)] * 2,
        *[make_row("2025-05-05 05:05:05")] * 500,
    ]


_YELLOW_CSV_LINE = "1,2025-01-02 03:04:05,2025-01-02 03:14:05,1,2.50,1,N,1,23,1,12.0,0,0.5,0,0,1,13.5,0"
_GREEN_CSV_LINE = (
    "2,2025-03-09 02:30:00,2025-03-09 02:40:00,N,1,7,8,1,1.5,9,0,0.5,0,0,,1,10.5,1,1,0"
)
_PARTIAL_HEADER = 'fare_amount,"VendorID",lpep_pickup_datetime,airport_fee'


def _make_line_variants(line, index, *values):
    fields = line.split(",")
    return [
        ",".join([*fields[:index], value, *fields[index + 1 :]]) for value in values
    ]


_EDGE_CASE_INTEGERS = (
    "3.0",
    "3.5",
    "-0",
    "+1",
    " 1",
    "1e2",
    "3000000000",
    "9" * 20,
    '""',
    '"2"',
    "٣",
)
_EDGE_CASE_NUMBERS = (
    "NaN",
    "Infinity",
    "1e3",
    ".5",
    "5.",
    "0.0005",
    "25000000",
    "-0.0",
    '"1,5"',
)
_EDGE_CASE_TIMESTAMPS = (
    "2025-02-29 00:00:00",
    "2025-01-02 24:00:00",
    "2025-1-2 3:04:05",
    "2025-01-02",
    "",
)
_EDGE_CASE_STRINGS = ('"a,b"', '"say ""hi"""', " Y ", "é\t", 'in"side', "x" * 50_000)

_CSV_FILES = {
    "yellow_tripdata_2025-01.csv": [
        *[_YELLOW_CSV_LINE] * 3,
        *_make_line_variants(_YELLOW_CSV_LINE, 3, *_EDGE_CASE_INTEGERS),
        *_make_line_variants(_YELLOW_CSV_LINE, 4, *_EDGE_CASE_NUMBERS),
        *_make_line_variants(_YELLOW_CSV_LINE, 1, *_EDGE_CASE_TIMESTAMPS),
        *_make_line_variants(_YELLOW_CSV_LINE, 6, *_EDGE_CASE_STRINGS),
        *("", " ", "," * 17, "," * 18),
    ],
    "yellow_tripdata_2025-09.csv": [
        _YELLOW_CSV_LINE,
        _YELLOW_CSV_LINE.replace("1,23", "12,3"),
        "," * 17,
    ],
    "green_tripdata_2025-03.csv": [
        *_make_line_variants(_GREEN_CSV_LINE, 7, *_EDGE_CASE_INTEGERS),
        *_make_line_variants(_GREEN_CSV_LINE, 0, "x", "2.0"),
        *_make_line_variants(_GREEN_CSV_LINE, 18, "1.0", "1.5"),
        *_make_line_variants(_GREEN_CSV_LINE, 3, *_EDGE_CASE_STRINGS),
    ],
    "green_late+extra [1].csv": [
        "9.5,2,2025-01-01 00:00:00,1.25",
        _PARTIAL_HEADER,
        "x,y,,",
        "1,2",
    ],
    "green_not_listed.csv": [_GREEN_CSV_LINE, "junk"],
}


def _messages(payloads):
    return [
        (7, 5 * index, after(86_400 * 3 + index), payload)
        for index, payload in enumerate(payloads)
    ]


def _make_edge_case_payloads(make_payload):
    valid = make_payload(500)
    return [
        *(
            None,
            "",
            " ",
            "null",
            "[]",
            '""',
            "{}",
            f"[{valid}]",
            valid[:-1],
            valid.replace('"', "'"),
        ),
        *(f"{valid} x", valid + valid, f"{valid},{valid}", f" {valid}\n", valid, valid),
        *(
            make_payload(600, location)
            for location in (1.0, "1", "", True, [1], {}, 2**64, None, -5)
        ),
        *(
            make_payload(700, total_amount=amount)
            for amount in (7, 1e-2, "7", "NaN", None, False)
        ),
        make_payload(
            800,
            pulocationid="other case",
            unparsed="x",
            extra={"deep": [1, {"a": None}]},
        ),
        make_payload(-86_400 * 246 + 9000),
        *(
            make_payload(seconds, 250)
            for seconds in (86_250, 86_550, 86_851, 86_400 * 9)
        ),
    ]


_VALID_RECORD = {
    "VendorID": 1,
    "fare_amount": 5,
    "tpep_pickup_datetime": "2025-03-09 02:30:00",
}
_MISTYPED_RECORD = {
    "VendorID": 1.0,
    "fare_amount": "5",
    "tpep_pickup_datetime": "2025-02-30 00:00:00",
}
_UNEXPECTED_FIELDS_RECORD = {"tip_amount": True, "trip_distance": [1], "new": None}
_FULL_PAYLOAD = json.dumps(
    [_VALID_RECORD, _MISTYPED_RECORD, {}, _UNEXPECTED_FIELDS_RECORD]
)


def _make_page_json(num_found, *docs):
    return json.dumps({"numFound": num_found, "docs": list(docs)})


_OLDER_DUPLICATE = {"key": "/works/odd", "title": "older"}
_EDGE_CASE_BOOK = {
    "key": "/works/odd",
    "title": 5,
    "Title": "differs only in case",
    "first_publish_year": 1999.0,
    "edition_count": 2**64,
    "has_fulltext": "true",
    "author_key": ["Z1", None, 3, "Z1", "Ä2", ["Z3"], ""],
    "author_name": "no list",
    "language": [" ENG ", "eng", {"code": "fre"}, "\teng"],
    "ia": {"0": "no list"},
    "ratings": {"average": 4, "count": "many"},
    "editions": {
        "docs": [None, 7, {"key": 1, "language": "eng"}, {"language": [None, 1, "a"]}]
    },
    'it\'s "odd". a__b': {"": [[[{"deep": [[], {}]}]]]},
}

EDGE_CASE_ROWS = {
    "yellow_trips": _trips("yellow"),
    "green_trips": [
        *_trips("green"),
        *(
            make_trip("green", f"2025-02-07 10:0{minute}:00", passenger_count=count)
            for minute, count in enumerate((nan, inf, 3.7, -3.7, 0.0, 1e30, None))
        ),
    ],
    "csv_headers": [
        ("green_late+extra [1].csv", _PARTIAL_HEADER),
        ("yellow_tripdata_2025-12.csv", "a header,without lines"),
    ],
    "csv_lines": [
        (name, 10**12 + 7 * index, line)
        for name, lines in _CSV_FILES.items()
        for index, line in enumerate(lines)
    ],
    "yellow_messages": _messages(
        [
            *_make_edge_case_payloads(yellow_payload),
            *(
                yellow_payload(86_550 + shift, 250)
                for shift in (-300.001, 300, 300.001)
            ),
            yellow_payload(0, tpep_pickup_datetime=1.7e12),
        ]
    ),
    "green_messages": _messages(
        [
            *_make_edge_case_payloads(green_payload),
            *(
                green_payload(0, lpep_pickup_datetime=time)
                for time in (*_EDGE_CASE_TIMESTAMPS, 5, {}, "NaT")
            ),
            *(
                green_payload(0, lpep_dropoff_datetime=time)
                for time in (5, True, ["x"], "whenever")
            ),
            green_payload(0, lpep_pickup_datetime="0001-01-01 00:00:00"),
            green_payload(0, lpep_pickup_datetime="9999-12-31 23:50:00"),
        ]
    ),
    "trip_pages": [
        *(
            (901, 0, 200, "junk"),
            (901, 1, 304, _FULL_PAYLOAD),
            (901, 2, 200, " [ ] "),
            (901, 3, 500, None),
        ),
        *((902, 2, 200, _FULL_PAYLOAD), (902, 3, 200, "[]")),
        *((903, 1, 200, _FULL_PAYLOAD), (903, 3, 200, "[]")),
        *((904, 1, 200, '[{"lost": 1}]'), (904, 2, 404, "[]")),
        *((905, 1, 200, "[{}, null]"), (905, 2, 200, "[]")),
        (906, 1, 200, "[] and more"),
        (907, 1, 200, "[]"),
        (908, 1, 200, _FULL_PAYLOAD),
        (909, 1, 200, "{}"),
        *((10**12, 1, 200, '[{"vendorid": 1}]'), (10**12, 2, 200, "[]")),
    ],
    "book_pages": [
        (
            901,
            "odd",
            0,
            _make_page_json(250, _OLDER_DUPLICATE, _EDGE_CASE_BOOK, 7, None, []),
        ),
        (
            901,
            "odd",
            50,
            _make_page_json(250, {"key": 7}, {"key": "/WORKS/ODD"}, {"key": ""}),
        ),
        (901, "odd", 200, '{"numFound": 250, "docs": {}}'),
        (901, "odd", 300, _make_page_json(250)),
        (
            902,
            "no first page",
            100,
            _make_page_json(101, {"key": "/works/W1", "author_key": ["Z1", "A2"]}),
        ),
        (
            903,
            "fraction",
            0,
            _make_page_json(1.0, {"key": "/works/counted all the same"}),
        ),
        (904, "nothing", 0, _make_page_json(0)),
        (905, "list", 0, "[]"),
        (906, "trailing", 0, _make_page_json(1, {"key": "/works/unread"}) + "}"),
        (907, "huge", 0, _make_page_json(2**63 - 1)),
        (907, "huge", -100, _make_page_json(1)),
        (907, "huge", -(2**63), _make_page_json(1)),
    ],
    "taxi_zones": [
        (301, "", " NA ", "12"),
        (302, 'back\\slash "q"', "two\nlines", "null"),
    ],
    "payment_lookup": [(21, ""), (22, ' Card, "gift" \\ é '), (23, "null")],
}
