"""Test data builders. All people, addresses, orders and corrupt records are synthetic."""

import gzip
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.extract import TABLES
from tillhouse.functions.clock import EPOCH
from tillhouse.models import staging

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def create_arrow_table(rows, schema_ddl: str) -> pa.Table:
    schema = pa.schema(
        [
            (name, ARROW_TYPES[dtype])
            for name, dtype in (column.split() for column in schema_ddl.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark, rows, schema_ddl: str):
    return spark.createDataFrame(create_arrow_table(rows, schema_ddl), schema_ddl)


def item(product_id="p1", price=10.0, quantity=1, category="Home") -> dict:
    details = {
        "id": product_id,
        "name": str(product_id),
        "category": category,
        "price": price,
    }
    return {"product": details, "quantity": quantity}


def event(
    event_id,
    at="2026-02-10T12:00:00",
    kind="order_fulfilled",
    *,
    customer="c1",
    session="s1",
    **details,
):
    """Build an event record. ``details`` can set email, channel, campaign and any order field."""
    customer_fields = {
        "customer_id": customer,
        "email": details.pop("email", "ann@shop.test"),
        "first_name": "Ann",
    }
    session_fields = {
        "channel": details.pop("channel", "Email"),
        "campaign": details.pop("campaign", None),
    }
    return {
        "event_id": event_id,
        "session_id": session,
        "event_timestamp": at.isoformat() if isinstance(at, datetime) else at,
        "event_type": kind,
        "customer": customer_fields,
        "order": {
            "order_id": f"o-{event_id}",
            "total_amount": 10.0,
            "tax": 1.0,
            "shipping": 2.0,
            **details,
        },
        "session": session_fields,
    }


def serialize_record(record) -> str | None:
    return json.dumps(record) if isinstance(record, dict) else record


def build_raw_rows(records, loaded_at=datetime(2026, 2, 10, 13)) -> list[tuple]:
    source_file = f"raw-events/{loaded_at:%Y/%m/%d/%H}/made-up.json.gz"
    return [
        (serialize_record(record), source_file, row_number, loaded_at)
        for row_number, record in enumerate(records, 1)
    ]


def raw(spark, records, loaded_at=datetime(2026, 2, 10, 13)):
    return create_df(spark, build_raw_rows(records, loaded_at), staging.RAW_SCHEMA)


def create_staged_df(spark, records):
    return staging.deduplicate_events(
        staging.filter_valid_deliveries(staging.parse(raw(spark, records)))
    )


def gzip_records(*records) -> bytes:
    return gzip.compress(
        "".join(f"{serialize_record(record)}\n" for record in records).encode()
    )


def write_landing_file(landing, source_file: str, content: bytes) -> None:
    path = Path(landing.root, source_file)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def write_extract(extract_dir: Path, **tables) -> str:
    """Write an extract as Parquet files. Omitted tables are written empty."""
    for name, schema_ddl in TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema_ddl),
            extract_dir / f"{name}.parquet",
        )
    return str(extract_dir)


CUSTOMERS = (
    ["cust_guest"] * 20
    + [f"cust_{i}" for i in range(36)]
    + ["CUST_1", "cust_1 ", "", "cüst😀"]
)
EMAILS = [None, "", "  ", "É@x.test", "é@x.test"] + [
    f"{pad}{name}@x.test" for pad in ("", " ") for name in "aAbBc"
]
CHANNELS = [None, None, "", "Email", "email", "Search", "Search ", "Ａ", "😀"]
EVENT_TYPES = ["order_fulfilled"] * 5 + [
    "ORDER_FULFILLED",
    None,
    7,
    "cart_abandon",
    "order_cancelled",
]
EVENT_TYPES += [
    "product_view",
    "cart_add",
    "checkout_start",
    "order_create",
    "order_paid",
] * 2
MALFORMED_RECORDS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    "{'event_id': 'e'}",
    '{"event_id": NaN}',
    "{",
]


def _generate_timestamp(rng: random.Random) -> datetime:
    """Generate a timestamp biased toward run and check boundaries, with frequent ties."""
    boundaries = [
        datetime(2026, 1, 1),
        datetime(2026, 1, 30),
        datetime(2026, 2, 1),
        datetime(2026, 3, 1),
    ]
    outliers = [
        datetime(2025, 1, 1),
        datetime(2025, 3, 9, 2, 30),
        EPOCH - timedelta(seconds=1),
        datetime(2025, 12, 1),
    ]
    base = rng.choice(outliers if rng.random() < 0.06 else boundaries)
    days = rng.choice([0, 0, 0, *range(-14, 2)])
    seconds = rng.choice([0, 0, 0, 0.9, 2.1, 3600])
    return base + timedelta(days=days, seconds=seconds)


def _generate_record(rng: random.Random, at: datetime) -> str | None:
    choice = rng.choice

    def with_noise(default, *edge_cases):
        return default if rng.random() < 0.96 else choice(edge_cases)

    def generate_amount():
        return with_noise(
            choice(
                [0, 4.25, 19.99, 250, 500, -3.5, "12.5", "-12.5", None, 2e7, 0.0001]
            ),
            "n/a",
            "",
            True,
            [1],
        )

    def generate_line_item():
        product_id = choice([None, 17, "", *(f"p{i}" for i in range(7))])
        quantity = choice([1, 1, 2, 2.5, -2.5, 0.4, "3", "1.5", None, "many"])
        price = choice([5, 7.25, "1.5", None, 0, "free"])
        well_formed_item = item(
            product_id, price, quantity, choice([None, "", "Home", "home", "Toys"])
        )
        return with_noise(
            well_formed_item, None, 3, "line", [], {"product": "p1", "quantity": 2}, {}
        )

    timestamp_str = at.isoformat(choice("T ")) + choice(["", "Z", "+09:00", "-05:30"])
    customer = choice(CUSTOMERS)
    record = {
        "event_id": with_noise(f"e{rng.randrange(900)}", None, "", 5, True),
        "session_id": with_noise(
            choice(["crawler", f"s{rng.randrange(30)}", f"s{rng.randrange(300)}"]),
            None,
            "",
            1,
        ),
        "event_timestamp": with_noise(
            timestamp_str,
            None,
            "",
            "2026-02-30T10:00:00",
            "2026-01-05",
            "2026-01-05T24:00:00",
            17,
        ),
        "event_type": choice(EVENT_TYPES),
        "customer": with_noise(
            {
                "customer_id": with_noise(customer, None, 12),
                "email": with_noise(f"{customer}@x.test", *EMAILS),
                "first_name": with_noise("Zoë", None, "", "[x"),
                "last_name": with_noise("Ng", None),
                "country": with_noise("DE", None, "de"),
            },
            *(None, "someone", [1]),
        ),
        "order": with_noise(
            {
                "order_id": with_noise(f"o{rng.randrange(200)}", None, None, ""),
                "total_amount": generate_amount(),
                "tax": with_noise(1.5, generate_amount(), None),
                "shipping": with_noise(2, generate_amount(), None),
                "items": with_noise(
                    [generate_line_item() for _ in range(rng.randrange(5))],
                    None,
                    item(),
                    json.dumps([item()]),
                    4,
                ),
            },
            *(None, "none", []),
        ),
        "session": with_noise(
            {
                "channel": choice(CHANNELS),
                "device": choice([None, "Mobile"]),
                "campaign": choice(CHANNELS),
            },
            0,
        ),
    }
    text = json.dumps(
        record,
        ensure_ascii=choice([True, False]),
        separators=choice([(",", ":"), (" , ", " : ")]),
    )
    return with_noise(
        text,
        text.replace('"event_id"', '"Event_Id"'),
        text.replace('"order"', '"ORDER"'),
        f"[{text}]",
    )


def _generate_raw_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for row_number in range(1, 1500):
        event_time = _generate_timestamp(rng)
        delay = timedelta(
            hours=rng.choice([-2, 0, 1, 1, 5, 24, 72, 73, 700]),
            seconds=rng.choice([0, 0, 0.5]),
        )
        text = _generate_record(rng, event_time)
        if rng.random() < 0.03:
            text = rng.choice(
                [
                    *MALFORMED_RECORDS,
                    text[:-9],
                    text + text,
                    text + " x",
                    text + "]",
                    f"{text},{text}",
                ]
            )
        loaded_at = max(event_time + delay, datetime(2025, 12, 1))
        rows.append(
            (
                text,
                f"raw-events/{loaded_at:%Y/%m/%d/%H}/{rng.choice('abB')}.json.gz",
                row_number,
                loaded_at,
            )
        )
    return rows


def _generate_landing_files(rng: random.Random, loaded_file: str) -> list[tuple]:
    def generate_records(count: int) -> list[str]:
        return [
            _generate_record(rng, _generate_timestamp(rng) + timedelta(days=9))
            for _ in range(count)
        ]

    first, second, third = (record.encode() for record in generate_records(3))
    future_event = event("e-far", "2036-03-02T00:00:00")
    mixed_case_record = (
        '{"EVENT_ID":"a","event_ID":null,"Event_Type":[1],"ſession_id":1}'
    )
    contents = {
        loaded_file: gzip_records(*generate_records(3)),
        "raw-events/2026/03/02/10/large.json.gz": gzip_records(*generate_records(200)),
        "raw-events/2026/03/02/10/with space+plus%20é.json.gz": gzip_records(
            *generate_records(30)
        ),
        "raw-events/2026/03/02/11/corrected.json.gz": gzip_records(
            future_event, event("e-far", "2026-03-02T00:00:00")
        ),
        "raw-events/2026/03/03/00/line-ends.json.gz": gzip.compress(
            b"\n \t\r\n%b\r%b\r\n\n%b" % (first, second, third)
        ),
        "raw-events/2026/03/03/00/bytes.json.gz": gzip.compress(
            b'{"customer":{"first_name":"a\xc9b\xff\xe2\x82"}}'
        ),
        "raw-events/2026/03/03/01/values.json.gz": gzip_records(
            "null", "7", '"text"', "[1, 2]", "{}", "{}"
        ),
        "raw-events/2026/03/03/01/cases.json.gz": gzip_records(mixed_case_record),
        "raw-events/2026/03/04/00/empty.json.gz": gzip_records(),
        "raw-events/2026/03/04/00/blank.json.gz": gzip_records("", "  "),
        "raw-events/2026/03/04/01/cut.json.gz": gzip_records(
            *generate_records(2), "", '{"event_id": "e', "oops"
        ),
        "raw-events/2026/03/04/01/glued.json.gz": gzip_records("{}{}"),
        "raw-events/2026/03/04/01/form-feed.json.gz": gzip_records("{}", "\f"),
        "raw-events/2026/02/30/00/no-such-day.json.gz": gzip_records(
            *generate_records(2)
        ),
        "raw-events/replay/day=1/[again].json.gz": gzip_records(*generate_records(2)),
        "top.json.gz": gzip_records(*generate_records(1)),
    }
    return [
        (name, datetime(2026, 3, 8, 2, minute, 7, 900_000), contents[name])
        for minute, name in enumerate(contents)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate extract tables from low-cardinality values, so ties, duplicates, corrections and nulls are common."""
    rng = random.Random(seed)
    choice = rng.choice
    export_times = [datetime(2026, 2, 1), datetime(2026, 3, 1)]
    order_dates = [
        None,
        date(2025, 12, 31),
        *(date(2026, 1, day) for day in (1, 14, 15, 16)),
        date(2026, 2, 9),
    ]
    customer_ids = CUSTOMERS + [f"new_{i}" for i in range(15)]
    lookup_keys = [
        *customer_ids,
        *(f"o{i}" for i in range(60)),
        "O1",
        "2026-02-01",
        "2026-01-30",
        "2020-01-01",
    ]
    lookup_keys += [
        "2026-02-30",
        "2026-2-1",
        " 2026-02-01",
        "2026-02-01\n",
        "2026-02-01T00:00:00",
    ]

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 8)

    def generate_request_time() -> datetime:
        return datetime(2026, 3, 1) + timedelta(seconds=rng.randrange(20))

    def generate_source_order() -> tuple:
        order_id = f"b{rng.randrange(30)}"
        return (
            order_id,
            None,
            choice(order_dates),
            "paid",
            "EUR",
            choice([None, 5.0]),
            1.0,
            0.0,
            choice(export_times),
        )

    def generate_customer_request(request_id: int) -> tuple:
        methods = ["POST", "POST", "PUT", "PUT", "DELETE", "put", "PATCH"]
        return (
            request_id,
            generate_request_time(),
            choice(methods),
            choice(customer_ids),
            choice([None, f"N{request_id}"]),
            choice(EMAILS),
            "FR",
        )

    raw_events = _generate_raw_rows(rng)
    return {
        "raw_events": raw_events,
        "landing_files": _generate_landing_files(rng, loaded_file=raw_events[0][1]),
        "source_customers": with_duplicates(
            [
                (
                    choice(customer_ids),
                    choice(EMAILS),
                    choice([None, "Al"]),
                    "",
                    " de",
                    choice(export_times),
                )
                for _ in range(24)
            ]
        ),
        "source_orders": with_duplicates([generate_source_order() for _ in range(60)]),
        "customer_requests": with_duplicates(
            [generate_customer_request(i) for i in range(260)]
        ),
        "lookup_requests": with_duplicates(
            [
                (
                    i,
                    generate_request_time(),
                    choice(["orders", "customers", "sales", "Sales"]),
                    choice(lookup_keys),
                )
                for i in range(1500)
            ]
        ),
    }
