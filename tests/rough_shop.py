"""A small retail dataset of edge cases: nulls, ties, duplicates, extreme IDs and very large orders.

All names, emails and malformed CSV lines are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.schemas import (
    CANCELLED_ORDERS,
    ORDER_FEED,
    PRODUCT_FEED,
    REGION_OVERRIDES,
    SOURCE_TABLES,
)
from tillhouse.sources.delivery import CSV_LINES

INPUT_TABLES = {
    **{
        f"{prefix}_{table.name}": table
        for prefix in ("src", "next")
        for table in SOURCE_TABLES
    },
    **{
        table.name: table
        for table in (REGION_OVERRIDES, CSV_LINES, ORDER_FEED, PRODUCT_FEED)
    },
    CANCELLED_ORDERS.name: CANCELLED_ORDERS,
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(22,2)": pa.decimal128(22, 2),
}

_EXTREME_IDS = [-(2**63), 2**63 - 1]
_CUSTOMER_IDS = [*range(-8, 24), *_EXTREME_IDS]
_PRODUCT_IDS = [*_EXTREME_IDS, *range(-4, 150)]
_CUSTOMER_NAMES = [
    None,
    "",
    " Ada ",
    "ada",
    "Zoë",
    "Zoë",
    'O"Neil, J\\',
    "two\nlines",
    "\U0001f600",
]
_CUSTOMER_NAMES += [
    "～",
    "\U0001f600" * 100,
    "n" * 101,
    *(f"Person {n}" for n in range(8)),
]
_EMAILS = [
    None,
    "",
    "  ",
    "A@example.com",
    " a@example.com ",
    "Ä@example.com",
    "e" * 151,
]
_EMAILS += ["ä@example.com", *(f"user{n}@example.com" for n in range(25))]
_PRODUCT_NAMES = [
    None,
    "",
    "Desk MOUSE",
    "Keyboard Hub",
    "Speaker",
    " Headset ",
    "Earbuds\r\n2",
    "Desktop",
]
_PRODUCT_NAMES += [
    '27" HDD, ext\\',
    "ssd" * 67,
    "x" * 200,
    "Chubby Chair",
    "～",
    "\U0001f600 Storage",
]
_PRICES = [
    None,
    "0",
    "-5",
    "0.01",
    "999.99",
    "1000",
    "2999.50",
    "3000",
    "6000",
    "10000",
]
_QUANTITIES = [None, 0, -1, 1, 1, 1, 2, 3, 400]

_CSV_FILES = {
    ("customers", "customers.csv"): [
        "customer_id,name,email",
        "1, Ada ,a@example.com",
        '+2,"Lee, ""Bo""",A@example.com',
        '"3","",',
        "4,back\\slash,",
        "5,Twin,twin@example.com",
        "6,Twin,twin@example.com",
        "7,Again,again@example.com",
        "007,Again,other@example.com",
        "8,Shares with a repeated id,again@example.com",
        f"9,{'n' * 101},a@example.com",
        '10,in"side,x@example.com',
        '11,"closed"early,y@example.com',
        "9223372036854775808,Too big,",
        ",No id,",
        "customer_id,name,email",
        "   ",
        "",
    ],
    ("products", "products.csv"): [
        "product_id,name,price",
        "1,Mouse,10.005",
        "2,Hub,-0.005",
        "3,Desk,",
        "4,Largest,99999999.994",
        "5,Overflow,99999999.995",
        "6,Exponent,1e3",
        "7,Bare point,5.",
        '8,Comma,"1,000"',
        "9,Twice,1",
        "9,Twice,1",
        f"10,Many digits,0.{'3' * 60}",
    ],
    ("orders", "orders a+b%20.csv"): [
        "order_id,customer_id,order_date",
        "1,1,2024-02-29",
        "2,,1500-01-31",
        "3,99,",
        "4,1,2023-02-29",
        "5,1,2024-1-5",
        "6,1,0000-01-01",
        "7, 1,2024-01-01",
        "8,1",
    ],
    ("orders", "undated.csv"): [
        "order_id,customer_id",
        "20,1",
        "21,",
        "22,1,2024-01-01",
        '23,"1',
    ],
    ("order_items", "lines/1 a+b%20=?.csv"): [
        "order_id,product_id,quantity",
        *["1,1,2"] * 2,
        "1,3,",
        "2,2,-7",
        "20,1,+3",
        "order_id,product_id,quantity",
        "1,2,2147483648",
        "99,99,-2147483648",
        "1,,1",
        "١,1,1",
        " ",
        "",
    ],
    ("order_items", "001"): ["", "3,1,1", "x"],
    ("order_items", "header only.csv"): ["order_id,product_id,quantity"],
    ("suppliers", "suppliers.csv"): ["id", "not, of, any, interest"],
}


def tables(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    regions = [None, "North", "South", "East", "West", "west", " East", "Moon"]
    csv_lines = [
        (*file_key, line_no, text)
        for file_key, texts in _CSV_FILES.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    rng.shuffle(csv_lines)
    first_extract = _extract(rng, range(-5, 160))
    next_extract = _extract(rng, range(110, 200))
    return {
        **{f"src_{name}": records for name, records in first_extract.items()},
        **{
            f"next_{name}": _mix_in_unchanged_rows(
                rng, first_extract[name], next_extract[name]
            )
            for name in first_extract
        },
        "region_overrides": [
            (customer_id, rng.choice(regions)) for customer_id in range(-10, 20)
        ],
        "csv_lines": [(line_id, *line) for line_id, line in enumerate(csv_lines)],
        "order_feed": _generate_events(rng, 400, lambda: _random_order_event(rng)),
        "product_feed": _generate_events(
            rng, 80, lambda: _random_product(rng, _skewed_product_id(rng))
        ),
        "cancelled_orders": [
            _random_order(rng, rng.randrange(90, 220))[::2] for _ in range(40)
        ],
    }


def write(data_dir, rows_by_table):
    """Write all input tables as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, table in INPUT_TABLES.items():
        pq.write_table(
            arrow_table(table.types, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def arrow_table(column_types, records):
    schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in column_types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in records], schema
    )


def _extract(rng, order_ids):
    def sample_ids(ids):
        return [id_ for id_ in ids if rng.random() < 0.9]

    item_keys = [
        (order_id, _skewed_product_id(rng))
        for order_id in order_ids
        for _ in range(rng.randrange(6))
    ]
    for order_id, item_count in zip(rng.sample(order_ids, 3), (150, 90, 85)):
        item_keys += [
            (order_id, product_id)
            for product_id in rng.sample(_PRODUCT_IDS, item_count)
        ]
    return {
        "customers": [
            (c, rng.choice(_CUSTOMER_NAMES), rng.choice(_EMAILS))
            for c in sample_ids(_CUSTOMER_IDS)
        ],
        "products": [
            _random_product(rng, product_id) for product_id in sample_ids(_PRODUCT_IDS)
        ],
        "orders": [_random_order(rng, order_id) for order_id in sample_ids(order_ids)],
        "order_items": [(*item_key, rng.choice(_QUANTITIES)) for item_key in item_keys],
    }


def _mix_in_unchanged_rows(rng, old_rows, new_rows):
    """Return `new_rows`, substituting rows from `old_rows` for half of the IDs present in both."""
    shared_ids = sorted({row[0] for row in old_rows} & {row[0] for row in new_rows})
    unchanged_ids = set(rng.sample(shared_ids, len(shared_ids) // 2))
    return [row for row in old_rows if row[0] in unchanged_ids] + [
        row for row in new_rows if row[0] not in unchanged_ids
    ]


def _skewed_product_id(rng):
    return rng.choice(_PRODUCT_IDS[: rng.choice([3, 12, None])])


def _random_product(rng, product_id):
    price = rng.choice(_PRICES)
    return product_id, rng.choice(_PRODUCT_NAMES), price and Decimal(price)


def _random_order(rng, order_id):
    peak_date = date(2023, 11, 5) + timedelta(weeks=rng.randrange(14))
    random_date = date(
        rng.choice([2021, 2023, 2024]), rng.randint(1, 12), rng.randint(1, 28)
    )
    order_date = rng.choice([None, *[peak_date, random_date] * 6])
    return order_id, rng.choice([None, 999, *[1] * 12, *_CUSTOMER_IDS]), order_date


def _random_order_event(rng):
    return (
        *_random_order(rng, rng.randrange(140, 180)),
        _skewed_product_id(rng),
        rng.choice(_QUANTITIES),
    )


def _generate_events(rng, count, make_payload):
    """Generate out-of-order events with many tied timestamps and some duplicates."""
    start = datetime(2025, 3, 30, 1)
    events = [
        (event_id, start + timedelta(minutes=20 * rng.randrange(9)), *make_payload())
        for event_id in range(-3, count)
    ]
    events += rng.sample(events, count // 5)
    rng.shuffle(events)
    return events
