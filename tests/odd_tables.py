"""Generate small input tables with ties, skewed keys, boundary values and malformed text.

All data is synthetic, and much of it is intentionally corrupted.
"""

import datetime
import json
import math
import random

from orderloom.schema import HEADER, ORDER_COLUMNS, TEXT_COLUMNS

_FIRST_DAY = datetime.datetime(2023, 5, 1)

# U+FF5E sorts before U+1F600 by code point, but after it in UTF-16.
_NAMES = [
    "Kettle",
    "kettle",
    "Kettle ",
    'The "Big" Pan',
    "Pots, set",
    "Cafe\u0301",
    "Café",
    "\uff5e",
    "\U0001f600",
]
_NAMES += ["back\\slash", "#hash", "None", '"', "straße lamp", "long " * 800 + "name"]
_CATEGORIES = ["Kitchen", "Garden", "kitchen", 'Toys "R"', "\ufeffBooks", "null"]
_PLACES = [
    ("Eastwick", "North"),
    ("Eastwick", "South"),
    ("Westby", "North"),
    ("Zürn", "Öst"),
    ("Ash", "South"),
]
_STATUSES = ["Delivered"] * 4 + [
    "Shipped",
    "Processing",
    "Cancelled",
    "Returned",
    "Returned",
    "delivered",
]

_INVALID_DATES = [
    "2024/03/15",
    "2024-03-15T00:00:00",
    "2023-02-29",
    "0000-01-01",
    "2024-3-5",
    "?",
]
_EDGE_CASE_VALUES = {
    "date": [*_INVALID_DATES, "0001-01-01", "1582-10-10"],
    "quantity": [None, 0, -1, 10**7, 2**62],
    "unit_price": [
        None,
        0.0,
        -5.0,
        1e10,
        9999999999.5,
        math.nan,
        math.inf,
        1e-5,
        2.5e-7,
        2.675,
        0.00015,
        4000.0,
    ],
    "discount": [None, -0.0, -0.1, 1.0, 1.0000001, math.nan, 0.00005, 0.33335],
    "rating": [0.0, 1.0, 5.0, 5.00001, math.nan, -math.inf],
    "product_id": ["UNLISTED", "p1"],
    "city": ["Nowhere", " Ash", "two\nlines", "return\r"],
    "state": ["Elsewhere", "__HIVE_DEFAULT_PARTITION__"],
}
_EDGE_CASE_NUMBERS = [
    "",
    *"two 2.0 +3 $18.50 7.5d 1.25e2 1e999 nan 10% None .5 5. 1_0 -0".split(),
]
_PADDING = [" ", "  ", "\t", "\u00a0", "\u2003 ", "\x1f", "\u200b", "\x00"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return rows for all seven input tables, keyed by table name."""
    rng = random.Random(seed)
    records = _random_records(rng)
    export_lines = [
        _random_line(rng, _random_order(rng, index)) for index in range(500)
    ]
    partner_orders = (
        {**_random_order(rng, index), "product_id": f"P{rng.randrange(14):04d}"}
        for index in range(150)
    )
    return {
        "order_records": records,
        "order_updates": _random_updates(rng, records),
        "export_lines": _random_archive(rng, export_lines),
        "catalog_lines": _random_archive(
            rng,
            [_random_line(rng, order) for order in partner_orders] + export_lines[:20],
        ),
        "catalog_pages": [_random_page(rng, page_id) for page_id in range(60)],
        "product_list": [
            {**_make_product(index), "list_price": 10.0} for index in range(2, 22)
        ],
        "city_list": [{"city": city, "state": state} for city, state in _PLACES],
    }


def _make_product(index: int) -> dict:
    name = _NAMES[index % len(_NAMES)]
    category = _CATEGORIES[index % len(_CATEGORIES)]
    return {"product_id": f"P{index}", "product_name": name, "category": category}


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    """Return a timestamp on a coarse grid so that ties and exact 30-minute gaps are common."""
    day_offset = rng.choice([0, 61, 245, 427, 611]) + rng.choice(
        [-29, -28, -7, -1, 0, 0, 0, 1, 6, 27]
    )
    return _FIRST_DAY + datetime.timedelta(
        days=day_offset, minutes=15 * rng.randrange(12)
    )


def _random_order(rng: random.Random, index: int) -> dict:
    city, state = rng.choice(_PLACES)
    customer = 0 if rng.random() < 1 / 3 else rng.randrange(1, 60)
    order = {
        "transaction_id": "TXN0" if rng.random() < 0.1 else f"TXN{index}",
        "date": _random_timestamp(rng).date().isoformat(),
        "customer_id": f"CUST{customer}",
        **_make_product(
            3 * (customer % 6) + rng.randrange(3) if customer else rng.randrange(20)
        ),
        "quantity": rng.randint(1, 3),
        "unit_price": rng.choice([10.0, 20.0, 250.0]),
        "discount": rng.choice([0.0, 0.0, 0.5]),
        "payment_method": rng.choice(["Card", "card", "Voucher"]),
        "city": city,
        "state": state,
        "order_status": rng.choice(_STATUSES),
        "rating": rng.choice([None, 2.5, 4.0]),
    }
    while rng.random() < 0.3:
        column = rng.choice(list(_EDGE_CASE_VALUES))
        order[column] = rng.choice(_EDGE_CASE_VALUES[column])
    if rng.random() < 0.05:
        order[rng.choice(TEXT_COLUMNS)] = rng.choice([None, ""])
    if order["quantity"] == 2**62:
        order |= {"unit_price": 10.0, "discount": 0.0}
    return order


def _random_records(rng: random.Random) -> list[dict]:
    orders = [_random_order(rng, index) for index in range(700)]
    near_duplicates = [{**order, "rating": 3.0} for order in rng.sample(orders, 40)]
    orders += (
        near_duplicates
        + rng.choices(orders + near_duplicates, k=120)
        + [orders[1]] * 300
    )
    rng.shuffle(orders)
    return [
        {**order, "record_id": 3 * index - 50, "received_at": _random_timestamp(rng)}
        for index, order in enumerate(orders)
    ]


def _random_updates(rng: random.Random, records: list[dict]) -> list[dict]:
    updates = []
    for update_id in range(400):
        base = rng.choice(records)
        order = (
            _random_order(rng, 1000 + update_id // 3) if rng.random() < 0.2 else base
        )
        is_deleted = rng.random() < 0.15
        updated_order = {
            **order,
            "order_status": rng.choice(
                ["Cancelled", "Cancelled", "Shipped", "Delivered"]
            ),
        }
        updates.append(
            {
                **(
                    {"transaction_id": order["transaction_id"]}
                    if is_deleted and update_id % 2
                    else updated_order
                ),
                "update_id": update_id,
                "changed_at": base["received_at"]
                + datetime.timedelta(hours=rng.choice([-1, 0, 5, 48, 48.001, 900])),
                "is_deleted": is_deleted,
            }
        )
    return updates + rng.choices(updates, k=30)


def _random_line(rng: random.Random, order: dict) -> str:
    texts = {
        name: "" if order[name] is None else " ".join(str(order[name]).splitlines())
        for name in ORDER_COLUMNS
    }
    if rng.random() < 0.15:
        texts[rng.choice(["quantity", "unit_price", "discount", "rating"])] = (
            rng.choice(_EDGE_CASE_NUMBERS)
        )
    fields = [
        '"' + text.replace('"', '""') + '"' if {",", '"'} & set(text) else text
        for text in texts.values()
    ]
    line = ",".join(fields)
    malformed_lines = [
        "",
        line[: len(line) // 2],
        line + ",extra",
        '"' + line,
        HEADER,
        "\ufeff" + HEADER,
        ",".join(fields[:9]),
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.06 else line


def _add_random_padding(rng: random.Random, line: str) -> str:
    fields = line.split(",")
    index = rng.choice([0, -1, rng.randrange(len(fields))])
    fields[index] = rng.choice(_PADDING) + fields[index] + rng.choice(_PADDING)
    return ",".join(fields)


def _random_archive(rng: random.Random, lines: list[str]) -> list[dict]:
    lines = (
        lines
        + [
            _add_random_padding(rng, line)
            for line in rng.choices(lines, k=len(lines) // 4)
        ]
        + [lines[2]] * 200
    )
    landing_times = {f"day {index}.csv": _random_timestamp(rng) for index in range(12)}
    file_lines = [(name, HEADER) for name in landing_times] + [
        (rng.choice(list(landing_times)[1:]), line) for line in lines
    ]
    rng.shuffle(file_lines)
    return [
        {
            "line_id": line_id,
            "file_name": name,
            "line_no": line_id + 1,
            "landed_at": landing_times[name],
            "line": line,
        }
        for line_id, (name, line) in enumerate(file_lines)
    ]


def _random_page(rng: random.Random, page_id: int) -> dict:
    dirty_values = [None, "7", 7.5, True, [1], {"id": 3}, "", "n/a", " 12.5 "]
    products = []
    for _ in range(rng.randrange(8)):
        product = {
            "id": rng.choice([0, 1, 1, 1, *range(2, 12), 123456]),
            "title": rng.choice(_NAMES[:-1]),
            "category": rng.choice(["wall-art", "baker's", "3d PRINTS", "éclair À la"]),
            "price": rng.choice([10, 10.0, 20.0, 5.0, 2.675, "250", 9.995]),
            "rating": 4.5,
            "reviews": [{"id": 99, "price": 1}],
        }
        if rng.random() < 0.3:
            product[rng.choice(list(product))] = rng.choice(dirty_values)
        products.append(rng.choice(dirty_values) if rng.random() < 0.05 else product)
    body = json.dumps(
        {"total": 9, "products": products},
        indent=rng.choice([None, 1]),
        ensure_ascii=page_id % 2,
    )
    malformed_bodies = [
        None,
        "",
        body[:-2],
        body + "}",
        body + body,
        f"[{body}]",
        "<html>",
        "{}",
        '{"products": {"id": 1}}',
    ]
    return {
        "page_id": page_id,
        "fetched_at": _random_timestamp(rng).replace(minute=0),
        "http_status": rng.choice([200] * 9 + [399, 400, None]),
        "body": malformed_bodies[page_id] if page_id < len(malformed_bodies) else body,
    }
