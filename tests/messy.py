"""A small marketplace dataset with duplicate IDs throughout and many unparseable strings.

All values are synthetic, and the malformed ones are intentional.
"""

import datetime as dt
import random

from tests.support import utc

_INVALID_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "1,5",
    "1.5d",
    "0x1p3",
    "1_000",
    "１２",
    "\t5",
    "5\n",
    "-NaN",
]
_EDGE_CASE_NUMBERS = [
    " 7.25  ",
    "+3",
    "-4.5",
    "0",
    ".5",
    "6.",
    "1.2E+1",
    "2.005",
    "1e9",
]
_NON_FINITE = ["NaN", " nan", "inf", "-Infinity"]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2025-03-09",
    "2025-03-09T10:00:00Z",
    "2025-02-30 00:00:00",
    "2025-3-9 10:00:00",
    "2025-03-09 24:00:00",
    "2025-03-09 10:00:00.",
]
_CITIES = [
    "São  Lúcio",
    " SAO LUCIO",
    "Sa\N{COMBINING TILDE}o Lucio",
    "Val",
    "val ",
    " ",
    "",
    None,
]
_STATES = ["XA", "xa ", "XB", "", None]
_CATEGORIES = ["toys", "tools", "Toys", "unknown", "rare", "", None]
_SCORES = ["1", "2", "3", "4", "5", " 5 ", "0", "+3", "4.6", "99999999999", "", None]


def make_messy_tables(seed: int, non_finite: bool) -> dict[str, list[tuple]]:
    """Generate rows for every table. With ``non_finite``, some numbers are NaN or infinite."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_key(
        prefix: str, cardinality: int, missing_keys: tuple = (None, "")
    ) -> str | None:
        if rng.random() < 0.06:
            return choice(missing_keys)
        return f"{prefix}{0 if rng.random() < 0.1 else rng.randrange(cardinality)}"

    def make_number(max_value: int) -> str | None:
        if rng.random() < 0.25:
            return choice(
                _INVALID_NUMBERS
                + _EDGE_CASE_NUMBERS
                + (_NON_FINITE if non_finite else [])
            )
        return f"{rng.uniform(1, max_value):.2f}"

    def make_timestamp() -> dt.datetime:
        return utc(2025, 6, 1) + dt.timedelta(hours=6 * rng.randrange(900))

    def make_timestamp_str() -> str | None:
        text = f"{make_timestamp():%Y-%m-%d %H:%M:%S}"
        return choice(
            [
                text,
                text,
                text,
                f" {text}  ",
                f"{text}.123456789",
                choice(_INVALID_TIMESTAMPS),
            ]
        )

    def make_coordinate(centre: float) -> str | None:
        coordinate = f"{centre + rng.uniform(-0.3, 0.3):.12f}"
        return coordinate if rng.random() < 0.8 else make_number(200)

    def make_item(missing_keys: tuple = (None, "")) -> tuple:
        ids = (
            make_key("o", 45, missing_keys),
            choice(["1", "01", "2", "3", *missing_keys]),
            make_key("p", 12),
            make_key("s", 4),
        )
        return (*ids, make_number(90), make_number(20), make_timestamp_str())

    def make_product(missing_keys: tuple = (None, "")) -> tuple:
        return (make_key("p", 16, missing_keys), choice(_CATEGORIES), make_number(120))

    def make_change_feed(rows: list[tuple], num_key_columns: int) -> list[tuple]:
        changes = []
        for row in rows:
            op = choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
            payload = row[:num_key_columns] if op == "DELETE" else row
            for _ in range(choice([1, 1, 2])):
                changes += [
                    (rng.randrange(40), op, make_timestamp(), payload)
                ] * choice([1, 1, 1, 2])
        rng.shuffle(changes)
        return [
            (n, seq, op, changed_at, make_timestamp(), *payload)
            for n, (seq, op, changed_at, payload) in enumerate(changes)
        ]

    def make_stock_date() -> dt.date:
        return dt.date(2025, 4, 20) + dt.timedelta(
            days=choice([0, *range(45, 300, 16)])
        )

    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    def make_shipment() -> tuple:
        carrier = choice(["fast", "unknown", "", None])
        return (
            make_key("o", 60),
            carrier,
            maybe_null(make_timestamp()),
            maybe_null(make_timestamp()),
        )

    def make_rows_with_duplicates(count: int, make_row) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 10)

    statuses = ["delivered", "delivered", "shipped", "canceled", "Canceled", "", None]
    texts = ["Llegó roto.", "Muy bueno", "", "¡EXCELENTE!", None]
    return {
        "raw_orders": make_rows_with_duplicates(
            60,
            lambda: (
                make_key("o", 50),
                make_key("c", 25),
                choice(statuses),
                make_timestamp_str(),
            ),
        ),
        "raw_items": make_rows_with_duplicates(330, make_item),
        "raw_payments": make_rows_with_duplicates(
            60,
            lambda: (
                make_key("o", 50),
                choice(["card", "unknown", None]),
                make_number(90),
            ),
        ),
        "raw_products": make_rows_with_duplicates(22, make_product),
        "raw_customers": make_rows_with_duplicates(
            40,
            lambda: (
                make_key("c", 30),
                make_key("u", 40),
                make_key("z", 25),
                choice(_CITIES),
                choice(_STATES),
            ),
        ),
        "raw_geolocation": make_rows_with_duplicates(
            90,
            lambda: (
                make_key("z", 22),
                make_coordinate(-20),
                make_coordinate(-45),
                choice(_CITIES),
                choice(_STATES),
            ),
        ),
        "raw_reviews": make_rows_with_duplicates(
            80,
            lambda: (
                make_key("r", 60),
                make_key("o", 55),
                choice(_SCORES),
                choice(texts),
                choice(texts),
                make_timestamp_str(),
            ),
        ),
        "category_names": [
            ("toys", "games"),
            ("tools", "games"),
            ("unsold", "nothing"),
        ],
        "product_changes": make_change_feed(
            [make_product(missing_keys=("",)) for _ in range(18)], num_key_columns=1
        ),
        "item_changes": make_change_feed(
            [make_item(missing_keys=("",)) for _ in range(50)], num_key_columns=2
        ),
        "stock_levels": [
            (
                n,
                make_key("p", 14),
                maybe_null(make_stock_date()),
                maybe_null(rng.randint(-3, 5)),
                choice([0, 2, None]),
            )
            for n in rng.sample(range(1000), 150)
        ],
        "product_suppliers": make_rows_with_duplicates(
            16, lambda: (make_key("p", 14), 1, choice([None, 0, -1, 1, 7, 999]))
        ),
        "shipments": [(n, *make_shipment()) for n in range(70)],
    }
