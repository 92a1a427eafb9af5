"""Builders for small marketplace test datasets. All people, places and texts are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from typing import Self

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartlens.sources.schemas import RAW_SCHEMAS

NAN = float("nan")
START = datetime(2023, 1, 1)

# Synthetic test values: deliberately malformed timestamps and edge-case strings.
INVALID_TIMESTAMPS = [
    "pending",
    "",
    "2023-02-30 10:15:00",
    "2023-03-01",
    "2023-03-01T10:15:00",
    "2023-03-01 10:15:00 ",
    "2023-03-01 24:00:00",
    "0000-01-01 00:00:00",
    None,
]
EDGE_CASE_STRINGS = [
    "",
    "  ",
    " padded ",
    "NA",
    "null",
    "#not a comment",
    'said "fine", then left',
    '"',
    "back\\slash\\",
    'slash before quote \\" inside',
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "tab\there",
    "ótimo 👍",
    "long " * 6000,
    None,
]
CITIES = [
    "São Vale",
    "sao vale",
    "SA\u0303O  VALE ",
    "Vale-d'Água",
    "vale-d'agua",
    "",
    "Ｚ",
    "😀",
]


def day(offset: float | None) -> str | None:
    """Return the timestamp `offset` days after `START` in the raw export format."""
    return (
        None
        if offset is None
        else f"{START + timedelta(days=offset):%Y-%m-%d %H:%M:%S}"
    )


class Shop:
    """Test data builder for the nine raw tables. Unspecified columns default to null."""

    def __init__(self) -> None:
        self.rows: dict[str, list[dict]] = {name: [] for name in RAW_SCHEMAS}

    def add(self, table: str, *values, copies: int = 1, **named_values) -> Self:
        """Add a row `copies` times, with leading columns passed by position and others by name."""
        self.rows[table] += [
            dict(zip(RAW_SCHEMAS[table].names, values)) | named_values
        ] * copies
        return self

    def order(
        self,
        order_id: str,
        person: str | None = "ana",
        bought: float | None = 0,
        delivered: float | None = 5,
        promised: float | None = 10,
        prices: tuple = (10.0,),
        scores: tuple = (),
        paid: float | None = None,
        status: str = "delivered",
        address: tuple = (None, None, None),
    ) -> Self:
        """Add an order with its customer, items, reviews and card payment. Times are day offsets."""
        timestamps = [day(bought), None, None, day(delivered), day(promised)]
        self.add("shop_orders", order_id, f"c-{order_id}", status, *timestamps)
        self.add("shop_customers", f"c-{order_id}", person, *address)
        for position, price in enumerate(prices, 1):
            self.add("order_items", order_id, position, price=price, freight_value=0.0)
        for position, score in enumerate(scores, 1):
            self.add("order_reviews", f"r{position}", order_id, score)
        if paid is not None:
            self.add("order_payments", order_id, 1, "credit_card", 1, paid)
        return self

    def save(self, source_dir: Path) -> str:
        """Write the tables as raw Parquet exports and return the source directory."""
        source_dir.mkdir(parents=True, exist_ok=True)
        for name, rows in self.rows.items():
            write_rows(source_dir / f"{name}.parquet", name, rows)
        return str(source_dir)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of a raw table as one Parquet file."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(RAW_SCHEMAS[table])), path
    )


def generate_dirty_shop(seed: int = 7, n_orders: int = 400) -> Shop:
    """Generate a marketplace dataset with a high rate of data quality issues.

    Includes nulls and NaN throughout, orphaned keys, ties, duplicates and short zip codes. For skew,
    one customer and one seller get a third of the rows, and a few orders have many items or reviews.
    """
    rng = random.Random(seed)
    shop = Shop()

    def maybe_corrupt(value, *replacements):
        return rng.choice(replacements or (None,)) if rng.random() < 0.12 else value

    def generate_timestamp(offset: float) -> str | None:
        return maybe_corrupt(day(offset), *INVALID_TIMESTAMPS)

    def generate_amount(max_amount: float) -> float | None:
        valid_amount = rng.choice([round(rng.uniform(1, max_amount), 2), 19.9])
        return maybe_corrupt(valid_amount, None, NAN, 0.0, max_amount * 50.0)

    def generate_copy_count() -> int:
        return maybe_corrupt(1, 2, 3)

    def generate_skewed_key(prefix: str, cardinality: int) -> str | None:
        return maybe_corrupt(
            f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"
        )

    def generate_address() -> list:
        zip_codes = ["01015", "1015", "20000", "30500", "7", "123456", "99999"]
        return [
            maybe_corrupt(rng.choice(options))
            for options in (zip_codes, CITIES, ["QA", "QB", "qa", ""])
        ]

    for name, english_name in [
        ("casa", "home"),
        ("lar", "home"),
        ("jogo", "games"),
        ("raro", "rare"),
    ]:
        shop.add("category_translation", name, english_name)
    for i in range(25):
        category = maybe_corrupt(
            rng.choice(["casa", "lar", "jogo", "som", "Unknown", f"kind{i}"])
        )
        counts = [maybe_corrupt(rng.randrange(1, 900)) for _ in range(3)]
        shop.add(
            "products",
            f"p{i}",
            category,
            *counts,
            *(generate_amount(90) for _ in range(4)),
        )
    for i in range(10):
        shop.add("sellers", f"s{i}", *generate_address())
    for _ in range(60):
        zip_code, city, state = generate_address()
        coordinates = [
            maybe_corrupt(round(rng.uniform(-30, 5), 4), None, NAN) for _ in range(2)
        ]
        if zip_code != "99999":
            shop.add(
                "geolocation",
                zip_code,
                *coordinates,
                city,
                state,
                copies=generate_copy_count(),
            )

    for i in range(n_orders):
        order_id = f"o{i}"
        purchase_day = rng.uniform(0, 500)
        purchase_day = maybe_corrupt(purchase_day + 62 * (purchase_day > 100), 200.5)
        transit_days = maybe_corrupt(rng.expovariate(1 / 10), -0.25, 2.5, 3.5, 70.0)
        estimated_day = int(purchase_day) + maybe_corrupt(14, 80)
        delivery_day = maybe_corrupt(
            purchase_day + transit_days,
            estimated_day,
            estimated_day - 5,
            estimated_day + 50,
        )
        offsets = [
            purchase_day,
            purchase_day + 0.1,
            purchase_day + rng.uniform(0, 5),
            delivery_day,
            estimated_day,
        ]
        timestamps = list(map(day if i < 3 else generate_timestamp, offsets))
        if i % 40 != 39:
            customer_id = maybe_corrupt(f"c{i}", None, "unknown", "c5")
            status = maybe_corrupt("delivered", "canceled", None)
            copy_count = 40 if i == 2 else generate_copy_count()
            shop.add(
                "shop_orders",
                order_id,
                customer_id,
                status,
                *timestamps,
                copies=copy_count,
            )
        shop.add(
            "shop_customers",
            f"c{i}",
            generate_skewed_key("u", n_orders),
            *generate_address(),
        )
        for position in range(150 if i == 0 else rng.choice([0, 1, 1, 1, 2, 4])):
            item = [
                generate_skewed_key("p", 28),
                generate_skewed_key("s", 12),
                generate_timestamp(purchase_day + 3),
                generate_amount(300),
                generate_amount(30),
            ]
            shop.add(
                "order_items",
                order_id,
                position + 1,
                *item,
                copies=generate_copy_count(),
            )
        for position in range(60 if i == 2 else rng.choice([0, 1, 1, 1, 2, 3])):
            payment_type = maybe_corrupt(
                rng.choice(["credit_card", "boleto", "voucher", ""])
            )
            payment = [
                payment_type,
                maybe_corrupt(rng.randrange(10)),
                generate_amount(400),
            ]
            shop.add(
                "order_payments",
                order_id,
                position + 1,
                *payment,
                copies=generate_copy_count(),
            )
        for position in range(120 if i == 1 else rng.choice([0, 1, 1, 1, 2])):
            texts = [rng.choice(EDGE_CASE_STRINGS) for _ in range(2)]
            review = [
                maybe_corrupt(rng.randint(1, 5)),
                *texts,
                generate_timestamp(delivery_day + 1),
                generate_timestamp(delivery_day + 2),
            ]
            shop.add(
                "order_reviews",
                f"r{position}",
                order_id,
                *review,
                copies=generate_copy_count(),
            )
    shop.order("latest-by-nobody", person=None, bought=600, delivered=601)

    for rows in shop.rows.values():
        rng.shuffle(rows)
    return shop
