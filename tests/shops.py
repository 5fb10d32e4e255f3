"""Generators and writers for test shop exports. All customers, text and data quality issues are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from buyerlens.tables import ORDER_UPDATES, TABLES

ShopData = dict[str, list[tuple]]

_TIMESTAMP_TYPE = pa.timestamp("us")
_SCHEMAS = {
    spec.name: pa.schema(dict.fromkeys(spec.columns, pa.string())) for spec in TABLES
} | {
    ORDER_UPDATES.name: pa.schema(
        dict.fromkeys(ORDER_UPDATES.columns, pa.string())
        | {"received_at": _TIMESTAMP_TYPE}
    ),
    "landing_files": pa.schema(
        {
            "file_id": pa.int64(),
            "drop_id": pa.int64(),
            "source_table": pa.string(),
            "landed_at": _TIMESTAMP_TYPE,
            "csv_text": pa.string(),
        }
    ),
}


def write_parquet_exports(folder: Path, shop: ShopData) -> str:
    """Write a shop's tables as Parquet. Short rows are padded with nulls, and missing tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in _SCHEMAS.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in shop.get(name, [])], schema
        )
        pq.write_table(
            table,
            folder / f"{name if name == 'landing_files' else 'raw_' + name}.parquet",
        )
    return str(folder)


def csv_text(header, records, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **({"lineterminator": "\n"} | dialect)).writerows(
        [header, *records]
    )
    return buffer.getvalue()


def write_csv_exports(folder: Path, shop: ShopData) -> str:
    folder.mkdir(exist_ok=True)
    for spec in TABLES:
        (folder / f"{spec.name}.csv").write_bytes(
            csv_text(spec.columns, shop[spec.name]).encode()
        )
    return str(folder)


def make_small_shop() -> ShopData:
    """Build a shop with twelve orders from eight unique customers, small enough to compute every feature by hand."""
    sao_paulo = ("01001", "Sao Paulo", "sp")
    rio = ("20010", "rio", "RJ")
    campinas = ("13010", "campinas", "SP")
    orders = [
        (
            "A",
            sao_paulo,
            "delivered",
            "01-10 10:00",
            [(40, 5), (50, 5)],
            [("credit_card", 3, 80), ("voucher", 1, 20)],
        ),
        ("A", sao_paulo, "delivered", "03-01 10:00", [(45, 5)], [("boleto", 1, 50)]),
        ("A", rio, "shipped", "06-30 00:10", [(25, 5)], [("debit_card", 1, 30)]),
        (
            "B",
            sao_paulo,
            "delivered",
            "06-29 23:50",
            [(280, 20)],
            [("credit_card", 10, 300)],
        ),
        (
            "C",
            ("30110", "belo horizonte", "MG"),
            "delivered",
            "06-20 10:00",
            [(18, 2)],
            [("boleto", 1, 20)],
        ),
        (
            "D",
            campinas,
            "delivered",
            "02-01 10:00",
            [(90, 10)],
            [("credit_card", 2, 100)],
        ),
        ("D", campinas, "delivered", "05-31 10:00", [(135, 15)], [("other", 1, 150)]),
        ("E", rio, "invoiced", "04-30 10:00", [(30, 10)], []),
        (
            "F",
            ("80010", "curitiba", "PR"),
            "created",
            "03-31 10:00",
            [],
            [("boleto", 1, 60)],
        ),
        (
            "G",
            ("40010", "salvador", "BA"),
            "delivered",
            "01-31 10:00",
            [(0, 0)],
            [("voucher", 1, 0)],
        ),
        (
            "H",
            sao_paulo,
            " CANCELED ",
            "07-15 10:00",
            [(900, 99)],
            [("credit_card", 1, 999)],
        ),
        ("H", sao_paulo, None, "07-20 10:00", [], []),
    ]
    shop = {spec.name: [] for spec in TABLES}
    for index, (person_id, address, status, purchased_at, items, payments) in enumerate(
        orders, start=1
    ):
        order_id, customer_id = f"o{index}", f"c{index}"
        shop["customers"].append((customer_id, person_id, *address))
        shop["orders"].append(
            (order_id, customer_id, status, f"2018-{purchased_at}:00")
        )
        shop["order_items"] += [
            (order_id, str(n), "p", "s", None, *map(str, item))
            for n, item in enumerate(items, start=1)
        ]
        shop["order_payments"] += [
            (order_id, str(n), *map(str, payment))
            for n, payment in enumerate(payments, start=1)
        ]
    shop["order_reviews"] = [
        ("r1", "o1", "5", None, "ótimo"),
        ("r1", "o2", "5", None, "ótimo"),
        ("r2", "o3", "1", "a title is no comment", None),
        ("r3", "o4", "4", None, "  "),
        ("r4", "o6", "2", None, "ruim"),
        ("r5", "o7", "3", None, 'a,"b"\nc'),
        ("r6", "o11", "1", None, "x"),
    ]
    return shop


def make_extreme_value_shop() -> ShopData:
    """Extend the small shop with boundary numbers and timestamps, control characters and a very long comment."""
    shop = make_small_shop()
    shop["customers"] += [
        ("x\x00", "X\x00", "0", "c\x00\r", 'z"z'),
        ("y", "Y", "\ufeff", "#", "\\"),
    ]
    shop["orders"] += [
        (
            "x1",
            "x\x00",
            "delivered",
            "2018-03-01",
            None,
            "1582-10-10",
            "9999-12-01 23:59:59.999999",
            "0001-01-01",
        ),
        (
            "x2",
            "y",
            "delivered",
            "2015-03-01",
            "0001-01-01",
            None,
            "2015-03-02",
            "9999-12-31",
        ),
        ("x3", "y", "shipped", None),
    ]
    shop["order_items"] += [
        ("x1", "2147483647", "p", "s", "9999-12-31", "999999999999999", "0.000001"),
        ("x1", "-2147483648", "q", "s", None, "1234567890123.45", "9999999999999.99"),
        ("x2", "0", "q", "t", None, "0.000001", "999999999.999999"),
    ]
    shop["order_payments"] += [
        ("x1", "1", "voucher", "2147483647", "9999999999999.99"),
        ("x1", "2", "boleto", "2147483647", "-9999999999999.98"),
        ("x2", "1", "boleto", "-2147483648", "999999999999999"),
    ]
    shop["order_reviews"] += [
        ("r", "x1", "1", None, "\x00", "0001-01-08", "9999-12-01"),
        ("r", "x2", "5", None, "a" * 300_000, "9999-12-31", "0001-01-08"),
    ]
    return shop


def make_dirty_skewed_shop(seed: int = 7, order_count: int = 420) -> ShopData:
    """Build a shop with ties, nulls, conflicting duplicates and malformed values. Hot keys hold a third of the rows."""
    rng = random.Random(seed)

    def pick(*options):
        return rng.choice(options)

    def make_skewed_key(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def make_timestamp(base_time: datetime, max_offset_days: int) -> str:
        timestamp = base_time + timedelta(
            days=rng.randint(min(max_offset_days, 0), abs(max_offset_days))
        )
        canonical = f"{timestamp:%Y-%m-%d %H:%M:%S}"
        edge_cases = (
            canonical[:10],
            f"{timestamp:%Y-%m-%dT%H:%M:%S}-03:00",
            f"{canonical}.25",
            f"{canonical}Z",
            "2023-02-30 00:00:00",
            "soon",
        )
        return canonical if rng.random() < 0.85 else pick(*edge_cases)

    def make_amount() -> str:
        return pick(
            "10.00",
            "10.00",
            "1.00",
            "1.01",
            "0",
            "-25.50",
            "0.005",
            "1e2",
            "12,50",
            "NaN",
            f"{rng.random() * 300:.2f}",
        )

    def make_order(index: int) -> tuple:
        # No purchases fall in March or April, and many share a timestamp or are exactly 30 minutes apart.
        purchased_at = datetime(
            2023,
            pick(1, 2, 5, 6, 12),
            pick(2, 3, 9, 28),
            pick(0, 23),
            pick(0, 0, 29, 30, 59),
        )
        status = pick(
            *["delivered"] * 8,
            "Shipped",
            "CANCELED",
            "unavailable",
            "cancelled",
            "delivered\t",
        )
        lifecycle_times = (
            make_timestamp(purchased_at, -1),
            make_timestamp(purchased_at, 3),
            make_timestamp(purchased_at, -12),
            make_timestamp(purchased_at, 10),
        )
        return (
            f"o{index}",
            make_skewed_key("c", 260),
            status,
            make_timestamp(purchased_at, 0),
            *lifecycle_times,
        )

    def make_customer(index: int) -> tuple:
        person_id = (
            pick(
                make_skewed_key("u", 90),
                f"U{rng.randrange(40)}",
                f"é{rng.randrange(9)}",
                "😀",
                "～",
            )
            if index
            else "u0"
        )
        return (
            f"c{index}",
            person_id,
            pick("01001", "02002"),
            pick("São Um", 'dois, "x"'),
            pick("aa", "AA", "bb", "\tCC"),
        )

    def make_item() -> tuple:
        order_item_id = pick(
            str(rng.randint(1, 400)), str(rng.randint(1, 4)), "+1", "2.7", "x"
        )
        return (
            make_skewed_key("o", order_count + 9),
            order_item_id,
            make_skewed_key("p", 14),
            make_skewed_key("s", 9),
            make_timestamp(datetime(2023, 5, 1), 60),
            make_amount(),
            make_amount(),
        )

    def make_payment() -> tuple:
        payment_type = pick(
            "credit_card",
            "Credit_Card",
            "boleto",
            "voucher",
            "debit_card",
            "store_credit",
        )
        return (
            make_skewed_key("o", order_count + 9),
            pick("1", "01", "2", str(rng.randint(1, 99))),
            payment_type,
            pick("1", "3", "0", "1e2"),
            make_amount(),
        )

    def make_review() -> tuple:
        requested_at = datetime(2023, pick(1, 6, 12), 4)
        message = pick(
            None,
            "Não veio",
            'na\u0303o gostei, "ruim"\r\nmesmo',
            "ótimo 👍",
            "\n",
            "null",
            "bom\\",
        )
        return (
            make_skewed_key("r", 300),
            make_skewed_key("o", order_count + 9),
            pick(*"1234556", "4.7", "x"),
            None,
            message,
            make_timestamp(requested_at, 2),
            make_timestamp(requested_at, 20),
        )

    def make_order_update() -> tuple:
        exported_at = datetime(2024, 1, 1) + timedelta(hours=rng.randrange(60))
        arrival_delay = timedelta(minutes=pick(5, 24 * 60, 24 * 60 + 1))
        return (
            make_skewed_key("o", order_count + 20),
            *make_order(0)[1:],
            make_timestamp(exported_at, 0),
            exported_at + arrival_delay,
        )

    def inject_noise(records: list[tuple]) -> list[tuple]:
        def maybe_corrupt(value):
            should_corrupt = isinstance(value, str) and rng.random() < 0.05
            return (
                pick(None, "", "  ", f" {value} ", f"{value}  ")
                if should_corrupt
                else value
            )

        records = [
            tuple(map(maybe_corrupt, record))
            for record in records + rng.choices(records, k=len(records) // 8)
        ]
        return rng.sample(records, len(records))

    def make_indices_with_duplicates(count: int) -> list[int]:
        return [*range(1, count), *rng.choices(range(1, count), k=60)]

    shop = {
        "customers": inject_noise(
            [make_customer(index) for index in make_indices_with_duplicates(250)]
        )
        + [make_customer(0)],
        "orders": inject_noise(
            [make_order(index) for index in make_indices_with_duplicates(order_count)]
        ),
        "order_items": inject_noise([make_item() for _ in range(order_count * 5)]),
        "order_payments": inject_noise(
            [make_payment() for _ in range(order_count * 2)]
        ),
        "order_reviews": inject_noise([make_review() for _ in range(order_count * 2)]),
        "order_updates": inject_noise(
            [make_order_update() for _ in range(order_count // 2)]
        ),
    }
    hot_key_order = (
        "o0",
        "c0",
        "delivered",
        "2023-05-02 00:00:00",
        None,
        "2023-06-01",
        "2023-06-03",
    )
    shop["orders"] += [hot_key_order] * (order_count // 2)
    shop["landing_files"] = _make_landing_files(shop, rng)
    return shop


def _make_landing_files(shop: ShopData, rng: random.Random) -> list[tuple]:
    """Sample the exports as CSV, with missing, duplicate or empty files, schema drift, ragged rows and mixed dialects."""
    files = [(0, 99, "products", datetime(2024, 1, 1), "a,b\n1,2\n")]
    for drop_id in range(12):
        for spec in TABLES:
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 2])):
                columns = list(spec.columns)
                header = rng.choice(
                    [
                        columns,
                        columns,
                        columns,
                        columns[::-1],
                        columns[:-1],
                        columns[1:],
                        ["sales.channel", *columns],
                    ]
                )
                records = []
                for row in rng.sample(shop[spec.name], rng.choice([0, 3, 9, 9, 9, 20])):
                    values = [
                        (dict(zip(columns, row)).get(name) or "").replace("\r", "")
                        for name in header
                    ]
                    records.append(
                        rng.choice(
                            [values] * 6 + [values[:2], [*values, "surplus"], []]
                        )
                    )
                dialect = {
                    "lineterminator": rng.choice(["\n", "\r\n"]),
                    "quoting": rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
                }
                text = csv_text(header, records, **dialect)
                text = rng.choice(
                    [text] * 9 + ["\ufeff" + text, "\n" + text, text.rstrip("\r\n"), ""]
                )
                files.append(
                    (
                        len(files),
                        drop_id,
                        spec.name,
                        datetime(2024, 1, 1 + drop_id),
                        text,
                    )
                )
    return files
