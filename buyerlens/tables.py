"""The marketplace's exports: their columns, keys and the values they may hold."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum, auto

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# An order points to an address record (customer_id); several records can belong to one person.
PERSON = "customer_unique_id"
STATE = "customer_state"
ADDRESS = ("customer_city", STATE, "customer_zip_code_prefix")

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
PROMISED_AT = "order_estimated_delivery_date"
MESSAGE = "review_comment_message"
ANSWERED_AT = "review_answer_timestamp"

# The statuses an order may have, and those that keep it out of every feature.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)
EXCLUDED_STATUSES = ("canceled", "unavailable")

# The payment types that get a share feature of their own.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")

# Review scores run from 1 to 5; up to 2 they count as low.
SCORE_RANGE = (1, 5)
LOW_SCORE = 2


class Kind(Enum):
    """How the text of an exported column is read."""

    TEXT = auto()
    LOWER = auto()
    UPPER = auto()
    INTEGER = auto()
    AMOUNT = auto()
    TIME = auto()


_TYPES = {
    Kind.INTEGER: IntegerType(),
    Kind.AMOUNT: DoubleType(),
    Kind.TIME: TimestampType(),
}


@dataclass(frozen=True)
class TableSpec:
    """One export. The order of ``columns`` decides which of two rows with the same key is kept.

    A row is usable if its key has no null and every column in ``ranges`` lies within its bounds.
    """

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, Kind]
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    @property
    def attributes(self) -> list[str]:
        """The columns outside the key, in table order."""
        return [name for name in self.columns if name not in self.key]

    @property
    def raw_schema(self) -> StructType:
        """The schema of the export as delivered: all text."""
        return StructType([StructField(name, StringType()) for name in self.columns])

    @property
    def schema(self) -> StructType:
        """The schema of the cleaned table."""
        return StructType(
            [
                StructField(name, _TYPES.get(kind, StringType()))
                for name, kind in self.columns.items()
            ]
        )

    def columns_of(self, kind: Kind) -> list[str]:
        return [name for name, own_kind in self.columns.items() if own_kind is kind]

    def narrowed(self, *needed: str) -> TableSpec:
        """The key, and the other columns up to the last one that is needed or has a range.

        Later columns only break ties between rows that agree on all earlier ones. Cleaning the
        narrowed table therefore keeps the same values, without reading, parsing or shuffling the rest.
        """
        places = [
            self.attributes.index(name)
            for name in (*self.ranges, *needed)
            if name not in self.key
        ]
        cut = self.attributes[max(places, default=-1) + 1 :]
        return replace(
            self,
            columns={
                name: kind for name, kind in self.columns.items() if name not in cut
            },
        )


CUSTOMERS = TableSpec(
    name="customers",
    key=("customer_id",),
    columns={
        "customer_id": Kind.TEXT,
        PERSON: Kind.TEXT,
        "customer_zip_code_prefix": Kind.TEXT,
        "customer_city": Kind.LOWER,
        STATE: Kind.UPPER,
    },
)

ORDERS = TableSpec(
    name="orders",
    key=("order_id",),
    columns={
        "order_id": Kind.TEXT,
        "customer_id": Kind.TEXT,
        "order_status": Kind.LOWER,
        PURCHASED_AT: Kind.TIME,
        APPROVED_AT: Kind.TIME,
        SHIPPED_AT: Kind.TIME,
        DELIVERED_AT: Kind.TIME,
        PROMISED_AT: Kind.TIME,
    },
)

ITEMS = TableSpec(
    name="order_items",
    key=("order_id", "order_item_id"),
    columns={
        "order_id": Kind.TEXT,
        "order_item_id": Kind.INTEGER,
        "product_id": Kind.TEXT,
        "seller_id": Kind.TEXT,
        "shipping_limit_date": Kind.TIME,
        "price": Kind.AMOUNT,
        "freight_value": Kind.AMOUNT,
    },
)

PAYMENTS = TableSpec(
    name="order_payments",
    key=("order_id", "payment_sequential"),
    columns={
        "order_id": Kind.TEXT,
        "payment_sequential": Kind.INTEGER,
        "payment_type": Kind.TEXT,
        "payment_installments": Kind.INTEGER,
        "payment_value": Kind.AMOUNT,
    },
)

REVIEWS = TableSpec(
    name="order_reviews",
    key=("review_id", "order_id"),
    columns={
        "review_id": Kind.TEXT,
        "order_id": Kind.TEXT,
        "review_score": Kind.INTEGER,
        "review_comment_title": Kind.TEXT,
        MESSAGE: Kind.TEXT,
        "review_creation_date": Kind.TIME,
        ANSWERED_AT: Kind.TIME,
    },
    ranges={"review_score": SCORE_RANGE},
)

TABLES = (CUSTOMERS, ORDERS, ITEMS, PAYMENTS, REVIEWS)
TABLE_KEYS = {spec.name: spec.key for spec in TABLES}

# Later versions of whole orders.
ORDER_UPDATES = TableSpec(
    name="order_updates",
    key=("order_id", "exported_at"),
    columns={**ORDERS.columns, "exported_at": Kind.TIME},
)
