"""The 25 data quality checks for the Silver and Gold tables."""

from buyerlens.features.rfm import SCORE_BUCKETS, SEGMENTS
from buyerlens.quality.checks import AcceptedValues, NotNull, Relationship, Rule, Unique
from buyerlens.tables import ORDER_STATUSES, PERSON_ID, SCORE_RANGE, STATE

SILVER_CHECKS = (
    Unique("customers", "customer_id"),
    NotNull("customers", "customer_id"),
    NotNull("customers", PERSON_ID),
    Unique("orders", "order_id"),
    NotNull("orders", "order_id"),
    NotNull("orders", "customer_id"),
    Relationship("orders", "customer_id", parent="customers", field="customer_id"),
    AcceptedValues("orders", "order_status", ORDER_STATUSES),
    NotNull("order_items", "order_id"),
    Relationship("order_items", "order_id", parent="orders", field="order_id"),
    NotNull("order_payments", "order_id"),
    Relationship("order_payments", "order_id", parent="orders", field="order_id"),
    AcceptedValues(
        "order_reviews",
        "review_score",
        tuple(range(SCORE_RANGE[0], SCORE_RANGE[1] + 1)),
    ),
)

NON_NEGATIVE = Rule(
    "customer_360",
    "monetary",
    name="non_negative",
    violation="monetary < 0 OR recency_days < 0",
)

GOLD_CHECKS = (
    Unique("customer_rfm", PERSON_ID),
    NotNull("customer_rfm", PERSON_ID),
    AcceptedValues("customer_rfm", "r_score", tuple(range(1, SCORE_BUCKETS + 1))),
    AcceptedValues("customer_rfm", "rfm_segment", SEGMENTS),
    Unique("customer_review_features", PERSON_ID),
    NotNull("customer_review_features", PERSON_ID),
    Unique("customer_basket_payment_features", PERSON_ID),
    NotNull("customer_basket_payment_features", PERSON_ID),
    Unique("customer_360", PERSON_ID),
    NotNull("customer_360", PERSON_ID),
    NotNull("customer_360", STATE),
    NON_NEGATIVE,
)

ALL_CHECKS = SILVER_CHECKS + GOLD_CHECKS
