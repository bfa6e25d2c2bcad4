"""The order event preset: column names, value domains and the curation ruleset.

Everything that is specific to the order data lives here; the operators take these as
defaults and accept other keys, columns and rules as parameters.
"""

from __future__ import annotations

KEY = "order_id"
TIME = "event_time"

# The ten fields the producer writes for every order, in producer order.
ORDER_FIELDS = [
    "order_id",
    "event_time",
    "customer_id",
    "category",
    "quantity",
    "unit_price",
    "amount",
    "currency",
    "country",
    "payment_method",
]
# Fields of the raw zone: the order fields plus the later, additive coupon_code.
RAW_FIELDS = ORDER_FIELDS + ["coupon_code"]
# Fields a delivery line may carry; channel appears last of all.
LINE_FIELDS = RAW_FIELDS + ["channel"]

PARTITION_COLUMNS = ["year", "month", "day"]
# Columns of a curated row as written by the curation job.
CURATED_COLUMNS = RAW_FIELDS + PARTITION_COLUMNS
# Columns of the curated table published before coupon_code existed.
LEGACY_CURATED_COLUMNS = ORDER_FIELDS + PARTITION_COLUMNS

CURATED_TYPES = {
    "order_id": "string",
    "event_time": "timestamp",
    "customer_id": "string",
    "category": "string",
    "quantity": "int",
    "unit_price": "double",
    "amount": "double",
    "currency": "string",
    "country": "string",
    "payment_method": "string",
    "coupon_code": "string",
    "year": "int",
    "month": "int",
    "day": "int",
}

# The five product categories the producer draws from.
CATEGORIES = ["electronics", "books", "grocery", "clothing", "home"]
# Countries and payment methods the producer draws from.
COUNTRIES = ["US", "GB", "DE", "FR", "BR"]
PAYMENT_METHODS = ["card", "paypal", "gift_card", "bank_transfer"]

# Rule texts of the curation ruleset, in evaluation order, exactly as published.
RULE_ORDER_ID_COMPLETE = 'IsComplete "order_id"'
RULE_ORDER_ID_UNIQUE = 'IsUnique "order_id"'
RULE_EVENT_TIME_COMPLETE = 'IsComplete "event_time"'
RULE_AMOUNT_BOUND = 'ColumnValues "amount" >= 0'
RULE_QUANTITY_BOUND = 'ColumnValues "quantity" > 0'
RULE_CATEGORY_ALLOWED = (
    'ColumnValues "category" in ["electronics", "books", "grocery", "clothing", "home"]'
)
RULE_ROW_COUNT = "RowCount > 0"

RULESET = [
    RULE_ORDER_ID_COMPLETE,
    RULE_ORDER_ID_UNIQUE,
    RULE_EVENT_TIME_COMPLETE,
    RULE_AMOUNT_BOUND,
    RULE_QUANTITY_BOUND,
    RULE_CATEGORY_ALLOWED,
    RULE_ROW_COUNT,
]
# Rules that judge single rows; a row breaking one is quarantined rather than published.
ROW_RULES = [RULE_AMOUNT_BOUND, RULE_QUANTITY_BOUND, RULE_CATEGORY_ALLOWED]

# Columns hidden from analysts by default.
ANALYST_HIDDEN_COLUMNS = ["amount"]

DATABASE = "orders_lakehouse"
CURATED_TABLE = "curated"
RAW_TABLE = "raw_events"
RAW_LINES_TABLE = "raw_lines"
ANALYST_VIEW = "curated_analyst"
