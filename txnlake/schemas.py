"""Declared schemas, defaults and rules of the core-banking source tables.

Schemas are declared, never inferred. The rules mirror the source database's
constraints (primary keys, NOT NULL, CHECK lists and ranges, column lengths,
foreign keys) so the quality checks can say which rows the source would reject.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
FEE = T.DecimalType(10, 2)
RISK = T.DecimalType(4, 3)

TRANSACTION_FIELDS = [
    ("transaction_id", T.LongType()),
    ("account_id", T.LongType()),
    ("txn_type", T.StringType()),
    ("amount", MONEY),
    ("merchant", T.StringType()),
    ("merchant_category", T.StringType()),
    ("category", T.StringType()),
    ("status", T.StringType()),
    ("risk_score", RISK),
    ("ip_address", T.StringType()),
    ("device_type", T.StringType()),
    ("location_city", T.StringType()),
    ("location_country", T.StringType()),
    ("is_international", T.BooleanType()),
    ("created_at", T.TimestampType()),
]

ACCOUNT_FIELDS = [
    ("account_id", T.LongType()),
    ("user_id", T.LongType()),
    ("full_name", T.StringType()),
    ("email", T.StringType()),
    ("account_type", T.StringType()),
    ("balance", MONEY),
    ("credit_limit", MONEY),
    ("currency", T.StringType()),
    ("status", T.StringType()),
    ("country", T.StringType()),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
]

PAYMENT_FIELDS = [
    ("payment_id", T.LongType()),
    ("from_account", T.LongType()),
    ("to_account", T.LongType()),
    ("amount", MONEY),
    ("payment_method", T.StringType()),
    ("status", T.StringType()),
    ("fee", FEE),
    ("reference_id", T.StringType()),
    ("created_at", T.TimestampType()),
    ("completed_at", T.TimestampType()),
]

FRAUD_FLAG_FIELDS = [
    ("flag_id", T.LongType()),
    ("transaction_id", T.LongType()),
    ("account_id", T.LongType()),
    ("flag_reason", T.StringType()),
    ("risk_score", RISK),
    ("flagged_by", T.StringType()),
    ("reviewed", T.BooleanType()),
    ("created_at", T.TimestampType()),
]

# Columns added to transactions later in the source's life, with their types.
EVOLVED_TRANSACTION_FIELDS = [
    ("device_fingerprint", T.StringType()),
    ("txn_channel", T.StringType()),
]

# Fields the capture connector adds to every change row.
CHANGE_METADATA_FIELDS = [
    ("__op", T.StringType()),
    ("__source_ts_ms", T.LongType()),
    ("__table", T.StringType()),
    ("__db", T.StringType()),
    ("__deleted", T.StringType()),
]
CHANGE_METADATA = [name for name, _ in CHANGE_METADATA_FIELDS]

# Records of the change topics, as a consumer receives them.
CHANGE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)


def struct_of(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


TABLE_FIELDS = {
    "transactions": TRANSACTION_FIELDS,
    "accounts": ACCOUNT_FIELDS,
    "payments": PAYMENT_FIELDS,
    "fraud_flags": FRAUD_FLAG_FIELDS,
}
TABLE_KEYS = {
    "transactions": "transaction_id",
    "accounts": "account_id",
    "payments": "payment_id",
    "fraud_flags": "flag_id",
}
# The change topics the jobs subscribe to (fraud flags are published but not read).
SUBSCRIBED_TABLES = ["transactions", "accounts", "payments"]

TRANSACTIONS_SCHEMA = struct_of(TRANSACTION_FIELDS)
ACCOUNTS_SCHEMA = struct_of(ACCOUNT_FIELDS)
PAYMENTS_SCHEMA = struct_of(PAYMENT_FIELDS)
FRAUD_FLAGS_SCHEMA = struct_of(FRAUD_FLAG_FIELDS)


def wire_fields(fields):
    """The same fields as they travel in a change message: timestamps are strings."""
    return [(n, T.StringType() if isinstance(t, T.TimestampType) else t) for n, t in fields]


# Allowed values of the enumerated source columns.
TXN_TYPES = ["deposit", "withdrawal", "payment", "transfer", "refund", "fee"]
TXN_STATUSES = ["pending", "completed", "failed", "flagged", "reversed"]
ACCOUNT_TYPES = ["checking", "savings", "credit", "investment"]
ACCOUNT_STATUSES = ["active", "frozen", "closed", "pending"]
PAYMENT_METHODS = ["ACH", "wire", "card", "peer", "crypto"]
PAYMENT_STATUSES = ["initiated", "processing", "completed", "failed", "reversed"]

# Column defaults declared by the source, applied when a load omits the column.
# (Columns defaulting to the current time take the job's clock instead.)
TRANSACTION_DEFAULTS = {
    "status": "pending",
    "risk_score": "0.000",
    "location_country": "USA",
    "is_international": False,
    "txn_channel": "app",
}
ACCOUNT_DEFAULTS = {"balance": "0.00", "currency": "USD", "status": "active", "country": "USA"}
PAYMENT_DEFAULTS = {"status": "initiated", "fee": "0.00"}
FRAUD_FLAG_DEFAULTS = {"flagged_by": "system", "reviewed": False}
COLUMN_DEFAULTS = {
    "transactions": TRANSACTION_DEFAULTS,
    "accounts": ACCOUNT_DEFAULTS,
    "payments": PAYMENT_DEFAULTS,
    "fraud_flags": FRAUD_FLAG_DEFAULTS,
}
LOAD_TIMES = {
    "transactions": ["created_at"],
    "accounts": ["created_at", "updated_at"],
    "payments": ["created_at"],
    "fraud_flags": ["created_at"],
}


class TableRules:
    """The constraints the source declares for one table."""

    def __init__(self, key, required, unique, allowed, ranges, lengths, references):
        self.key = key
        self.required = required
        self.unique = unique  # column -> tie-break column ("first" = any copy)
        self.allowed = allowed  # column -> allowed values (NULL allowed)
        self.ranges = ranges  # column -> (low, high, low_inclusive, high_inclusive)
        self.lengths = lengths  # column -> max characters
        self.references = references  # column -> parent table name


RULES = {
    "transactions": TableRules(
        key="transaction_id",
        required=["transaction_id", "account_id", "txn_type", "amount", "risk_score"],
        unique={"transaction_id": None},
        allowed={"txn_type": TXN_TYPES, "status": TXN_STATUSES},
        ranges={"amount": (0, None, False, False), "risk_score": (0, 1, True, True)},
        lengths={
            "txn_type": 30,
            "merchant": 100,
            "merchant_category": 50,
            "category": 50,
            "status": 20,
            "ip_address": 45,
            "device_type": 30,
            "location_city": 100,
            "location_country": 50,
        },
        references={"account_id": "accounts"},
    ),
    "accounts": TableRules(
        key="account_id",
        required=["account_id", "user_id", "full_name", "email", "account_type", "balance"],
        unique={"account_id": "account_id", "email": "account_id"},
        allowed={"account_type": ACCOUNT_TYPES, "status": ACCOUNT_STATUSES},
        ranges={},
        lengths={
            "full_name": 100,
            "email": 100,
            "account_type": 20,
            "currency": 3,
            "status": 20,
            "country": 50,
        },
        references={},
    ),
    "payments": TableRules(
        key="payment_id",
        required=["payment_id", "from_account", "to_account", "amount"],
        unique={"payment_id": "payment_id", "reference_id": "payment_id"},
        allowed={"payment_method": PAYMENT_METHODS, "status": PAYMENT_STATUSES},
        ranges={"amount": (0, None, False, False)},
        lengths={"payment_method": 30, "status": 20, "reference_id": 50},
        references={"from_account": "accounts", "to_account": "accounts"},
    ),
    "fraud_flags": TableRules(
        key="flag_id",
        required=["flag_id", "flag_reason"],
        unique={"flag_id": "flag_id"},
        allowed={},
        ranges={},
        lengths={"flag_reason": 200, "flagged_by": 50},
        references={"transaction_id": "transactions", "account_id": "accounts"},
    ),
}
