"""Input schemas and the column order of the model's feature vector."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING, BOOLEAN = StringType(), BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DOUBLE_ARRAY = ArrayType(DOUBLE)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTIONS = build_schema(
    txn_seq=BIGINT,
    split_name=STRING,
    account_id=STRING,
    txn_hour=BIGINT,
    txn_action=STRING,
    external_id=STRING,
    amount=DOUBLE,
    old_balance=DOUBLE,
    new_balance=DOUBLE,
    unauthorized_overdraft=INT,
)

SUMMARIES = build_schema(
    account_id=STRING,
    split_name=STRING,
    num_transactions=BIGINT,
    avg_amount=DOUBLE,
    max_amount=DOUBLE,
    total_in=DOUBLE,
    total_out=DOUBLE,
    max_in=DOUBLE,
    max_cash_out=DOUBLE,
    max_debit=DOUBLE,
    max_payment=DOUBLE,
    max_transfer=DOUBLE,
    max_freq_h=BIGINT,
    max_freq_d=BIGINT,
)

LABELS = build_schema(
    account_id=STRING, split_name=STRING, row_pos=BIGINT, fraudster=INT
)

FLAGS = build_schema(row_pos=BIGINT, account_id=STRING, fraudster=INT)

SCORES = build_schema(
    account_id=STRING,
    split_name=STRING,
    forest_score=DOUBLE,
    boosted_score=DOUBLE,
    balanced_score=DOUBLE,
)

LINES = build_schema(
    batch_id=BIGINT, file_name=STRING, line_no=BIGINT, line_text=STRING
)

SUMMARY_METRICS = tuple(SUMMARIES.names[2:])

ENGINEERED_FEATURES = (
    "total_transactions",
    "unique_externals",
    "avg_transaction_amount",
    "median_transaction_amount",
    "std_transaction_amount",
    "max_amount",
    "min_amount",
    "count_cash_in",
    "count_cash_out",
    "count_debit",
    "count_payment",
    "count_transfer",
    "ratio_count_cash_in",
    "ratio_count_cash_out",
    "ratio_count_debit",
    "ratio_count_payment",
    "ratio_count_transfer",
    "cash_in_to_out_ratio",
    "count_external_b",
    "count_external_c",
    "count_external_m",
    "ratio_count_external_b",
    "ratio_count_external_c",
    "ratio_count_external_m",
    "overdraft_rate",
    "count_night",
    "count_morning",
    "count_afternoon",
    "count_evening",
    "ratio_count_night",
    "ratio_count_morning",
    "ratio_count_afternoon",
    "ratio_count_evening",
    "weekend_transaction_rate",
    "balance_volatility",
    "balance_velocity",
    "max_daily_transactions",
    "avg_daily_transactions",
    "days_active",
    "transaction_density",
    "round_amount_rate",
    "last_week_transactions",
    "last_week_transaction_ratio",
    "avg_time_between_transactions",
    "avg_old_balance",
    "avg_new_balance",
    "ending_balance",
    "unique_transfer_recipients",
    "avg_transfer_amount",
)

# Suffix for engineered features whose names collide with a summary metric.
OVERLAP_SUFFIX = "_trans"

# Element order of every ``features`` array.
FEATURE_NAMES = SUMMARY_METRICS + tuple(
    name + OVERLAP_SUFFIX if name in SUMMARY_METRICS else name
    for name in ENGINEERED_FEATURES
)
