"""Domain constants and conventions for the banking data."""

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")

# The same id in two splits is treated as two accounts, which prevents leakage between splits.
ACCOUNT_KEY = ("split_name", "account_id")

# Sort order for an account's transactions. Null hours sort last, and delivery order breaks ties.
TIME_ORDER_COLUMNS = ("txn_hour", "txn_seq")

# Transaction types. The first credits the account; the others debit it.
ACTIONS = ("CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER")
OUTGOING_ACTIONS = ACTIONS[1:]

# First letter of a counterparty id: bank, customer or merchant.
COUNTERPARTY_TYPES = ("B", "C", "M")
EXPECTED_COUNTERPARTY = {"DEBIT": "B", "PAYMENT": "M", "TRANSFER": "C"}

# Inclusive hour range for each period of the day. Hour 0 is not in any period.
TIME_PERIODS = {
    "Night": (1, 6),
    "Morning": (7, 12),
    "Afternoon": (13, 18),
    "Evening": (19, 23),
}

# The month has thirty days and starts on a Monday at midnight.
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
DAYS_PER_MONTH = 30
SATURDAY = 5

# Multiples of this amount are "round", a sign of structuring.
ROUND_UNIT = 100

# Fallbacks: the time gap for single-transaction accounts, and the denominator for zero withdrawals.
SINGLE_TRANSACTION_GAP_HOURS = 24
ZERO_WITHDRAWALS_DENOMINATOR = 0.001

# Monetary amounts within half a cent of each other are considered equal.
MONEY_TOLERANCE = 0.005

# The three model families, and the decision threshold used until one has been tuned.
MODEL_NAMES = ("forest", "boosted", "balanced")
DEFAULT_THRESHOLD = 0.5

# Added to denominators in the F1 sweep and the positive-class weight to avoid division by zero.
EPSILON = 1e-10

FOLDS = 3
NEIGHBOURS = 5
SEED = 42
