"""Column expressions for amounts, counterparties, scores and flags."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledger_risk.domain import DEFAULT_THRESHOLD, ROUND_UNIT


def nan_to_null(column: Column) -> Column:
    """Replace NaN with null. Spark would otherwise treat it as greater than every number."""
    return F.nanvl(column, F.lit(None))


def counterparty_type(external_id: Column) -> Column:
    """Return the first character of a counterparty id, or null if the id is null or empty."""
    return F.nullif(F.substring(external_id, 1, 1), F.lit(""))


def is_round_amount(amount: Column, unit: float = ROUND_UNIT) -> Column:
    """Return 1 for an exact multiple of ``unit`` (including zero and negatives), otherwise 0."""
    return F.when(amount % unit == 0, 1).otherwise(0)


def safe_divide(
    numerator: Column, denominator: Column, fallback_denominator: float
) -> Column:
    """Divide two columns, replacing a zero denominator with ``fallback_denominator``."""
    return numerator / F.when(denominator == 0, float(fallback_denominator)).otherwise(
        denominator
    )


def apply_threshold(
    score: Column, threshold: float | Column = DEFAULT_THRESHOLD
) -> Column:
    """Return 1 if the score is at or above the threshold, 0 if below, and null if missing.

    The comparison is inclusive because the best threshold is itself an observed score.
    """
    return (nan_to_null(score) >= threshold).cast("int")


def normalize_flag(flag: Column) -> Column:
    """Cast a flag to an integer, treating null and NaN as 0 (not flagged)."""
    return F.coalesce(nan_to_null(flag), F.lit(0)).cast("int")


def soft_vote(scores: Sequence[Column]) -> Column:
    """Return the unweighted mean of the probabilities, or null if any is missing."""
    return nan_to_null(reduce(operator.add, scores) / len(scores))


def sql_text(value: str) -> str:
    """Quote and escape ``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_sql_string_list(values: Iterable[str]) -> str:
    """Format ``values`` as a comma-separated list of Spark SQL string literals."""
    return ", ".join(map(sql_text, values))
