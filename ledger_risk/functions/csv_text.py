"""SQL expressions for splitting CSV lines and strictly parsing their fields.

Spark's CSV reader applies one schema to all files by position, and its casts accept text such as
``" 7"``, ``"7d"`` or ``"Infinity"``. Deliveries require per-file headers and strict numeric
validation. The functions here take and return SQL expression strings.
"""

from pyspark.sql.types import DataType, DoubleType, StringType

# Matches a quoted or unquoted field and its trailing comma. Possessive quantifiers prevent a stack
# overflow on long fields.
_FIELD = r'\G("(?:[^"]++|"")*+"|[^,]*+),'

_DECIMAL = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_PLAIN_INTEGER = r"^[+-]?[0-9]++(?:\.0*+)?\z"
_ZERO = r"^[+-]?[0.]++(?:[eE]|\z)"
_EXPONENT = r"[eE](.+)"
_SIGNIFICANT_FRACTION = r"\.([0-9]*[1-9])"
_INTEGER_TRAILING_ZEROS = r"^[+-]?[0-9]*[1-9](0*)"


def split_fields(line: str) -> str:
    """Split a CSV line into an array of unquoted fields."""
    unquoted = (
        """IF(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    regex_split = (
        f"transform(regexp_extract_all({line} || ',', r'{_FIELD}'), f -> {unquoted})"
    )
    return f"""IF(contains({line}, '"'), {regex_split}, split({line}, ','))"""


def get_field_text(fields: str, position: str) -> str:
    """Return the field at a 1-based position, or null if it is missing, empty or NaN."""
    text = f"try_element_at({fields}, {position})"
    return f"IF({text} IN ('', 'NaN'), NULL, {text})"


def parse_value(text: str, data_type: DataType) -> str:
    """Parse a field as ``data_type``. Numbers that are malformed or do not fit become null."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DoubleType):
        number = f"IF({text} RLIKE r'{_DECIMAL}', try_cast({text} AS DOUBLE), NULL)"
        return f"nullif(nullif({number}, double('inf')), double('-inf'))"
    return _parse_integer(text, data_type.simpleString())


def _parse_integer(text: str, sql_type: str) -> str:
    """Parse an integer, validating its digits because a cast would round away a tiny fraction."""

    def extract(pattern: str) -> str:
        return f"regexp_extract({text}, r'{pattern}')"

    fraction_digits = f"length({extract(_SIGNIFICANT_FRACTION)})"
    trailing_zeros = f"length({extract(_INTEGER_TRAILING_ZEROS)})"
    min_exponent = f"IF({fraction_digits} > 0, {fraction_digits}, -{trailing_zeros})"
    return f"""
        CASE WHEN {text} RLIKE r'{_PLAIN_INTEGER}'
             THEN try_cast(substring_index({text}, '.', 1) AS {sql_type})
             WHEN {text} IS NULL OR {text} NOT RLIKE r'{_DECIMAL}' THEN NULL
             WHEN {text} RLIKE r'{_ZERO}' THEN 0
             WHEN try_cast({extract(_EXPONENT)} AS DOUBLE) >= {min_exponent}
             THEN try_cast(try_cast({text} AS DECIMAL(38, 0)) AS {sql_type})
        END"""
