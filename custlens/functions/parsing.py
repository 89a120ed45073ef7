"""Tolerant typing of text fields: bad values become null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
# Exactly 'yyyy-MM-dd HH:mm:ss'.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def decimal_or_null(col: Column) -> Column:
    """The value as a double when the text is a decimal number, else null."""
    return F.when(col.rlike(DECIMAL_PATTERN), F.trim(col).try_cast("double"))


def whole_number_or_null(col: Column) -> Column:
    """A decimal number truncated toward zero ('12345.0' gives 12345), else null."""
    return decimal_or_null(col).try_cast("bigint")


def strict_timestamp_ntz(col: Column) -> Column:
    """Parse exactly 'yyyy-MM-dd HH:mm:ss' naming a real date and time; else null.

    A time without a zone is read, so impossible dates such as Feb 30 give null and the result
    never depends on the session zone. Casting 19 characters costs half as much as taking the fields apart.
    """
    return F.when(col.rlike(TIMESTAMP_PATTERN), F.substring(col, 1, 19).try_cast("timestamp_ntz"))
