"""Column expressions for cleaning raw values.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed into scans where a filter uses them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def q(name: str) -> Column:
    """Reference a column whose name may hold dots or spaces."""
    return F.col(f"`{name}`")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes SQL NULL; aggregates then skip it like any missing value."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the value is null, or NaN for floating-point columns."""
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def normalise_code(c) -> Column:
    """Trim surrounding spaces and upper-case; an empty result becomes null."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def normalise_email(c) -> Column:
    """Customer key from an e-mail address: trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))




def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def ntz_to_instant(c) -> Column:
    """A zone-less timestamp read as UTC wall-clock time, as an instant (TIMESTAMP).

    Computed from the microsecond difference to the epoch, so the result does
    not depend on the session time zone.  Streaming watermarks need instants.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), _col(c)))


def instant_to_ntz(c) -> Column:
    """Inverse of ``ntz_to_instant``: the instant's UTC wall-clock time, zone-less."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())
