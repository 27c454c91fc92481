"""Expressions that normalize and parse manually entered or exported text. They never fail on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.functions import ColumnOrName

UNKNOWN = "unknown"

# The only accepted formats: timestamps like ``2024-07-02 09:15:00`` (year >= 1) and amounts like ``81.97`` or ``-5``.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
_AMOUNT_PATTERN = r"\A-?[0-9]{1,12}([.][0-9]{1,2})?\z"


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase the text so that variants of the same label compare equal."""
    return F.lower(trim_to_null(text))


def unknown_if_null(label: ColumnOrName) -> Column:
    """Replace a null label with ``'unknown'``."""
    return F.coalesce(label, F.lit(UNKNOWN))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD hh:mm:ss``, returning null for other formats and invalid timestamps."""
    text = F.trim(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_cents(text: ColumnOrName) -> Column:
    """Parse an amount such as ``81.97`` into exact cents, returning null for ``12,50``, ``1e3`` or ``12.345``."""
    text = F.trim(text)
    return F.when(
        text.rlike(_AMOUNT_PATTERN),
        (text.try_cast("decimal(14,2)") * 100).cast("bigint"),
    )
