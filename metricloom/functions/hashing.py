"""Hash expressions for user bucketing and change detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricloom.functions import ColumnOrName, as_column
from metricloom.functions.numbers import add_up, total

# Sum hashes in parts of this bit width: longs add faster than decimals and won't overflow for trillions of rows.
_PART_BITS = 21


def split_hash(salt: ColumnOrName, unit_id: ColumnOrName) -> Column:
    """Return the first eight MD5 hex digits of ``'<salt>:<unit_id>'`` as an unsigned integer, reproducible anywhere."""
    digest = F.md5(F.concat(salt, F.lit(":"), as_column(unit_id).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def fingerprint(*columns: str) -> Column:
    """Aggregate: sum the 63-bit row hashes into a checksum that almost certainly detects any insert, update or delete.

    The checksum is order-independent and additive: the fingerprints of several groups sum to that of their union.
    """
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    parts = {
        shift: F.shiftright(row_hash, shift).bitwiseAND((1 << _PART_BITS) - 1)
        for shift in range(0, 63, _PART_BITS)
    }
    return add_up(
        total(part).cast("decimal(38, 0)") * (1 << shift)
        for shift, part in parts.items()
    )
