"""Parse raw exports and payloads into typed records. Invalid values are flagged instead of failing the job."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.text import folded, parse_cents, parse_timestamp, trim_to_null

_LOAD_MS_PATTERN = r"\A[0-9]{1,9}\z"
# Matches a JSON string or, outside strings, any digits of a number after the first 20.
_STRING_OR_EXCESS_DIGITS_PATTERN = r'("(?:[^"\\]++|\\.)*+"?)|(?<=[0-9]{20})[0-9]+'


class TextField(NamedTuple):
    """A source ``text`` column, its ``parse`` function, and an optional ``flag`` column for non-empty invalid values."""

    text: str
    parse: Callable[[str], Column]
    flag: str | None = None


# Fields that hold an order's updated state in the shop's change export.
CHANGE_FIELDS = {
    "ts": TextField("ts_text", parse_timestamp, "bad_ts"),
    "status": TextField("status_text", folded),
    "amount_cents": TextField("amount_text", parse_cents, "bad_amount"),
}


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols`` with the remaining columns as tie-breakers.

    Uses an aggregate instead of a window so that keys with many versions are reduced map-side.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_latest")
    )
    return latest_df.select(*key_cols, "_latest.*").select(*df.columns)


def first_matching_reason(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in conditions.items())
    )


def clock_error_reason(max_delay: timedelta) -> Column:
    """Return ``clock_ahead`` if received before ``ts``, ``too_old`` if delayed beyond ``max_delay``, else null."""
    delay = F.col("received_at") - F.col("ts")
    return first_matching_reason(
        clock_ahead=delay < F.lit(timedelta(0)), too_old=delay > F.lit(max_delay)
    )


def with_parsed_fields(df: DataFrame, fields: Mapping[str, TextField]) -> DataFrame:
    """Add a typed column for each field, null where the source text is empty or cannot be parsed."""
    return df.withColumns(
        {name: field.parse(field.text) for name, field in fields.items()}
    )


def clean_records(
    df: DataFrame,
    fields: Mapping[str, TextField],
    key_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Keep the latest record per non-null key and replace its text columns with typed ``fields`` and error flags."""
    latest_df = latest_per_key(df.dropna(subset=list(key_cols)), key_cols, order_cols)
    error_flags = {
        field.flag: trim_to_null(field.text).isNotNull() & F.col(name).isNull()
        for name, field in fields.items()
        if field.flag
    }
    return (
        with_parsed_fields(latest_df, fields)
        .withColumns(error_flags)
        .drop(*(field.text for field in fields.values()))
    )


def parse_payloads(events: DataFrame) -> DataFrame:
    """Parse the JSON ``props`` into typed columns, returning one row per tracker event.

    ``props_state`` is ``missing``, ``ok`` for exactly one valid JSON object, or ``malformed``. Fields are
    extracted only from ``ok`` payloads. ``load_ms`` must be written as 1 to 9 digits, quoted or not, and
    ``bad_load_ms`` flags any other value. Payloads are parsed once, before deduplication, so the raw
    JSON is never shuffled.
    """
    props = F.col("props")
    payload = F.col("payload")
    load_text = F.col("load_text")
    props_state = (
        F.when(payload.isNotNull(), "ok")
        .when(props != "", "malformed")
        .otherwise("missing")
    )
    json_paths = {
        "app_version": "$.app_version",
        "locale": "$.device.locale",
        "load_text": "$.load_ms",
    }
    # Parsing normalises 12.0 to 12 and -0 to 0, so the parsed digits do not reveal the original literal.
    # Detect negative zero by replacing every "-0" with "-1" and checking whether the parsed value changes.
    sign_check_payload = F.try_parse_json(
        F.replace(_truncate_long_numbers(props), F.lit("-0"), F.lit("-1"))
    )
    is_negative_zero = F.when(
        load_text == "0",
        F.try_variant_get(sign_check_payload, "$.load_ms", "string") != "0",
    ).otherwise(False)
    is_valid_load_ms = (
        load_text.rlike(_LOAD_MS_PATTERN)
        & F.schema_of_variant(F.variant_get(payload, "$.load_ms", "variant")).isin(
            "BIGINT", "STRING"
        )
        & ~is_negative_zero
    )
    return (
        with_json_object(events, "props", "payload")
        .withColumns(
            {
                name: F.variant_get(payload, path, "string")
                for name, path in json_paths.items()
            }
        )
        .withColumn("load_ms", F.when(is_valid_load_ms, load_text.try_cast("bigint")))
        .withColumn("bad_load_ms", load_text.isNotNull() & F.col("load_ms").isNull())
        .select(
            "event_id",
            props_state.alias("props_state"),
            "app_version",
            "locale",
            "load_ms",
            "bad_load_ms",
        )
        .distinct()
    )


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into the variant ``output_col``, which is null unless the input is exactly one JSON object.

    The parser stops after the first value. To detect trailing content, the input is wrapped in an array with
    its own hash as a sentinel: if anything follows the object, the sentinel is not parsed as the second element.
    """
    sentinel = F.xxhash64(input_col)
    wrapped = F.try_parse_json(
        F.concat(
            F.lit("["),
            _truncate_long_numbers(F.col(input_col)),
            F.lit(","),
            sentinel,
            F.lit("]"),
        )
    )
    is_object = F.col(input_col).rlike(r"\A\s*\{") & (
        F.try_variant_get(output_col, "$[1]", "bigint") == sentinel
    )
    return df.withColumn(output_col, wrapped).withColumn(
        output_col, F.when(is_object, F.variant_get(output_col, "$[0]", "variant"))
    )


def _truncate_long_numbers(json_text: Column) -> Column:
    """Truncate very long numbers, because the parser rejects thousand-digit numbers even though they are valid JSON."""
    return F.when(
        json_text.rlike("[0-9]{100}"),
        F.regexp_replace(json_text, _STRING_OR_EXCESS_DIGITS_PATTERN, "$1"),
    ).otherwise(json_text)
