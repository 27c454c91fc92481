"""Raw table schemas and schema validation for job inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

TABLE_SCHEMAS = {
    "app_users": "user_id bigint, gender string, age int, os string, channel string, region string, "
    "created_at timestamp_ntz",
    "feed_actions": "event_id bigint, ts timestamp_ntz, user_id bigint, post_id bigint, action string, "
    "received_at timestamp_ntz",
    "messages": "event_id bigint, ts timestamp_ntz, sender_id bigint, receiver_id bigint, received_at timestamp_ntz",
    "app_events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, channel string, "
    "amount_cents bigint, props string, received_at timestamp_ntz",
    "channel_costs": "cost_id bigint, cost_date date, channel string, campaign string, cost_cents bigint",
    "purchases": "order_id bigint, user_id bigint, ts timestamp_ntz, status string, amount_cents bigint, note string",
    "purchase_items": "order_id bigint, product_id bigint, category string, quantity bigint, amount_cents bigint",
    "purchase_changes": "change_id bigint, export_date date, op string, order_id bigint, user_id bigint, "
    "ts_text string, status_text string, amount_text string",
    "cars": "car_id bigint, listed_on date, brand string, body string, fuel string, drive string, horsepower int, "
    "engine_cc int, weight_kg int, length_mm int, doors int, age_years int, mileage_km int, price double, "
    "description string",
    "experiment_arms": "experiment string, arm string, weight int",
    "assignments": "user_id bigint, experiment string, arm string, assigned_ts timestamp_ntz",
    "payments": "payment_id bigint, user_id bigint, ts timestamp_ntz, product string, amount_cents bigint",
    "incidents": "incident_id bigint, metric string, kind string, start_ts timestamp_ntz, end_ts timestamp_ntz",
}

# Large event logs should be partitioned by the date of one or both timestamps, using these column names.
DATE_PARTITION_COLUMNS = {"ts": "day", "received_at": "arrival_day"}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def get_table_schema(table_name: str) -> StructType:
    """Return the declared schema of a raw table."""
    return StructType.fromDDL(TABLE_SCHEMAS[table_name])


def require_columns(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select the columns in ``schema``, or raise ``SchemaError`` listing every missing column and type mismatch."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
    return df.select(*schema.names)


def validate_table_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate ``df`` against a raw table's schema and select the declared columns plus any date partition columns."""
    schema = get_table_schema(table_name)
    for partition_column in DATE_PARTITION_COLUMNS.values():
        if (partition_column, "date") in df.dtypes:
            schema.add(partition_column, "date")
    return require_columns(df, schema, table_name)
