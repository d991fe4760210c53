"""Column expressions used across the jobs; all are built-in Spark expressions."""

from slotmetrics.functions.scalars import (
    content_key,
    date_from_path,
    date_path,
    delivery_id,
    duration_minutes,
    first_organizer,
    is_valid_json,
    nested_field,
    parse_date,
    parse_json_body,
    parse_timestamp,
    spend_as_decimal,
    spend_as_double,
    spend_file_name,
    to_json_body,
    truncate_to_day,
    week_start,
)

__all__ = [
    "content_key",
    "date_from_path",
    "date_path",
    "delivery_id",
    "duration_minutes",
    "first_organizer",
    "is_valid_json",
    "nested_field",
    "parse_date",
    "parse_json_body",
    "parse_timestamp",
    "spend_as_decimal",
    "spend_as_double",
    "spend_file_name",
    "to_json_body",
    "truncate_to_day",
    "week_start",
]
