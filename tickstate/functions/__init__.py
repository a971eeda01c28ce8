"""Column functions used by the feed, state, cell and quote operators."""

from tickstate.functions.numbers import (
    parse_digits,
    parse_long,
    parse_plain_decimal,
    millis_to_seconds,
    shortest_decimal,
)
from tickstate.functions.text import (
    bytes_to_text,
    composite_key,
    field_at,
    is_valid_text,
    null_default,
    split_fields,
    text_to_bytes,
)
from tickstate.functions.times import (
    epoch_millis,
    format_epoch,
    millis_to_timestamp,
    parse_state_time,
    utc_date,
    utc_hour,
    utc_minute,
    utc_wall_clock,
)

__all__ = [
    "bytes_to_text", "composite_key", "epoch_millis", "field_at", "format_epoch", "is_valid_text",
    "millis_to_seconds", "millis_to_timestamp", "null_default", "parse_digits", "parse_long",
    "parse_plain_decimal", "parse_state_time", "shortest_decimal", "split_fields", "text_to_bytes",
    "utc_date", "utc_hour", "utc_minute", "utc_wall_clock",
]
