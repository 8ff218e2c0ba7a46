"""Column-level functions: surrogate keys, timestamp truncation and text forms, type mapping."""

from tidewater.functions.keys import composite_key, surrogate_key
from tidewater.functions.timestamps import (
    format_millis_text,
    format_seconds_text,
    parse_mark_text,
    truncate_to_millis,
    truncate_to_seconds,
)
from tidewater.functions.types import landing_type, read_type

__all__ = [
    "composite_key",
    "surrogate_key",
    "format_millis_text",
    "format_seconds_text",
    "parse_mark_text",
    "truncate_to_millis",
    "truncate_to_seconds",
    "landing_type",
    "read_type",
]
