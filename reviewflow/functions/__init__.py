"""Column expressions shared by the operators; all run inside Spark's codegen."""

from reviewflow.functions.lines import (
    decode_utf8,
    java_trim,
    line_fields,
    sentinel_fields,
    with_rating_fields,
)
from reviewflow.functions.times import (
    flexible_datetime,
    month_start,
    review_datetime_text,
    review_id,
    review_timestamp,
)

__all__ = [
    "decode_utf8",
    "java_trim",
    "line_fields",
    "sentinel_fields",
    "with_rating_fields",
    "flexible_datetime",
    "month_start",
    "review_datetime_text",
    "review_id",
    "review_timestamp",
]
