"""Column expressions built from Spark's own functions."""

from basketlake.functions.columns import (
    differs, int_from_text, invalid_int_flag, normalized_name, nulls_last_key,
    weekday_name,
)

__all__ = ["differs", "int_from_text", "invalid_int_flag", "normalized_name",
           "nulls_last_key", "weekday_name"]
