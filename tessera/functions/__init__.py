"""Column expressions shared by the operators.

Everything here builds a :class:`pyspark.sql.Column` from built-in functions,
so it stays inside whole-stage code generation; nothing calls back into Python.
"""

from tessera.functions.dates import (
    date_key,
    month_end,
    month_index,
    month_key,
    month_name,
    strict_date,
    week_start_sunday,
)
from tessera.functions.values import (
    STRICT_JSON,
    element_count,
    exact_mean,
    is_missing_marker,
    is_valid_json,
    observation_elements,
    null_safe_differs,
    parse_observation_body,
    parse_value,
)
from tessera.functions.text import (
    count_key_leaks,
    cut_error_text,
    redact_api_key,
)

__all__ = [
    "STRICT_JSON", "count_key_leaks", "cut_error_text", "date_key", "element_count", "exact_mean",
    "is_missing_marker", "is_valid_json", "observation_elements", "month_end", "month_index", "month_key",
    "month_name", "null_safe_differs", "parse_observation_body", "parse_value",
    "redact_api_key", "strict_date", "week_start_sunday",
]
