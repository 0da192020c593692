"""Text hygiene: API-key redaction and audit-message limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.spec import MAX_ERROR_CHARS

# An api_key query parameter and its value: the value runs to the next '&',
# white space or the end of the text.
_KEY_VALUE = r"(?i)(api_key=)[^&\s]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def redact_api_key(text: Column | str) -> Column:
    """Replace every ``api_key`` value with ``***`` (NULL stays NULL)."""
    return F.regexp_replace(_c(text), F.lit(_KEY_VALUE), F.lit("$1***"))


def count_key_leaks(text: Column | str) -> Column:
    """Number of ``api_key=VALUE`` occurrences whose value is not ``***``."""
    values = F.regexp_extract_all(_c(text), F.lit(r"(?i)api_key=([^&\s]*)"), F.lit(1))
    leaking = F.filter(values, lambda v: (F.length(v) > 0) & (v != F.lit("***")))
    return F.coalesce(F.size(leaking), F.lit(0)).cast("int")


def cut_error_text(text: Column | str) -> Column:
    """Redact keys and keep the first 1,900 characters of an error message."""
    return F.substring(redact_api_key(text), 1, MAX_ERROR_CHARS)
