"""Payload parsing and value typing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.sources.schemas import OBSERVATION_BODY, RATE

#: Options by which ``from_json`` takes strict JSON only.
STRICT_JSON = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
               "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_observation_body(body: Column | str) -> Column:
    """Parse an observation payload with the minimal schema.

    Returns a struct ``(observations, _corrupt_record)``; the parser streams
    over the body and skips every member but ``observations``, so a multi-MB
    payload is read once without building a document tree.
    """
    return F.from_json(_c(body), OBSERVATION_BODY, STRICT_JSON)


def is_valid_json(parsed: Column, body: Column | str) -> Column:
    """True when ``body`` is exactly one well-formed JSON value.

    No corrupt record in the struct from :func:`parse_observation_body` means
    that its strict parser accepted the body. Bodies that it rejects for their
    shape alone (a top-level array, an odd element among the observations) are
    read again as a member of any type, which costs a second parse only for
    those rare rows. Text after the value would make it two values of an array.
    """
    body = _c(body)
    member = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "v string, _corrupt_record string", STRICT_JSON)
    accepted = F.coalesce(parsed["_corrupt_record"].isNull() & parsed.isNotNull(), F.lit(False)) \
        | F.coalesce(member["_corrupt_record"].isNull(), F.lit(False))
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(body.isNotNull() & accepted & alone, F.lit(False))


def observation_elements(parsed: Column, body: Column | str) -> Column:
    """The elements of the body's ``observations`` array, without regard to its validity.

    One element that is no object makes the struct parser give up on the whole
    array; then each element is parsed alone, and only the odd ones are null.
    """
    texts = F.from_json(F.get_json_object(_c(body), "$.observations"), "array<string>")
    alone = F.transform(texts, lambda e: F.from_json(e, "date string, value string", {"mode": "PERMISSIVE"}))
    return F.when(parsed["_corrupt_record"].isNull(), parsed["observations"]).otherwise(alone)


def element_count(elements: Column, valid: Column) -> Column:
    """Number of a valid body's observation elements; 0 when there is no array or the body is not JSON."""
    return F.when(valid & elements.isNotNull(), F.size(elements)).otherwise(F.lit(0)).cast("int")


def is_missing_marker(text: Column | str) -> Column:
    """The source's missing marker is exactly ``'.'``; NULL text is not missing."""
    return F.coalesce(_c(text) == F.lit("."), F.lit(False))


def parse_value(text: Column | str) -> Column:
    """Lenient numeric conversion to ``decimal(18,6)``.

    Surrounding blanks and exponents are accepted and extra digits are rounded
    half away from zero; junk, thousands separators, ``NaN`` and values needing
    more than 12 integer digits give NULL instead of failing the load.
    """
    t = _c(text)
    return F.when(t != F.lit("."), t.try_cast(RATE))


def exact_mean(values: Column | str) -> Column:
    """Mean of a decimal column as sum / count at 16 decimal places.

    Casting the result to 6 or fewer places rounds exactly half away from
    zero for any group of fewer than 10^9 values, unlike ``avg`` whose
    10-place intermediate can double-round near ties in large groups.
    """
    v = _c(values)
    return F.try_divide(F.sum(v), F.count(v))


def null_safe_differs(pairs: list[tuple[Column, Column]]) -> Column:
    """True when any pair differs, NULL equal only to NULL."""
    out = F.lit(False)
    for a, b in pairs:
        out = out | ~a.eqNullSafe(b)
    return out
