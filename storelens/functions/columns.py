"""Column expressions used across the jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Multiplier of the store's rough revenue estimate: price x reviews x 24.5.
REVENUE_MULTIPLIER = Decimal("24.5")

# White space that may surround a number.
BLANKS = " \t\n\r\x0b\x0c"
# Whole numbers with an optional sign; surrounding blanks are trimmed first.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of the columns' values, to compare wide rows without moving them. NULLs count as equal."""
    exact = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), exact), 256))


def strict_integer(text: Column | str, type_name: str, what: str) -> Column:
    """Parse integer text (blanks around it allowed) into ``type_name``.

    NULL stays NULL; anything else that is not a whole number in range fails
    the job with a message naming ``what``.
    """
    raw = col_of(text)
    trimmed = F.trim(raw.cast("string"), F.lit(BLANKS))
    parsed = trimmed.try_cast(type_name)
    bad = raw.isNotNull() & (~trimmed.rlike(_INTEGER_TEXT) | parsed.isNull())
    return F.when(bad, F.raise_error(
        F.concat(F.lit(f"invalid {what}: '"), raw.cast("string"), F.lit("'")))
    ).otherwise(parsed)


def strict_decimal(text: Column | str, type_name: str, what: str) -> Column:
    """Parse decimal text into ``type_name``; NULL stays NULL, garbage fails the job."""
    raw = col_of(text)
    parsed = F.trim(raw, F.lit(BLANKS)).try_cast(type_name)
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(
        F.concat(F.lit(f"invalid {what}: '"), raw, F.lit("'")))
    ).otherwise(parsed)


def required(c: Column | str, what: str) -> Column:
    """Fail the job when a required value is NULL."""
    value = col_of(c)
    return F.when(value.isNull(), F.raise_error(F.lit(f"missing {what}"))).otherwise(value)


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a zone-less timestamp holding UTC wall time.

    Independent of the session time zone; NULL stays NULL and 0 is 1970-01-01.
    """
    return F.timestamp_add("SECOND", col_of(seconds), F.expr(_EPOCH_NTZ))


def utc_wall_time(moment: Column | str) -> Column:
    """A zoned timestamp as zone-less UTC wall time, whatever the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(moment)), F.expr(_EPOCH_NTZ))


def map_figure(m: Column, key: str, type_name: str = "int",
               missing=0, what: str | None = None) -> Column:
    """Read one figure out of a string-to-string map.

    A NULL map or a missing key gives ``missing``; a key with a NULL value gives
    NULL; otherwise the text must be a whole number.
    """
    value = F.try_element_at(m, F.lit(key))
    parsed = strict_integer(value, type_name, what or key)
    return (F.when(m.isNull() | ~F.map_contains_key(m, key), F.lit(missing).cast(type_name))
            .otherwise(parsed))


def revenue_estimate(price: Column | str = "price",
                     total_reviews: Column | str = "total_reviews",
                     multiplier: Decimal = REVENUE_MULTIPLIER) -> Column:
    """Exact decimal revenue: price x total reviews x multiplier; NULL propagates.

    With a DECIMAL(12,2) price and an INT count the result is DECIMAL(27,3).
    """
    reviews = col_of(total_reviews).cast("decimal(10,0)")
    return col_of(price) * reviews * F.lit(multiplier)


def tag_ids(tagids: Column | str) -> Column:
    """The non-NULL tag ids of a weighted tag list; a NULL list acts as no tags."""
    items = F.coalesce(col_of(tagids), F.array())
    return F.filter(F.transform(items, lambda t: t["tagid"]), lambda x: x.isNotNull())


def _int_array(values) -> Column:
    if values is None:
        return F.lit(None).cast("array<int>")
    if isinstance(values, Column):
        return values
    return F.array(*[F.lit(v).cast("int") for v in values]).cast("array<int>")


def ids_filter(ids: Column, whitelist=None, blacklist=None) -> Column:
    """Tag whitelist/blacklist test over an array of tag ids; never NULL.

    True when ``ids`` holds every whitelisted id and no blacklisted one. Repeated
    ids on the app count once. A NULL or empty whitelist passes everything; a
    whitelist holding a repeat or a NULL matches nothing, because the number of
    distinct matches is compared with the list's length. NULLs in the blacklist
    are ignored and the blacklist wins a conflict.
    """
    present = F.filter(F.coalesce(ids, F.array().cast("array<int>")), lambda x: x.isNotNull())
    white = _int_array(whitelist)
    black = _int_array(blacklist)
    white_ok = (white.isNull() | (F.size(white) == 0)
                | (F.size(F.array_intersect(present, white)) == F.size(white)))
    black_hit = F.coalesce(
        F.arrays_overlap(present, F.filter(black, lambda x: x.isNotNull())), F.lit(False))
    return F.coalesce(white_ok, F.lit(False)) & ~black_hit


def tags_filter(tagids: Column | str, whitelist=None, blacklist=None) -> Column:
    """``ids_filter`` over a weighted tag list; weights are ignored."""
    return ids_filter(tag_ids(tagids), whitelist, blacklist)


def rescale(value: Column | str, in_range: tuple[float, float],
            out_range: tuple[float, float]) -> Column:
    """Linear map from ``in_range`` onto ``out_range`` without clamping, as double."""
    in_lo, in_hi = in_range
    out_lo, out_hi = out_range
    if in_hi == in_lo:
        raise ValueError("rescale needs an input range of non-zero width")
    v = col_of(value).cast("double")
    return F.lit(float(out_lo)) + (v - F.lit(float(in_lo))) * F.lit(float(out_hi - out_lo)) \
        / F.lit(float(in_hi - in_lo))


def log_base(base: float, value: Column) -> Column:
    """Logarithm of ``value`` to ``base`` as double."""
    return F.log(float(base), value.cast("double"))
