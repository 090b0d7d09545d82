"""Column expressions shared by the jobs.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIES_KEYS = ["sku_id", "store_id"]

# Series keys joined into one string, as the metrics records store them.
SERIES_KEY_SEPARATOR = "__"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space trimmed from ids and labels: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_ws(c: str | Column) -> Column:
    """Trim leading and trailing white space (a character-set trim, no regular expression).

    That trim looks up each character in the set, so values without white space at their ends are passed as they are.
    """
    text = _col(c)
    open_end = reduce(or_, [text.endswith(space) for space in WHITE_SPACE])
    return F.when((text >= "!") & ~open_end, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def norm_key(c: str | Column) -> Column:
    """Ids are compared trimmed and upper-cased."""
    return F.upper(strip_ws(c))


def is_blank(c: Column) -> Column:
    """True for null or empty values (apply to an already trimmed column)."""
    return c.isNull() | (c == "")


def norm_category(c: str | Column) -> Column:
    """Trimmed, first letter upper-case and the rest lower-case; null stays null."""
    t = strip_ws(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def series_key(sku: str | Column = "sku_id", store: str | Column = "store_id") -> Column:
    return F.concat(_col(sku), F.lit(SERIES_KEY_SEPARATOR), _col(store))


def holiday_flag(date: str | Column) -> Column:
    """1 from 20 to 31 December, else 0."""
    d = _col(date)
    return ((F.month(d) == 12) & (F.dayofmonth(d) >= 20)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def utc_moment(text: str) -> Column:
    """The timestamp of a UTC date and time, whatever the session time zone."""
    return F.lit(f"{text}+00:00").cast("timestamp")


def weekday0(date: str | Column) -> Column:
    """Weekday with Monday 0 and Sunday 6."""
    return F.weekday(_col(date))


def to_units(x: str | Column) -> Column:
    """Unit count of a forecast value: truncated toward zero, then clamped at 0.

    Values that are not finite or beyond the BIGINT range give null rather than zero demand.
    """
    v = _col(x)
    t = v.try_cast("long")
    return F.when(t.isNull(), F.lit(None).cast("long")).otherwise(F.greatest(F.lit(0).cast("long"), t))


def trunc_long(x: str | Column) -> Column:
    """Truncate a double toward zero to BIGINT (null when not representable)."""
    return _col(x).try_cast("long")


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


# Keyed random draws: a draw is a pure function of (seed, purpose, keys), so it does not
# change with partitioning, task retries or row order.
_TWO_48 = float(2 ** 48)


def keyed_uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """Uniform draw in (0, 1) from the md5 of the '|'-joined seed, purpose and keys."""
    parts = [F.lit(str(seed)), F.lit(purpose)]
    for k in keys:
        parts.append(F.coalesce(_col(k).cast("string"), F.lit("␀")))
    digest = F.md5(F.concat_ws("|", *parts))
    as_int = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
    return (as_int.cast("double") + F.lit(0.5)) / F.lit(_TWO_48)


def keyed_normal(seed: int, purpose: str, *keys: str | Column) -> Column:
    """Standard normal draw by Box-Muller from two keyed uniforms."""
    u1 = keyed_uniform(seed, purpose + ":u1", *keys)
    u2 = keyed_uniform(seed, purpose + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
