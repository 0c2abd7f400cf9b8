"""Trip timestamps, calendar parts and numeric dates.

Trip files use two layouts over the years: ``M/D/YYYY H:MM[:SS]`` and
``YYYY-MM-DD HH:MM:SS[.fraction]``.  Times are local clock readings without a
zone, so they become ``timestamp_ntz``; parsing is built from regular
expressions and ``try_make_timestamp_ntz`` so that the session time zone never
shifts a reading and an impossible date gives null instead of an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridedemand.functions.numbers import clean_text

# Month/day/year layout of the older files: M/D/YYYY H:MM with optional :SS.
US_LAYOUT = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$"
# ISO layout of the newer files: YYYY-MM-DD HH:MM:SS with an optional fraction.
ISO_LAYOUT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}(?:\.\d+)?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(c: Column | str) -> Column:
    """Parse a raw trip time into ``timestamp_ntz``; other text gives null.

    Quotes and spaces around the value are removed first.  Seconds and their
    fraction are kept when present.  Header text, ``0000-00-00 00:00:00`` and
    impossible dates such as ``2/30/2015`` all give null.  A value is checked
    against the two layouts, and its digit groups are extracted in one pass
    and bound once (through a one-element ``transform``), so every part reads
    the same extraction.
    """
    s = clean_text(c)
    is_us = s.rlike(US_LAYOUT)
    is_iso = s.rlike(ISO_LAYOUT)

    def build(p):
        def part(i):
            return F.get(p, i).try_cast("int")

        zero = F.lit(0).cast("decimal(16,6)")
        us = F.try_make_timestamp_ntz(
            part(2), part(0), part(1), part(3), part(4), F.coalesce(F.get(p, 5).try_cast("decimal(16,6)"), zero)
        )
        sec = F.when(F.size(p) > 6, F.concat(F.get(p, 5), F.lit("."), F.get(p, 6))).otherwise(F.get(p, 5))
        iso = F.try_make_timestamp_ntz(part(0), part(1), part(2), part(3), part(4), sec.try_cast("decimal(16,6)"))
        return F.when(is_us, us).otherwise(iso)

    digits = F.array(F.regexp_extract_all(s, F.lit(r"(\d+)"), 1))
    return F.when(is_us | is_iso, F.get(F.transform(digits, build), 0))


def iso_week(c: Column | str) -> Column:
    """ISO 8601 week number, 1 to 53."""
    return F.weekofyear(_col(c)).cast("int")


def iso_year(c: Column | str) -> Column:
    """ISO 8601 week-based year (2016-01-01 belongs to 2015)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(c)).cast("int")


def is_weekday(c: Column | str) -> Column:
    """1 for Monday to Friday, 0 for Saturday and Sunday; no holidays."""
    return (F.weekday(_col(c)) < 5).cast("int")


def calendar_parts(df, ts: str = "start_ts", prefix: str = ""):
    """Add year, month, day, hour and minute of ``ts``; all null when ``ts`` is null."""
    t = F.col(ts)
    return df.select(
        "*",
        F.year(t).alias(f"{prefix}year"),
        F.month(t).alias(f"{prefix}month"),
        F.dayofmonth(t).alias(f"{prefix}day"),
        F.hour(t).alias(f"{prefix}hour"),
        F.minute(t).alias(f"{prefix}minute"),
    )


def wall_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz`` on the same clock; no time zone shifts it."""
    t = _col(c)
    minutes = (F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t)) * 60 + F.minute(t)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def reading_time(day: Column | str, hhmm: Column | str) -> Column:
    """A date and the number ``HHMM`` (5 is 00:05) as ``timestamp_ntz``; null unless the number is a time of day.

    Both are bound once (through a one-element ``transform``), so that a line
    is not split and read again for each part of the time.
    """

    def build(p):
        d, n = p["day"], p["hhmm"]
        whole = F.when((n == F.floor(n)) & (n >= 0) & (n < 2400), n.cast("int"))
        return F.try_make_timestamp_ntz(
            F.year(d), F.month(d), F.dayofmonth(d), F.floor(whole / 100).cast("int"), whole % 100, F.lit(0).cast("decimal(16,6)")
        )

    return F.get(F.transform(F.array(F.struct(_col(day).alias("day"), _col(hhmm).alias("hhmm"))), build), 0)


def decode_numeric_date(c: Column | str) -> Column:
    """A date stored as the number ``yyyyMMdd`` (possibly as a double) to ``date``.

    Non-integral numbers, numbers without eight digits and impossible dates give
    null.
    """
    x = _col(c).cast("double")
    ok = (x == F.floor(x)) & (x >= 10000101) & (x <= 99991231)
    n = F.when(ok, x.cast("long"))
    ts = F.try_make_timestamp_ntz(
        (n / 10000).cast("int"),
        F.pmod((n / 100).cast("long"), F.lit(100)).cast("int"),
        F.pmod(n, F.lit(100)).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0).cast("decimal(16,6)"),
    )
    return ts.cast("date")


def encode_numeric_date(c: Column | str) -> Column:
    """``date`` to the number ``yyyyMMdd`` as a double, the inverse of ``decode_numeric_date``."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("double")
