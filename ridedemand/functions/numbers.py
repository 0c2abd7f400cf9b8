"""Reading numbers and ids out of raw text fields.

Raw files store every field as text.  Bad values must never fail a job, so all
conversions use ``try_cast`` and give null instead of raising.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of the start-time field on header lines repeated inside trip files.
HEADER_START_TIMES = ("starttime", "Start Time")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim spaces and double quotes from both ends of a text field."""
    return F.trim(_col(c), F.lit(' "'))


def read_int(c: Column | str) -> Column:
    """Trimmed text read as an integer; anything else (``NULL``, ``3.5``, text) is null."""
    return F.trim(_col(c)).try_cast("int")


def plain_double(c: Column | str) -> Column:
    """Trimmed text read as a double; a number with a type letter (``12d``, ``7F``) is not one here and gives null."""
    t = F.trim(_col(c))
    return F.when(~t.rlike(r"[0-9.][dDfF]$"), t.try_cast("double"))


def read_double(c: Column | str) -> Column:
    """Trimmed text read as a double; unreadable text and NaN give null."""
    d = plain_double(c)
    return F.when(~F.isnan(d), d)


def read_number_int(c: Column | str) -> Column:
    """Text read as a number through double and truncated (``'1984.0'`` gives 1984)."""
    return read_double(c).try_cast("int")


def is_header_line(start_time: Column | str = "start_time") -> Column:
    """True for a header line repeated inside a trip file (never null)."""
    t = F.trim(_col(start_time))
    return F.coalesce(t.isin(list(HEADER_START_TIMES)), F.lit(False))
