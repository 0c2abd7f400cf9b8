"""Column expressions: text parsing, calendar parts and missing-value codes."""

from ridedemand.functions.calendar import (
    calendar_parts,
    decode_numeric_date,
    encode_numeric_date,
    iso_week,
    iso_year,
    is_weekday,
    parse_trip_time,
)
from ridedemand.functions.codes import COUNT_CODES, FILL_CODES, is_code
from ridedemand.functions.numbers import (
    clean_text,
    is_header_line,
    read_double,
    read_int,
    read_number_int,
)

__all__ = [
    "COUNT_CODES",
    "FILL_CODES",
    "calendar_parts",
    "clean_text",
    "decode_numeric_date",
    "encode_numeric_date",
    "is_code",
    "is_header_line",
    "is_weekday",
    "iso_week",
    "iso_year",
    "parse_trip_time",
    "read_double",
    "read_int",
    "read_number_int",
]
