"""Readers and writers for trip, weather and prediction records."""

from ridedemand.sources.trips import (
    TRIP_FIELDS,
    drop_header_rows,
    read_trip_csv,
    read_trip_records,
    read_trips,
    typed_trips,
    union_trips,
)
from ridedemand.sources.weather import (
    WEATHER_WIDTH,
    parse_daily_weather_lines,
    parse_weather_lines,
    read_daily_weather,
    read_daily_weather_file,
    read_daily_weather_lines,
    read_observations,
    read_weather_lines,
    weather_field,
)
from ridedemand.sources.predictions import (
    is_prediction_csv,
    parse_prediction_rows,
    read_prediction_csv,
    read_prediction_rows,
    read_predictions,
)
from ridedemand.sources.sinks import format_exponent_lines, write_table

__all__ = [
    "TRIP_FIELDS",
    "WEATHER_WIDTH",
    "drop_header_rows",
    "format_exponent_lines",
    "is_prediction_csv",
    "parse_daily_weather_lines",
    "parse_prediction_rows",
    "parse_weather_lines",
    "read_daily_weather",
    "read_daily_weather_file",
    "read_daily_weather_lines",
    "read_observations",
    "read_prediction_csv",
    "read_prediction_rows",
    "read_predictions",
    "read_trip_csv",
    "read_trip_records",
    "read_trips",
    "read_weather_lines",
    "typed_trips",
    "union_trips",
    "weather_field",
    "write_table",
]
