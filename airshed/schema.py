"""Declared schemas and the column groups the operators work on."""

from __future__ import annotations

from pyspark.sql import types as T

# Measure columns of the readings, in table order.
MEASURES = ["pm25", "pm10", "no", "no2", "nox", "nh3", "co", "so2", "o3",
            "benzene", "toluene", "xylene", "aqi"]

# Codes that mark a column as a checked pollutant, besides any name starting
# with PM: negative values in these columns are invalid and become null.
POLLUTANT_CODES = ["NO2", "SO2", "CO", "O3", "NO", "NOX", "NH3"]

# The seven hourly weather measures, in table order.
WEATHER_MEASURES = ["temperature", "humidity", "rainfall", "pressure",
                    "wind_speed", "wind_direction", "cloud_cover"]

# Pollutants whose gaps are reported per station.
GAP_POLLUTANTS = ["pm25", "pm10", "no2", "nox", "co", "o3", "nh3", "so2"]

# Pollutants interpolated for the forecasting table.
FORECAST_POLLUTANTS = ["pm25", "pm10", "no2", "nox", "co", "o3"]

# Calendar parts derived from the reading time.
CALENDAR_FEATURES = ["hour", "day_of_week", "month"]

# The sixteen model features scaled on training rows.
SCALED_FEATURES = FORECAST_POLLUTANTS + WEATHER_MEASURES + CALENDAR_FEATURES


def is_checked_pollutant(name: str) -> bool:
    """True for columns validated as pollutants: PM* or one of the gas codes."""
    upper = name.upper()
    return upper.startswith("PM") or upper in POLLUTANT_CODES


def checked_pollutants(columns) -> list[str]:
    return [c for c in columns if is_checked_pollutant(c)]


READINGS = T.StructType(
    [T.StructField("seq", T.LongType()),
     T.StructField("station_id", T.StringType()),
     T.StructField("ts", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("aqi_bucket", T.StringType())])

# Column names of readings that land as CSV files, and the table columns they become.
CSV_COLUMNS = {"StationId": "station_id", "Datetime": "ts", "PM2.5": "pm25", "PM10": "pm10", "NO": "no", "NO2": "no2",
               "NOx": "nox", "NH3": "nh3", "CO": "co", "SO2": "so2", "O3": "o3", "Benzene": "benzene",
               "Toluene": "toluene", "Xylene": "xylene", "AQI": "aqi", "AQI_Bucket": "aqi_bucket"}

STATIONS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

WEATHER = T.StructType(
    [T.StructField("ts", T.TimestampNTZType())]
    + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES])

FEED_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CITY_DAY = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(m, T.DoubleType()) for m in ["pm25", "pm10", "no2", "so2", "co", "o3", "aqi"]]
    + [T.StructField("aqi_bucket", T.StringType())])

FLAGGED_EVENTS = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
])

TABLES = {
    "aq_readings": READINGS,
    "stations": STATIONS,
    "weather_hourly": WEATHER,
    "feed_payloads": FEED_PAYLOADS,
    "city_day": CITY_DAY,
    "flagged_events": FLAGGED_EVENTS,
}
