"""Parse hourly readings from the weather API's JSON responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctual.functions.clock import format_hour, is_strict_clock
from punctual.functions.weather import fahrenheit, guarded_fahrenheit
from punctual.operators.joins import first_per_key

HTTP_OK = 200
STATUSES = ("readable", "unreadable", "failed")

DOCUMENT_SCHEMA = """
    struct<days: array<struct<
        datetime: string,
        hours: array<struct<
            datetime: string, temp: double, precip: double, windspeed: double, conditions: string, icon: string
        >>
    >>>
"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed ``days`` and add ``status``, one of ``STATUSES``.

    ``days`` is null unless the response succeeded and its whole body is well-formed JSON.
    """
    is_success = F.col("status_code").eqNullSafe(HTTP_OK)
    # The parser stops after the first value, so add a sentinel field after the body to detect trailing content.
    wrapped = F.when(
        is_success, F.concat(F.lit('{"document":'), "body", F.lit(',"complete":true}'))
    )
    parsed = F.from_json(
        wrapped,
        f"document {DOCUMENT_SCHEMA}, complete boolean, broken string",
        _STRICT_JSON_OPTIONS,
    )
    is_readable = F.col("complete") & F.isnull("broken")
    passthrough_columns = [name for name in responses.columns if name != "body"]
    # The generator blocks predicate pushdown, so each body is parsed only once.
    return responses.select(*passthrough_columns, F.inline(F.array(parsed))).select(
        *passthrough_columns,
        F.when(~is_success, "failed")
        .when(is_readable, "readable")
        .otherwise("unreadable")
        .alias("status"),
        F.when(is_readable, F.col("document.days")).alias("days"),
    )


def _values(reading: Column) -> list[Column]:
    return [
        reading["precip"].alias("precip"),
        reading["windspeed"].alias("wind_speed"),
        reading["conditions"].alias("conditions"),
        reading["icon"].alias("icon"),
    ]


def extract_hourly_readings(documents: DataFrame) -> DataFrame:
    """Flatten parsed responses to one row per ``city`` and ``obs_time``.

    Deduplication keeps the entire first reading, including nulls, ordered by ``fetched_at``, then
    ``response_id``, then position in the document. Hours without a valid date and time are dropped.
    """
    response_columns = ["city", "fetched_at", "response_id"]
    days = documents.select(
        *response_columns, F.posexplode("days").alias("day_no", "day")
    )
    hours = days.select(
        *response_columns,
        "day_no",
        F.col("day.datetime").alias("date"),
        F.posexplode("day.hours").alias("hour_no", "hour"),
    )
    hour = F.col("hour")
    readings = hours.filter(
        F.col("date").rlike(_ISO_DATE_PATTERN) & is_strict_clock(hour["datetime"])
    ).select(
        "city",
        F.concat_ws(" ", "date", hour["datetime"])
        .try_cast("timestamp_ntz")
        .alias("obs_time"),
        "response_id",
        hour["temp"].alias("temp_c"),
        fahrenheit(hour["temp"]).alias("temp_f"),
        *_values(hour),
        "fetched_at",
        "day_no",
        "hour_no",
    )
    ingestion_order = ["fetched_at", "response_id", "day_no", "hour_no"]
    deduplicated = first_per_key(
        readings.dropna(subset="obs_time"), ["city", "obs_time"], ingestion_order
    )
    return deduplicated.drop("fetched_at", "day_no", "hour_no")


def extract_first_readings(documents: DataFrame) -> DataFrame:
    """Return one row per parsed response with its first hourly reading and whether it matches the requested hour."""
    reading = F.get(F.get("days", 0)["hours"], 0)
    outcome = (
        F.when(F.col("status") == "failed", "failed")
        .when(reading.isNotNull(), "ok")
        .otherwise("no_data")
    )
    return documents.select(
        "response_id",
        "city",
        outcome.alias("outcome"),
        reading["datetime"].alias("hour_text"),
        reading["datetime"]
        .eqNullSafe(format_hour(F.hour("requested_hour")))
        .alias("is_requested_hour"),
        reading["temp"].alias("temp"),
        guarded_fahrenheit(reading["temp"]).alias("temp_guarded"),
        *_values(reading),
    ).dropDuplicates(["response_id"])
