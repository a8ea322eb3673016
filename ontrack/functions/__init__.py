"""Column expressions used by the jobs; all run JVM-side."""

from ontrack.functions.expressions import (
    ISO_WEEKDAYS,
    LEGACY_WEEKDAYS,
    archive_member,
    archive_period,
    caption_heading,
    hhmm_is_valid,
    iso_weekday,
    no_flights_message,
    normalize_code,
    parse_flight_date,
    parse_int,
    parse_request_date,
    sql_quote,
    weekday_label,
)
