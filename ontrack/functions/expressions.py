"""Scalar column expressions.

Everything here is a composition of built-in ``pyspark.sql.functions`` so it
stays inside whole-stage code generation.  ANSI mode is assumed on, hence the
``try_`` forms wherever text may not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels by code 1..7; code 1 is Monday (ISO 8601).
ISO_WEEKDAYS = ["MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"]
# Weekday labels by code 1..7 in the legacy report labelling: code 1 is Sunday.
LEGACY_WEEKDAYS = ["SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT"]
# Label for a code outside 1..7 or a missing code.
INVALID_WEEKDAY = "INV"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c) -> Column:
    """Trimmed text to int: ``12.00`` gives 12, ``0706`` gives 706; empty,
    ``NA`` or other text gives null."""
    text = F.trim(_col(c))
    number = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(number, text.try_cast("double").try_cast("int"))


def parse_flight_date(c) -> Column:
    """Strict ``yyyy-mm-dd`` text to a date; anything else is null."""
    text = _col(c)
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def parse_request_date(c) -> Column:
    """Month/day/year text (one or two digit month and day, four digit year)
    to a date; other forms and impossible dates are null."""
    pattern = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    text = _col(c)
    padded = F.concat_ws(
        "/",
        F.lpad(F.regexp_extract(text, pattern, 1), 2, "0"),
        F.lpad(F.regexp_extract(text, pattern, 2), 2, "0"),
        F.regexp_extract(text, pattern, 3),
    )
    return F.when(text.rlike(pattern), F.try_to_date(padded, "MM/dd/yyyy"))


def normalize_code(c) -> Column:
    """Upper-case a typed airport code without the white space around it
    (tabs and line breaks too); null or empty gives null."""
    code = F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))
    return F.when(code != "", code)


def weekday_label(c, labels: str = "iso") -> Column:
    """Three-letter label for a weekday code 1..7; other codes give ``INV``.

    ``labels="iso"`` reads 1 as Monday; ``"legacy"`` reads 1 as Sunday.
    """
    names = {"iso": ISO_WEEKDAYS, "legacy": LEGACY_WEEKDAYS}[labels]
    code = _col(c)
    return F.coalesce(
        F.when(code.between(1, 7), F.element_at(F.array(*[F.lit(n) for n in names]), code)),
        F.lit(INVALID_WEEKDAY),
    )


def iso_weekday(date_col) -> Column:
    """ISO weekday code of a date: 1 Monday .. 7 Sunday."""
    return ((F.dayofweek(_col(date_col)) + 5) % 7) + 1


def hhmm_is_valid(c) -> Column:
    """True for a clock time written hhmm between 0 and 2400 with minutes
    below 60; null for null."""
    t = _col(c)
    return t.between(0, 2400) & ((t % 100) < 60)


def archive_member(path_col) -> Column:
    """The CSV member expected inside an archive: its file name with
    ``.zip`` replaced by ``.csv``."""
    name = F.substring_index(_col(path_col), "/", -1)
    return F.regexp_replace(name, r"\.zip$", ".csv")


def archive_period(path_col) -> tuple[Column, Column]:
    """Year and month from a file name ``ontime_<year>_<month>_...`` or
    ``On_Time_On_Time_Performance_<year>_<month>``, as the publisher names its files."""
    name = F.substring_index(_col(path_col), "/", -1)
    pattern = r"^(?:ontime|On_Time_On_Time_Performance)_(\d+)_(\d+)"
    year = F.regexp_extract(name, pattern, 1).try_cast("int")
    month = F.regexp_extract(name, pattern, 2).try_cast("int")
    return year, month


def no_flights_message(x, y, z, date) -> Column:
    """The message printed for a trip request without a first-leg flight."""
    return F.format_string(
        "No flights found matching criteria X=%s; Y=%s; Z=%s; DATE=%s",
        _col(x), _col(y), _col(z), F.date_format(_col(date), "yyyy-MM-dd"),
    )


def caption_heading(origin, dest) -> Column:
    """Heading printed above a list of leg options."""
    return F.format_string("%s -> %s Flights", _col(origin), _col(dest))


def sql_quote(c) -> Column:
    """A string as a single-quoted SQL literal, inner quotes doubled."""
    return F.concat(F.lit("'"), F.replace(_col(c), F.lit("'"), F.lit("''")), F.lit("'"))
