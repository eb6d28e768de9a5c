"""Invoice date parsing and calendar parts, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import WEEKDAYS

# Accepted invoice date texts: ISO with seconds, or US month/day/year with minutes.
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"
US_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def _part(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).cast("int")


def parse_invoice_date(text: Column) -> Column:
    """Timestamp (without zone) named by ``text``; null when it names no real time."""
    iso_ts = F.try_make_timestamp_ntz(
        _part(text, ISO_PATTERN, 1), _part(text, ISO_PATTERN, 2), _part(text, ISO_PATTERN, 3),
        _part(text, ISO_PATTERN, 4), _part(text, ISO_PATTERN, 5), _part(text, ISO_PATTERN, 6))
    us_ts = F.try_make_timestamp_ntz(
        _part(text, US_PATTERN, 3), _part(text, US_PATTERN, 1), _part(text, US_PATTERN, 2),
        _part(text, US_PATTERN, 4), _part(text, US_PATTERN, 5), F.lit(0))
    return (F.when(text.rlike(ISO_PATTERN), iso_ts)
             .when(text.rlike(US_PATTERN), us_ts)
             .cast("timestamp_ntz"))


def as_invoice_timestamp(df_type: str, column: Column) -> Column:
    """Parse text dates; timestamps pass through unchanged (without zone)."""
    if df_type == "string":
        return parse_invoice_date(column)
    if df_type == "timestamp":
        return column.cast("timestamp_ntz")
    return column.cast("timestamp_ntz") if df_type != "timestamp_ntz" else column


def weekday_index(ts: Column) -> Column:
    """0 = Monday .. 6 = Sunday."""
    return F.weekday(ts.cast("date"))


def weekday_name(ts: Column) -> Column:
    names = F.array(*[F.lit(n) for n in WEEKDAYS])
    return F.when(ts.isNotNull(), F.element_at(names, weekday_index(ts) + 1))


def weekday_code_of_name(name: Column) -> Column:
    """Monday 0 .. Sunday 6 for an English weekday name."""
    mapping = F.create_map(*[x for i, n in enumerate(WEEKDAYS) for x in (F.lit(n), F.lit(i))])
    return mapping[name]
