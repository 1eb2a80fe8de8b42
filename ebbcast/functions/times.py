"""Strict timestamp parsing and calendar features. All operations are timezone-naive."""

from __future__ import annotations

import re

from ebbcast.functions.sql import sql_string, sql_strings

_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

# Common date formats, each with an optional time component, in order of preference.
TIME_FORMATS = (
    "yyyy-MM-dd[THH:mm:ss]",
    "yyyy/MM/dd[ HH:mm]",
    "MM/dd/yyyy[ HH:mm]",
    "dd/MM/yyyy[ HH:mm]",
    "dd-MMM-yyyy[ HH:mm:ss]",
)
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Regex for each format token. Fields are fixed-width, with the same length as their token.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": f"({'|'.join(MONTHS)})",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "([01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "[": "(",
    "]": ")?",
}

# SQL templates for the features that replace a time column, in output order. Monday is day 0 of the week.
CALENDAR_PARTS = {
    "hour": "hour({})",
    "dayofweek": "weekday({})",
    "is_weekend": "int(weekday({}) >= 5)",
    "month": "month({})",
    "day": "day({})",
}


def parse_time_sql(text: str) -> str:
    """Return SQL that parses ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``. Other text and invalid dates yield null."""
    return f"if({text} rlike {sql_string(_TIMESTAMP_PATTERN)}, try_cast({text} as timestamp_ntz), null)"


def parse_time_with_format_sql(text: str, time_format: str) -> str:
    """Return SQL that parses a timestamp in a ``TIME_FORMATS``-style format, as strictly as ``parse_time_sql``."""
    pattern = re.sub(
        r"(.)\1*",
        lambda match: _FORMAT_TOKEN_PATTERNS.get(match[0], re.escape(match[0])),
        time_format,
    )
    layout = time_format.replace("[", "")

    def field_sql(token: str) -> str:
        return (
            f"substr({text}, {layout.index(token) + 1}, {len(token)})"
            if token in layout
            else "null"
        )

    year, month, day, *time_parts = (
        f"try_cast({field_sql(part)} as int)"
        for part in ("yyyy", "MM", "dd", "HH", "mm", "ss")
    )
    if "MMM" in layout:
        month = f"int(array_position({sql_strings(MONTHS)}, {field_sql('MMM')}))"
    fields = ", ".join([year, month, day, *(f"nvl({part}, 0)" for part in time_parts)])
    anchored_pattern = sql_string(rf"\A{pattern}\z")
    return (
        f"if({text} rlike {anchored_pattern}, try_make_timestamp_ntz({fields}), null)"
    )


def calendar_column_names(name: str) -> list[str]:
    return [f"{name}_{part}" for part in CALENDAR_PARTS]


def calendar_sql(timestamp: str) -> list[str]:
    return [template.format(timestamp) for template in CALENDAR_PARTS.values()]


def hour_start_sql(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the hour. Unlike ``date_trunc``, it ignores the session time zone."""
    return f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), hour({timestamp}), 0, 0)"
