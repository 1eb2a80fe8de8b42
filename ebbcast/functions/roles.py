"""Infer column roles from data types and column names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from ebbcast.functions.sql import quoted, sql_string

# Column name keywords that identify time columns and categorical network attributes, respectively.
TIME_KEYWORDS = ("time", "date")
STATUS_KEYWORDS = ("status", "state", "flag", "protocol", "type", "service", "port")

# Column name keyword scores for ranking forecast targets. Negative scores penalize a column.
TARGET_KEYWORD_SCORES = {
    "visits": 250,
    "website_visits": 250,
    "traffic_volume": 200,
    "total_bytes": 180,
    "bytes_sent": 150,
    "bytes_received": 150,
    "packets_count": 150,
    "bandwidth_usage": 150,
    "throughput": 150,
    "traffic_rate": 100,
    "bit_rate": 100,
    "request_rate": 100,
    "upload_speed": 90,
    "download_speed": 90,
    "load": 80,
    "utilization": 80,
    "latency": 50,
    "delay": 50,
    "jitter": 50,
    "packet_loss": 40,
    "traffic": 30,
    "network": 20,
    "usage": 20,
    "type": -500,
    "mode": -500,
    "id": -500,
    "status": -400,
    "category": -400,
    "protocol": -400,
    "index": -400,
    "name": -400,
    "address": -400,
    "ip": -400,
    "mac": -400,
    "is_": -300,
    "_flag": -300,
}

TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def column(name: str) -> Column:
    return col(quoted(name))


def contains_keyword(name: str, keywords: Iterable[str]) -> bool:
    """Return whether a name contains any of the keywords as a substring, ignoring the name's case."""
    return any(keyword in name.lower() for keyword in keywords)


def contains_keyword_sql(name: str, keywords: Iterable[str]) -> str:
    """Return the SQL equivalent of ``contains_keyword`` for a column of names."""
    pattern = "|".join(map(re.escape, keywords))
    return f"lower({name}) rlike {sql_string(pattern)}" if pattern else "false"


def columns_of_type(
    rows: DataFrame, types: type | tuple[type, ...], among: Sequence[str] | None = None
) -> list[str]:
    names = rows.columns if among is None else among
    return [name for name in names if isinstance(rows.schema[name].dataType, types)]


def numeric_columns(rows: DataFrame, among: Sequence[str] | None = None) -> list[str]:
    return columns_of_type(rows, NumericType, among)


def string_columns(rows: DataFrame, among: Sequence[str] | None = None) -> list[str]:
    return columns_of_type(rows, StringType, among)


def text_columns(rows: DataFrame, among: Sequence[str] | None = None) -> list[str]:
    """Return the columns treated as text during cleaning: strings, booleans, dates and timestamps."""
    return columns_of_type(rows, (StringType, BooleanType, *TEMPORAL_TYPES), among)


def time_columns(rows: DataFrame, among: Sequence[str] | None = None) -> list[str]:
    """Return date and timestamp columns, plus text columns named with a time keyword. Excludes numeric columns."""
    temporal = columns_of_type(rows, TEMPORAL_TYPES, among)
    return [
        name
        for name in text_columns(rows, among)
        if name in temporal or contains_keyword(name, TIME_KEYWORDS)
    ]


def categorical_columns(
    rows: DataFrame, among: Sequence[str] | None = None
) -> list[str]:
    return [
        name
        for name in string_columns(rows, among)
        if not contains_keyword(name, TIME_KEYWORDS)
    ]


def traffic_columns(rows: DataFrame, among: Sequence[str] | None = None) -> list[str]:
    return [
        name
        for name in numeric_columns(rows, among)
        if contains_keyword(name, TARGET_KEYWORD_SCORES)
    ]


def status_columns(rows: DataFrame, among: Sequence[str] | None = None) -> list[str]:
    return [
        name
        for name in (rows.columns if among is None else among)
        if contains_keyword(name, STATUS_KEYWORDS)
    ]


ROLES = {
    "numeric": numeric_columns,
    "text": text_columns,
    "categorical": categorical_columns,
    "time": time_columns,
    "traffic": traffic_columns,
    "status": status_columns,
}


def columns_with_roles(
    rows: DataFrame, roles: Iterable[str], among: Sequence[str] | None = None
) -> list[str]:
    """Return the columns that have any of the given ``ROLES``, in schema order."""
    matched_columns = {name for role in roles for name in ROLES[role](rows, among)}
    return [name for name in rows.columns if name in matched_columns]


def text_sql(rows: DataFrame, name: str) -> str:
    """Return SQL that casts a text column to string, truncating timestamps to whole seconds."""
    string_expr = f"string({quoted(name)})"
    is_timestamp = isinstance(
        rows.schema[name].dataType, (TimestampType, TimestampNTZType)
    )
    return f"substring_index({string_expr}, '.', 1)" if is_timestamp else string_expr
