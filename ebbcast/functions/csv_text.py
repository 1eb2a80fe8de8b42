"""SQL expressions for field parsing, missing values and type inference on CSV text with an unknown schema."""

from __future__ import annotations

import re

from ebbcast.functions.sql import sql_string

# Common string representations of a missing value.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INFINITY = r"\A[+-]?(?i:inf|infinity)\z"
_BOOLEAN = r"\A(?i:true|false)\z"

# One bit flag per cell type. A column's type is inferred from the bitwise OR of its cells' flags.
_INTEGER_FORM = 1
_DECIMAL_FORM = 2
_BOOLEAN_FORM = 4
_OTHER_FORM = 8
_VAST_INTEGER_FORM = 16


def split_fields_sql(line: str, lenient: bool = False, delimiter: str = ",") -> str:
    """Return SQL that splits a line into fields, keeping their quotes. Malformed lines yield null.

    Each field must either contain no quotes or be fully quoted with inner quotes doubled. If ``lenient``, a quote
    that does not start a field is treated as a literal character, such as an inch mark.
    """
    field_pattern = _field_pattern(lenient, delimiter)
    sep = re.escape(delimiter)
    record_pattern = _record_pattern(lenient, delimiter)
    terminated_line = f"{line} || {sql_string(delimiter)}"
    return f"""case
        when not contains({line}, '"') then split({line}, {sql_string(sep)})
        when {_matches_sql(line, record_pattern)} then regexp_extract_all({terminated_line}, {sql_string(f"({field_pattern}){sep}")}) end"""


def field_count_sql(line: str) -> str:
    """Return SQL for the size of ``split_fields_sql``, counting unquoted commas instead of extracting fields."""
    separators = f"""regexp_replace({line}, '"[^"]*+"|[^",]++', '')"""
    return f"""case
        when not contains({line}, '"') then octet_length({line}) - octet_length(replace({line}, ',', '')) + 1
        when {_matches_sql(line, _record_pattern(False, ","))} then octet_length({separators}) + 1 end"""


def ends_inside_quotes_sql(line: str, delimiter: str = ",") -> str:
    """Return SQL that checks whether the line has an unterminated quoted field."""
    field_pattern = _field_pattern(True, delimiter)
    sep = re.escape(delimiter)
    closed_quotes_pattern = (
        rf"\A{field_pattern}[^{sep}]*+(?:{sep}{field_pattern}[^{sep}]*+)*+\z"
    )
    return f"""(contains({line}, '"') and not {_matches_sql(line, closed_quotes_pattern)})"""


def unquote_sql(field: str) -> str:
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def cell_text_sql(field: str) -> str:
    """Return SQL that unquotes a field and converts missing-value tokens to null."""
    null_tokens = [*MISSING_TOKENS, *(f'"{token}"' for token in MISSING_TOKENS)]
    return f"if({field} in ({', '.join(map(sql_string, null_tokens))}), null, {unquote_sql(field)})"


def long_sql(text: str) -> str:
    """Return SQL that parses optionally signed ASCII digits as a bigint.

    Invalid or out-of-range values yield null. Whitespace is not trimmed.
    """
    return f"if({_matches_sql(text, _INTEGER)}, try_cast({text} as bigint), null)"


def double_sql(text: str) -> str:
    """Return SQL that parses a number with optional sign, decimal point and exponent as a double.

    Invalid values yield null. Whitespace is not trimmed.
    """
    return f"if({_matches_sql(text, _DECIMAL)}, try_cast({text} as double), null)"


def type_flag_sql(text: str) -> str:
    """Return SQL for a cell's type flag. Missing cells yield null."""
    return f"""case
        when {long_sql(text)} is not null then {_INTEGER_FORM}
        when {_matches_sql(text, _DECIMAL)} then {_DECIMAL_FORM}
        when {_matches_sql(text, _BOOLEAN)} then {_BOOLEAN_FORM}
        when {text} is not null then {_OTHER_FORM} end"""


def lenient_type_flag_sql(text: str) -> str:
    """Like ``type_flag_sql``, but accept padded or infinite numbers and flag bigint overflow separately."""
    return f"""case
        when {_matches_padded_sql(text, _INTEGER)} then nvl2(try_cast({text} as bigint), {_INTEGER_FORM}, {_VAST_INTEGER_FORM})
        when {_matches_padded_sql(text, _DECIMAL, _INFINITY)} then {_DECIMAL_FORM}
        when {_matches_sql(text, _BOOLEAN)} then {_BOOLEAN_FORM}
        when {text} is not null then {_OTHER_FORM} end"""


def is_castable_sql(text: str, target_type: str) -> str:
    """Return SQL that checks whether a non-null cell can be cast to ``target_type``: 'long', 'double' or 'boolean'."""
    type_masks = {
        "long": _INTEGER_FORM,
        "double": _INTEGER_FORM | _DECIMAL_FORM | _VAST_INTEGER_FORM,
        "boolean": _BOOLEAN_FORM,
    }
    return f"({lenient_type_flag_sql(text)} & {type_masks[target_type]} > 0)"


def inferred_type_sql(type_flag: str) -> str:
    """Return a SQL aggregate that infers a column's type from its cells' type flags.

    Picks the first of long, double, boolean and string that fits every cell, or double if there are no values.
    An integer column that overflows 64 bits is inferred as string, since distinct values could collide as doubles.
    """
    flags = f"bit_or({type_flag})"
    return f"""case
        when {flags} = {_INTEGER_FORM} then 'long'
        when {flags} = {_BOOLEAN_FORM} then 'boolean'
        when {flags} & {_BOOLEAN_FORM | _OTHER_FORM} > 0 or {flags} & {_DECIMAL_FORM} = 0 then 'string'
        else 'double' end"""


def _field_pattern(lenient: bool, delimiter: str) -> str:
    sep = re.escape(delimiter)
    unquoted_pattern = f'(?!")[^{sep}]*+' if lenient else f'[^"{sep}]*+'
    return f"(?:{_QUOTED_FIELD}|{unquoted_pattern})"


def _record_pattern(lenient: bool, delimiter: str) -> str:
    field_pattern = _field_pattern(lenient, delimiter)
    return rf"\A{field_pattern}(?:{re.escape(delimiter)}{field_pattern})*+\z"


def _matches_sql(text: str, pattern: str) -> str:
    return f"{text} rlike {sql_string(pattern)}"


def _matches_padded_sql(text: str, *patterns: str) -> str:
    """Return SQL that matches any of the patterns, ignoring surrounding spaces and tabs. Fails fast on a mismatch."""
    unanchored = "|".join(
        pattern.removeprefix(r"\A").removesuffix(r"\z") for pattern in patterns
    )
    return _matches_sql(text, rf"\A[ \t]*+(?:{unanchored})[ \t]*+\z")
