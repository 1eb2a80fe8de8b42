"""SQL expressions for content digests that can be computed in parallel.

A single hash stream is serial, so each row is instead hashed with its position in the table and the
hashes are summed (Bellare and Micciancio, 1997). Partial sums can be merged in any order, while editing,
duplicating or reordering rows still changes the digest.
"""

from __future__ import annotations

# Row hashes are summed as four 60-bit limbs; a 38-digit decimal can hold the sum of more than 10^19 rows.
_LIMBS, _LIMB_DIGITS = 4, 15


def hash_sum_sql(row_hash: str) -> str:
    """Return a SQL aggregate that sums SHA-256 hex strings. The result is a string, empty if there are no rows."""
    limbs = (
        f"conv(substr({row_hash}, {1 + limb * _LIMB_DIGITS}, {_LIMB_DIGITS}), 16, 10)"
        for limb in range(_LIMBS)
    )
    sums = (f"string(sum(cast(bigint({limb}) as decimal(28))))" for limb in limbs)
    return f"concat_ws(',', {', '.join(sums)})"


def table_digest_sql(header: str, row_count: str, hash_sum: str) -> str:
    content = (
        f"named_struct('header', {header}, 'rows', {row_count}, 'hashes', {hash_sum})"
    )
    return f"'SHA256:' || sha2(to_json({content}), 256)"


def canonical_cell_sql(text: str, column_type: str) -> str:
    """Return SQL that canonicalizes a cell, so that 5, +5 and 5.00 have the same representation.

    Strings are length-prefixed to keep cell boundaries unambiguous.
    """
    number = f"double({text})"
    return f"""case
        when {text} is null then ''
        when {column_type} = 'string' then octet_length({text}) || ':' || {text}
        when {column_type} = 'boolean' then string(boolean({text}))
        when {column_type} = 'long' then string(bigint({text}))
        when {number} % 1 = 0 and {number} >= -pow(2, 63) and {number} < pow(2, 63) then string(bigint({number}))
        else string({number}) end"""
