"""Spark SQL expressions that infer the format of a PII value and enumerate its values by keyed permutation.

A format is an array of *slots*. A slot is a literal character, a character range such as ``a-z``, or the name of a
list of choices. A value of the format consists of one choice per slot.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    array_size,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    format_string,
    from_json,
    get,
    greatest,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    reverse,
    right,
    sequence,
    split,
    struct,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from ebbcast.llm.name_lists import (
    FAMILY_PREFIX_PATTERN,
    GENDERED_SUFFIX_PATTERN,
    GIVEN_NAME_SUFFIXES,
    GIVEN_NAMES,
)
from ebbcast.llm.pii_patterns import SECRET_PREFIX

# Consonants and vowels used to generate synthetic names, by script.
SYLLABLE_LETTERS = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφ", "αειου"),
    "Latin": ("bdfghklmnprstvz", "aeiou"),
}

# Maps each regex character class to its range of replacement characters.
ALPHABETS = {
    r"\p{N}": "0-9",
    r"[\p{IsCyrillic}&&\p{Lu}]": "А-Я",
    r"\p{IsCyrillic}": "а-я",
    r"[\p{IsGreek}&&\p{Lu}]": "Α-Ρ",
    r"\p{IsGreek}": "α-ρ",
    r"\p{IsHebrew}": "א-ת",
    r"\p{IsArabic}": "ا-غ",
    r"\p{IsDevanagari}": "क-ह",
    r"\p{IsHiragana}": "あ-ん",
    r"\p{IsKatakana}": "ア-ン",
    r"\p{IsHan}": "一-龥",
    r"\p{IsHangul}": "가-힣",
    r"\p{Lu}": "A-Z",
    r"\p{L}": "a-z",
}
HEX_ALPHABETS = {"[0-9]": "0-9", "[a-f]": "a-f", "[A-F]": "A-F"}

# The list of choices for each named slot.
SLOT_VALUES = {
    **{
        f"octet {width}": [
            str(octet) for octet in range(1, 256) if len(str(octet)) == width
        ]
        for width in (1, 2, 3)
    },
    **{
        f"{script} consonant": list(consonants)
        for script, (consonants, _) in SYLLABLE_LETTERS.items()
    },
    **{
        f"{script} vowel": list(vowels)
        for script, (_, vowels) in SYLLABLE_LETTERS.items()
    },
    **{
        f"{script} {gender}": names.lower().split()
        for (script, gender), names in GIVEN_NAMES.items()
    },
    **{
        f"{script} {gender} ending": suffixes.split()
        for (script, gender), suffixes in GIVEN_NAME_SUFFIXES.items()
    },
}

# Replacement slots used to widen a format whose values are exhausted.
WIDER_SLOTS = {
    "octet 1": ["octet 2"],
    "octet 2": ["octet 3"],
    **{
        f"{script} {gender}": [
            f"{script} {part}"
            for part in ("consonant", "vowel", "consonant", f"{gender} ending")
        ]
        for script, gender in GIVEN_NAMES
    },
}


def split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def infer_format(kind: Column, value: Column, role: Column) -> Column:
    """Return the format slots of a canonical value. ``role`` is 'female' or 'male' for a given name.

    Non-identifying parts are preserved: the top-level domain, card network, IBAN country code, secret issuer, and
    the prefix and gendered suffix of a family name. Check digits have no slots, as ``format_value_at`` computes them.
    """
    issuer = regexp_extract(value, f"^{SECRET_PREFIX}", 0)
    tld = regexp_extract(value, r"\.[^.]+$", 0)
    return (
        when(
            role.isin("female", "male"),
            array(concat_ws(" ", _detect_script(value), role)),
        )
        .when(kind == "name", _family_name_slots(value))
        .when(kind == "ipv4", transform(split(value, r"(?<=\.)|(?=\.)"), _octet_slot))
        .when(
            kind == "card",
            concat(
                split_characters(value.substr(1, 1)),
                _character_slots(substr(value, lit(3))),
            ),
        )
        .when(
            kind == "iban",
            concat(
                split_characters(value.substr(1, 2)),
                _character_slots(substr(value, lit(5))),
            ),
        )
        .when(
            kind == "email",
            concat(
                _character_slots(left(value, length(value) - length(tld))),
                split_characters(tld),
            ),
        )
        .when(value.rlike("^[0-9a-fA-F:]+$"), _character_slots(value, HEX_ALPHABETS))
        .otherwise(
            concat(
                split_characters(issuer),
                _character_slots(substr(value, length(issuer) + 1)),
            )
        )
    )


def format_cardinality(slots: Column) -> Column:
    """Return the number of possible values of a format, as a double."""
    return aggregate(slots, lit(1.0), lambda product, slot: product * _size(slot))


def format_value_at(kind: Column, slots: Column, seed: Column, index: Column) -> Column:
    """Return the value at ``index`` in the permutation of a format's values keyed by ``seed``.

    Indices below the format's cardinality yield each value exactly once. The index is decomposed into one
    mixed-radix digit per slot, and each digit is shifted by a hash of the preceding choices.
    """

    def append_choice(state: Column, slot: Column) -> Column:
        size = _size(slot)
        digit = (
            state["rest"] % size + pmod(xxhash64(seed, state["text"]), size)
        ) % size
        range_char = decode(
            unhex(lpad(F.hex(F.ascii(slot) + digit), 4, "0")), "UTF-16BE"
        )
        choice = when(size == 1, slot).otherwise(
            coalesce(get(_entry(SLOT_VALUES, slot), digit.cast("int")), range_char)
        )
        quotient = call_function("div", state["rest"], size)
        return struct(
            quotient.alias("rest"), concat(state["text"], choice).alias("text")
        )

    def add_check_digits(state: Column) -> Column:
        text = state["text"]
        return (
            when(kind == "card", _with_luhn_digit(text))
            .when(kind == "iban", _with_iban_check_digits(text))
            .otherwise(text)
        )

    return aggregate(
        slots,
        struct(index.cast("long").alias("rest"), lit("").alias("text")),
        append_choice,
        add_check_digits,
    )


def widen_format(kind: Column, slots: Column) -> Column:
    """Return the next larger format, using synthetic names, a longer octet, or an extra syllable or character."""

    def find_position(predicate: Callable[[Column], Column]) -> Column:
        return array_position(transform(slots, predicate), True).cast("int")

    def splice(position: Column, new_slots: Column, num_replaced: int) -> Column:
        return concat(
            F.slice(slots, 1, position - 1),
            new_slots,
            F.slice(slots, position + num_replaced, F.size(slots)),
        )

    widenable_pos = find_position(lambda slot: slot.isin(*WIDER_SLOTS))
    variable_pos = find_position(lambda slot: length(slot) > 1)
    return (
        when(
            widenable_pos > 0,
            splice(
                widenable_pos, _entry(WIDER_SLOTS, get(slots, widenable_pos - 1)), 1
            ),
        )
        .when(
            variable_pos > 0,
            splice(
                variable_pos,
                F.slice(slots, variable_pos, when(kind == "name", 2).otherwise(1)),
                0,
            ),
        )
        .otherwise(array_append(slots, "a-z"))
    )


def _entry(mapping: Mapping[str, list[str]], slot: Column) -> Column:
    return try_element_at(
        from_json(lit(json.dumps(mapping)), "map<string, array<string>>"), slot
    )


def _size(slot: Column) -> Column:
    return coalesce(
        array_size(_entry(SLOT_VALUES, slot)),
        F.ascii(right(slot, lit(1))) - F.ascii(slot) + 1,
    )


def _character_slots(text: Column, alphabets: Mapping[str, str] = ALPHABETS) -> Column:
    def to_slot(character: Column) -> Column:
        return coalesce(
            *(
                when(character.rlike(pattern), char_range)
                for pattern, char_range in alphabets.items()
            ),
            character,
        )

    return transform(split_characters(text), to_slot)


def _octet_slot(part: Column) -> Column:
    return when(part == ".", part).otherwise(concat(lit("octet "), length(part)))


def _detect_script(name: Column) -> Column:
    matches = (
        when(name.rlike(rf"\p{{Is{script}}}"), script) for script in SYLLABLE_LETTERS
    )
    return coalesce(*matches, lit("Latin"))


def _family_name_slots(name: Column) -> Column:
    """Return at least three alternating consonant and vowel slots in the name's script, preserving its affixes."""
    prefix, suffix = (
        regexp_extract(name, pattern, 0)
        for pattern in (FAMILY_PREFIX_PATTERN, GENDERED_SUFFIX_PATTERN)
    )
    positions = sequence(
        lit(1), greatest(length(name) - length(prefix) - length(suffix), lit(3))
    )

    def letter_slot(position: Column) -> Column:
        return concat(
            _detect_script(name),
            when(position % 2 == 1, " consonant").otherwise(" vowel"),
        )

    return concat(
        split_characters(prefix),
        transform(positions, letter_slot),
        split_characters(suffix),
    )


def _with_luhn_digit(payload: Column) -> Column:
    def apply_weight(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    digits = transform(split_characters(reverse(payload)), apply_weight)
    return concat(
        payload,
        pmod(-aggregate(digits, lit(0), lambda total, digit: total + digit), 10).cast(
            "string"
        ),
    )


def _with_iban_check_digits(iban: Column) -> Column:
    """Insert the two check digits between the country code and the account number."""
    country = iban.substr(1, 2)
    account = substr(iban, lit(3))

    def update_mod97(acc: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (acc * when(number < 10, 10).otherwise(100) + number) % 97

    remainder = aggregate(
        split_characters(concat(account, country, lit("00"))), lit(0), update_mod97
    )
    return concat(country, format_string("%02d", 98 - remainder), account)
