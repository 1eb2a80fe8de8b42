"""Java regular expressions for detecting PII."""

from ebbcast.llm.name_lists import PARTICLES, TITLES

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"

# These prefixes only identify a secret's issuer, so they are preserved.
SECRET_PREFIX = "(?:AKIA|gh[pousr]_|sk-|xox[abp]-)"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9a-fA-F]"
_HYPHENATED_WORDS = r"[a-z]{1,15}(?:-[a-z]{1,15})++(?![\w-])"

# Fixed-format entities, in match priority order. Card numbers skip the Luhn check because a mistyped number
# is still PII. They must start with a card network prefix, which rules out timestamps.
PII_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "ipv6": rf"{_HEX}{{4}}(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})",
    "mac": rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2}(?: ?\d{4}){1,5}(?: ?\d{1,3})?",
    "card": r"(?<!\d\.)(?=2[2-7]|[3-6])(?:\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .()-]{0,2}\d){7,14}|(?<!\d[ .,])\d{3} \d{3}[ -]\d{4}(?![ .,]\d)"
    ),
    "secret": rf"{SECRET_PREFIX}(?!{_HYPHENATED_WORDS})[\w-]{{16,}}+",
}

# Prefilter: every pattern has a digit, at sign, parenthesis or colon near its start, or begins with a secret prefix.
# This single lookahead rejects most ordinary words.
_PII_LOOKAHEAD = rf"(?=[\p{{L}}._%+/-]{{0,64}}+[\p{{N}}@(:]|{SECRET_PREFIX})"

# A value after a label counts as a secret if it has at least six characters, including a digit or symbol.
_SECRET_LABEL = r"(?i:token|secret|password|passwd|(?:api|access|secret|private)[_-]?key)[\"']?\s{0,2}[:=]\s{0,2}[\"']?"
_LABELLED_SECRET = (
    rf"""(?=[^\s"'\d!@#$%^&*]{{0,64}}+[\d!@#$%^&*])(?=[^\s"']{{6}})(?<=[:=]\s{{0,2}}["']?)(?<={_SECRET_LABEL})"""
    r"""(?:[^\s"'.,;)]|[.,;)](?=[^\s"'.,;)]))++"""
)

CAPITALISED_WORD = r"(?:[OD]['’])?\p{Lu}[\p{L}\p{M}]++"

# A lower-case word in prose, excluding parts of addresses and paths.
LOWER_CASE_WORD = r"""(?<![^\s("'])\p{Ll}[\p{L}\p{M}]++(?![\p{N}@_/]|\.[\p{L}\p{N}])"""

# Optional prefixes of a name token: a connector to the previous word, titles, and initials.
_PARTICLES = f"(?:(?:{'|'.join(PARTICLES)}) )*+"
NAME_CONNECTOR = f"(?:-| {_PARTICLES})"
_TITLES = "|".join(
    rf"{title}|{title.upper()}(?=\.)" for titles in TITLES.values() for title in titles
)
# Match only the last eight titles or initials before the word. Unbounded repetition would take quadratic time.
_TITLES_AND_INITIALS = rf"(?=\p{{Lu}})(?:(?:{_TITLES})\.? {_PARTICLES}){{0,8}}+(?:\p{{Lu}}\. ?(?=\p{{Lu}})){{0,8}}+"
PREFIXED_NAME_WORD = rf"\A{NAME_CONNECTOR}?{_TITLES_AND_INITIALS}(?!{PII_PATTERNS['secret']})({CAPITALISED_WORD})\z"

# Any PII candidate, including its prefix. A connector must immediately follow the previous match.
CANDIDATE = (
    rf"(?:\G(?<=[\p{{L}}\p{{M}}]){NAME_CONNECTOR})?{WORD_START}"
    rf"(?:{_LABELLED_SECRET}|{_PII_LOOKAHEAD}(?:{'|'.join(PII_PATTERNS.values())})|{_TITLES_AND_INITIALS}{CAPITALISED_WORD})"
    rf"{WORD_END}"
)
