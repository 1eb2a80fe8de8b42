"""Regex patterns for detecting text columns that hold addresses, markup or times rather than category labels."""

# Patterns are unanchored. \p{Nd} matches any Unicode decimal digit. The bracket patterns match only an
# innermost pair, which detects the same values while keeping matching linear on long strings.
STRUCTURE_PATTERNS = {
    "url": r"https?://",
    "website": r"www\.",
    "domain": r"\.(?:com|org|net|ir|edu|gov)",
    "ip": r"\p{Nd}{1,3}(?:\.\p{Nd}{1,3}){3}",
    "mac": r"[0-9A-Fa-f]{2}[:-]",
    "json": r"\{[^{}\n]*+\}",
    "array": r"\[[^\[\]\n]*+\]",
    "html": r"<[^<>\n]*+>",
    "date": r"\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}",
    "time": r"\p{Nd}{2}:\p{Nd}{2}:\p{Nd}{2}",
}
ANY_STRUCTURE_PATTERN = "|".join(STRUCTURE_PATTERNS.values())

# Prefilter: every pattern requires one of these characters, and scanning for them is much cheaper than matching.
STRUCTURE_CHAR_PATTERN = r"[.:{\[<-]"
