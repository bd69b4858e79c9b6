"""Find rule-based and candidate PII spans, and extract their classifier features. This code runs on executors."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

RULE_BASED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*RULE_BASED_KINDS, "ssn", "iban", "secret")
# Keywords that appear in the names of secrets in prose, configuration and code.
_SECRET_NAME_PATTERN = (
    r"(?i:pass(?:w(?:or)?[dt]|phrase|code)|_pass|pwd|mot de passe|contraseña|secret|token|bearer|credential"
    r"|(?:api|access|account|auth|encryption|license|master|private|signing)[ _-]?key)"
)
# A line that does not match this cannot contain a span. The pattern is valid in both Python and Arrow.
PREFILTER_PATTERN = r"[0-9@]|[\[({] ?(?:at|AT) ?[\])}]|" + _SECRET_NAME_PATTERN

# Formats that are always redacted. Lookbehinds stop the search from restarting inside a run that failed to match.
_STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Looser patterns that generate candidates. Numeric candidates come from ``_find_number_candidates``.
_AT = r"(?: ?@ ?| ?[\[({] ?(?:at|AT) ?[\])}] ?)"
_DOT = r"(?:\.| ?[\[({] ?(?:dot|DOT) ?[\])}] ?)"
_LOOSE_PATTERNS = (
    ("email", rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)*"),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){2,3}"),
    ("ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}"),
    ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"),
    (
        "secret",
        r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+=*",
    ),
)
# Any value after a secret's name or in a URL's credentials is a candidate, regardless of its format.
_SECRET_IDENTIFIER_PATTERN = rf"""{_SECRET_NAME_PATTERN}[\w.-]{{0,24}}+["'\]]{{0,2}}"""
_SECRET_ASSIGNMENT_RE = regex.compile(
    rf"""{_SECRET_IDENTIFIER_PATTERN}[ \t]*+(?:=>|:=|[=:>])[ \t]*+["']?\Z"""
)
_URL_USER_PATTERN = r"://[^\s:/@]{0,64}+:"
_QUOTED_OR_BARE_PATTERN = r"""(?|"([^"]{3,}+)"|'([^']{3,}+)'|([^\s"',;<]{2,511}[^\s"',;<.])\.?(?![^\s"',;<]))"""
_SECRET_VALUE_REGEXES = (
    regex.compile(
        rf"{_SECRET_IDENTIFIER_PATTERN}(?>[ \t]*(?:=>|:=|[=:>])[ \t]*| (?:is|was|to):? | )(?={_QUOTED_OR_BARE_PATTERN})"
    ),
    regex.compile(rf"{_URL_USER_PATTERN}([^\s/]+)@"),
)
# Placeholders rather than real secrets: variables, function calls, masked values and schema keywords.
_PLACEHOLDER_RE = re.compile(
    r"[$%{\[].*|[\w.]+[(\[].*|(.)\1+|(?:self|this|env|config|settings)\..*|[0-9]{1,5}"
    r"|(?i:null|none|nil|true|false|required|optional|string|str|redacted|hidden|expired|invalid)"
)
_STRICT_REGEXES = {
    kind: regex.compile(pattern) for kind, pattern in _STRICT_PATTERNS.items()
}
_LOOSE_REGEXES = [(kind, regex.compile(pattern)) for kind, pattern in _LOOSE_PATTERNS]
_NUMBER_GROUP_RE = re.compile(r"[+(]{0,2}[0-9](?:[().\-/]{0,2}[0-9])*+\)?")
_DIGIT_COUNT_RANGES = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "ssn": range(9, 10),
}
_MAX_DIGITS = 19

# Cue words that tend to precede each kind of PII, and those that precede non-PII numbers and codes.
CUES = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "host", "address", "client", "login", "server"),
    "card": ("card", "visa", "mastercard", "credit", "carte", "karte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "taxpayer", "passport"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "bearer", "apikey"),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "part",
    "serial",
    "version",
    "build",
    "commit",
    "checksum",
    "ref",
    "total",
)
_CONTEXT_CHARACTERS = 40
_NO_CUE_DISTANCE = 9
# A number may continue after a space, unless what follows is an IP address.
_MORE_DIGITS_RE = re.compile(r" (?![0-9]{1,3}(?:\.[0-9]{1,3}){3})[0-9]")
_DATE_RE = re.compile(
    r"(?:19|20)\d\d[-./][01]\d[-./][0-3]\d|[0-3]?\d[-./][0-3]?\d[-./](?:19|20)\d\d(?!\d)"
)


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_valid_strict_match(kind: str, text: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in text.split(".")
        )
    if kind == "card":
        return 14 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(_extract_digits(text)) <= 15


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, line) for each line that passes the prefilter. Spans never cross a newline."""
    offset = 0
    for line in text.split("\n"):
        if re.search(PREFILTER_PATTERN, line):
            yield offset, line
        offset += len(line) + 1


def certain_spans(text: str) -> list[Span]:
    """Return the rule-based spans: the leftmost non-overlapping matches of each strict pattern that pass validation."""
    return [
        Span(kind, offset + match.start(), offset + match.end())
        for offset, line in _iter_candidate_lines(text)
        for kind, pattern in _STRICT_REGEXES.items()
        for match in pattern.finditer(line)
        if _is_valid_strict_match(kind, match[0])
    ]


def _find_number_candidates(line: str) -> Iterator[Span]:
    """Yield every run of number groups, separated by single spaces, whose digit count fits a numeric PII kind."""
    groups = [
        (match.start(), match.end(), len(_extract_digits(match[0])))
        for match in _NUMBER_GROUP_RE.finditer(line)
    ]
    for index, (start, _, _) in enumerate(groups):
        digit_count, expected_start = 0, start
        for group_start, group_end, group_digits in groups[index : index + _MAX_DIGITS]:
            if group_start != expected_start:
                break
            digit_count, expected_start = digit_count + group_digits, (
                group_end + 1 if line[group_end : group_end + 1] == " " else None
            )
            end = group_end - (line[group_end - 1] == ")")
            yield from (
                Span(kind, start, end)
                for kind, valid_counts in _DIGIT_COUNT_RANGES.items()
                if digit_count in valid_counts
            )


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that might be PII. Candidates may overlap."""
    for offset, line in _iter_candidate_lines(text):
        for kind, pattern in _LOOSE_REGEXES:
            yield from (
                Span(kind, offset + match.start(), offset + match.end())
                for match in pattern.finditer(line)
            )
        for match in (
            match
            for pattern in _SECRET_VALUE_REGEXES
            for match in pattern.finditer(line)
        ):
            yield Span("secret", offset + match.start(1), offset + match.end(1))
        yield from (
            Span(kind, offset + start, offset + end)
            for kind, start, end in _find_number_candidates(line)
        )


def _is_well_formed(kind: str, text: str) -> bool:
    """Return whether a candidate passes the checksum or syntax check for its kind."""
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(text))
        except ValueError:
            return False
    if kind == "card":
        return passes_luhn(_extract_digits(text))
    if kind == "iban":
        return iban_remainder(text.replace(" ", "")) == 1
    patterns = {
        "email": rf".*{_AT}.*{_DOT}[A-Za-z]{{2,}}",
        "phone": r"\+.*|(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|0\d{1,4}(?:[ ./-]\d{2,8}){1,4}",
        "ssn": r"\d{3}-\d\d-\d{4}",
        "secret": r"AKIA[A-Z0-9]{16}|(?:sk|pk|ghp|xox[bp])[_-].*",
    }
    return len(text) <= 256 and bool(re.fullmatch(patterns[kind], text))


def _cue_distance(words: list[str], cues: tuple[str, ...]) -> int:
    return next(
        (distance for distance, word in enumerate(reversed(words)) if word in cues),
        _NO_CUE_DISTANCE,
    )


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: its kind and format, followed by its surrounding context."""
    span_text = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    right_context = text[span.end : span.end + 2]
    digit_group_lengths = [len(group) for group in re.findall("[0-9]+", span_text)] or [
        0
    ]
    preceding_words = re.findall(r"[^\W\d_]+", left_context.lower())
    features = [
        *(span.kind == kind for kind in KINDS),
        _is_well_formed(span.kind, span_text),
        bool(_DATE_RE.match(span_text)),
        len(span_text),
        sum(digit_group_lengths),
        len(digit_group_lengths),
        digit_group_lengths[0],
        digit_group_lengths[-1],
        max(digit_group_lengths),
        sum(map(str.isupper, span_text)),
        *(span_text.count(separator) for separator in " .-+(:"),
        sum(
            bool(re.search(char_class, span_text[1:]))
            for char_class in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w ]")
        ),
        bool(_PLACEHOLDER_RE.fullmatch(span_text)),
        bool(_SECRET_ASSIGNMENT_RE.search(left_context)),
        bool(re.search(rf"{_URL_USER_PATTERN}\Z", left_context)),
        right_context[:1] in "\"',;<@. \t\r\n",
        bool(re.search(r"\w[.:/-]?\Z", left_context)),
        bool(re.match(r"[.:/-]?\w", right_context)),
        bool(re.search(r"[0-9)] \Z", left_context)),
        bool(_MORE_DIGITS_RE.match(text, span.end)),
        bool(re.search(r"""[=:] ?["']?\Z""", left_context)),
        _cue_distance(preceding_words, CUES[span.kind]),
        _cue_distance(preceding_words, NON_PII_CUES),
    ]
    return [float(feature) for feature in features]
