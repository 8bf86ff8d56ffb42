"""Regex-detectable PII entity types, used when sanitising text."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Mention(NamedTuple):
    """An entity's span in a text, in code points, with its canonical ``value``."""

    kind: str
    start: int
    end: int
    value: str


class EntityType(NamedTuple):
    """Detection and normalisation rules for one type of entity.

    Attributes:
        pattern: Regex that finds leftmost, non-overlapping candidates.
        hint: RE2 prefilter that must match every text containing a mention. Other texts are skipped.
        value_of: Returns a candidate's canonical value, or ``None`` if it is invalid.
    """

    name: str
    pattern: str
    hint: str
    value_of: Callable[[str], str | None] = str.lower

    def mentions(self, text: str) -> Iterator[Mention]:
        """Yield the valid matches. Scanning resumes after an invalid match, not inside it."""
        for match in re.finditer(self.pattern, text):
            if (value := self.value_of(match[0])) is not None:
                yield Mention(self.name, *match.span(), value)


def _normalise_email(candidate: str) -> str | None:
    return candidate.lower() if "@" in candidate else None


def _normalise_ip(candidate: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in candidate.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card(candidate: str) -> str | None:
    digits = re.sub("[^0-9]", "", candidate)
    if not 13 <= len(digits) <= 19:
        return None
    luhn_doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (
        digits if (luhn_doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0 else None
    )


def _normalise_phone(candidate: str) -> str | None:
    digits = re.sub("[^0-9]", "", candidate)
    return digits if 9 <= len(digits) <= 15 else None


# Long runs of letters or digits are scanned only once: the email pattern consumes a run even without
# a domain, and the IP pattern cannot start inside one. Both would otherwise take quadratic time.
IDENTIFIERS = (
    EntityType(
        "email",
        r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        "@",
        _normalise_email,
    ),
    EntityType(
        "ip", r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", r"[0-9](\.[0-9]+){3}", _normalise_ip
    ),
    EntityType(
        "card", r"[0-9](?:[ -]?[0-9])+", r"[0-9]([ -]?[0-9]){12}", _normalise_card
    ),
    EntityType("phone", r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _normalise_phone),
)
