"""Replace personal data by pseudonyms of the same format.

Card, phone and social security numbers, dates, addresses of mail and of
computers, and long hexadecimal keys are numbered within their format. A keyed
Feistel network permutes these numbers, so a value gets the same valid-looking
pseudonym in every document, and only the key leads back.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame

from qualigate.llm.text_bytes import pieces

_ROUNDS = 8
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
_CACHE_SIZE = 100_000

_EMAIL = r"[A-Za-z0-9][\w.+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])"
_IP = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)"
_DATE = r"(?:(?:19|20)\d\d(?:-\d\d-|/\d\d/)\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})"
_SSN = r"\d{3}-\d\d-\d{4}"
_PHONE = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}|[2-9]\d\d[ .-][2-9]\d\d)[ .-]\d{4}"
_GROUPED_CARD = r"\d{4}[ -](?:\d{4}[ -]\d{4}[ -]\d{4}|\d{6}[ -]\d{4,5})(?!\w)"
# A card may run on into short numbers behind it, but not into other data. A
# short number in front of a card is no part of it.
_GAP = rf"[ -](?!(?:{_IP}|{_DATE}|{_SSN}|{_PHONE})(?!\w)|{_EMAIL})"
_CARD = rf"(?=\d[\d -]{{12}})(?!\d{{1,3}}[ -](?:{_GROUPED_CARD}|\d{{13,19}}(?!\w)))\d(?:(?:{_GAP})?\d){{12}}(?:(?:{_GAP}(?!{_GROUPED_CARD}))?\d){{0,6}}"

PATTERN = re.compile(
    rf"(?P<email>(?<![\w.+-]){_EMAIL})"
    r"|(?<![\w.])(?:"
    r"(?P<key>(?=[0-9a-f]*\d)(?=[0-9a-f]*[a-f])[0-9a-f]{32,128}|(?=[0-9A-F]*\d)(?=[0-9A-F]*[A-F])[0-9A-F]{32,128})"
    rf"|(?P<ip>{_IP})|(?P<date>{_DATE})|(?P<ssn>{_SSN})|(?P<phone>{_PHONE})|(?P<card>{_CARD})"
    r")(?![\w])"
    r"|(?P<plus>\+1[ .-]?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4})(?!\w)",
    re.ASCII,
)


class Permutation:
    """A keyed permutation of the numbers 0 to n - 1."""

    def __init__(self, key: bytes, n: int, name: str, backwards: bool = False):
        self.key, self.n, self.name, self.backwards = key, n, name.encode(), backwards
        self.half = max(1, ((n - 1).bit_length() + 1) // 2)

    def _mix(self, i: int, value: int) -> int:
        data = b"%s|%d|%d|%d" % (self.name, self.n, i, value)
        return int.from_bytes(hashlib.blake2b(data, key=self.key, digest_size=64).digest(), "little") & ((1 << self.half) - 1)

    def __call__(self, x: int) -> int:
        while True:  # a number outside the range is permuted on until it is inside
            left, right = x >> self.half, x & ((1 << self.half) - 1)
            if self.backwards:
                for i in reversed(range(_ROUNDS)):
                    left, right = right ^ self._mix(i, left), left
            else:
                for i in range(_ROUNDS):
                    left, right = right, left ^ self._mix(i, right)
            x = (left << self.half) | right
            if x < self.n:
                return x


def luhn_digit(payload: str) -> str:
    """The check digit that card numbers carry after `payload`."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(payload)))
    return str(-total % 10)


def _refill(pattern: str, digits: str) -> str:
    """`pattern` with its digits replaced in order by `digits`."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in pattern)


class Pseudonymiser:
    """Replaces the personal data of a text; with `backwards`, restores it."""

    def __init__(self, key: bytes, backwards: bool = False):
        self.key, self.backwards = key, backwards
        self.seen: dict[tuple[str, str], str | None] = {}
        self.rules: dict[str, Callable[[str], str | None]] = {
            "email": self.email, "key": self.hexadecimal, "ip": self.ip, "date": self.day,
            "ssn": self.ssn, "card": self.card, "phone": self.phone, "plus": self.phone,
        }

    def permute(self, x: int, n: int, name: str) -> int:
        return Permutation(self.key, n, name, self.backwards)(x)

    def letters(self, value: str, name: str) -> str:
        """Each letter stays a letter of its case and each digit a digit."""
        sizes = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in value]
        first = [ord("0" if c.isdigit() else "a" if c.islower() else "A") if n > 1 else ord(c) for c, n in zip(value, sizes)]
        x, n = 0, 1
        for c, base, size in zip(value, first, sizes):
            x, n = x * size + ord(c) - base, n * size
        x, out = self.permute(x, n, name), []
        for base, size in zip(reversed(first), reversed(sizes)):
            x, rest = divmod(x, size)
            out.append(chr(base + rest))
        return "".join(reversed(out))

    def email(self, value: str) -> str:
        user, _, host = value.partition("@")
        name, _, top = host.rpartition(".")
        return f"{self.letters(user, 'user')}@{self.letters(name, 'host')}.{top}"

    def hexadecimal(self, value: str) -> str:
        new = f"{self.permute(int(value, 16), 16 ** len(value), 'key'):0{len(value)}x}"
        return new.upper() if value.isupper() else new

    def ip(self, value: str) -> str | None:
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255 or value != ".".join(map(str, parts)):
            return None
        x = self.permute(int.from_bytes(bytes(parts), "big"), 2**32, "ip")
        return ".".join(map(str, x.to_bytes(4, "big")))

    def day(self, value: str) -> str | None:
        form = {"-": "%Y-%m-%d", "/": "%Y/%m/%d" if value[4] == "/" else "%m/%d/%Y", ".": "%d.%m.%Y"}[re.sub(r"\d", "", value)[0]]
        digits = re.sub(r"\D", "", value)
        year, month, day = {"%Y": (digits[:4], digits[4:6], digits[6:]), "%m": (digits[4:], digits[:2], digits[2:4]), "%d": (digits[4:], digits[2:4], digits[:2])}[form[:2]]
        try:
            then = date(int(year), int(month), int(day))
        except ValueError:
            return None
        if not _FIRST_DAY <= then <= _LAST_DAY:
            return None
        new = _FIRST_DAY + timedelta(days=self.permute((then - _FIRST_DAY).days, (_LAST_DAY - _FIRST_DAY).days + 1, "date"))
        return new.strftime(form)

    def ssn(self, value: str) -> str | None:
        area, group, serial = map(int, value.split("-"))
        areas = [a for a in range(1, 900) if a != 666]
        if area not in areas or not group or not serial:
            return None
        x = self.permute((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999, "ssn")
        x, serial = divmod(x, 9999)
        area, group = divmod(x, 99)
        return f"{areas[area]:03}-{group + 1:02}-{serial + 1:04}"

    def card(self, value: str) -> str | None:
        """Replaces the longest part with a right check digit that ends before a
        separator; what follows it, such as an expiry date, stays."""
        for end in [len(value), *(m.start() for m in reversed(list(re.finditer("[ -]", value))))]:
            digits = re.sub(r"\D", "", value[:end])
            if len(digits) < 13:
                return None
            if luhn_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1:
                return _refill(value[:end], self.card_number(digits)) + value[end:]
        return None

    def card_number(self, digits: str) -> str:
        size, new = len(digits) - 2, digits  # the first digit names the network
        while True:
            new = digits[0] + f"{self.permute(int(new[1:-1]), 10**size, 'card'):0{size}}"
            new += luhn_digit(new)
            # With this digit kept as well, longer parts that failed still fail,
            # so the same part is found on the way back.
            if luhn_digit(new) == luhn_digit(digits):
                return new

    def phone(self, value: str) -> str:
        digits = re.sub(r"\D", "", value)
        head, number = digits[:-10], digits[-10:]
        area, exchange, line = int(number[:3]), int(number[3:6]), int(number[6:])
        # Codes under 200 stay under 200, so the pseudonym is found as well.
        (low_a, size_a), (low_e, size_e) = ((200, 800) if code >= 200 else (0, 200) for code in (area, exchange))
        x = self.permute(((area - low_a) * size_e + exchange - low_e) * 10_000 + line, size_a * size_e * 10_000, "phone")
        x, line = divmod(x, 10_000)
        area, exchange = divmod(x, size_e)
        return _refill(value, f"{head}{area + low_a:03}{exchange + low_e:03}{line:04}")

    def __call__(self, text: str) -> tuple[str, Counter]:
        """The new text, and how many values of each kind were replaced."""
        found: Counter = Counter()

        def replace(match: re.Match) -> str:
            kind, value = match.lastgroup, match.group()
            if (kind, value) not in self.seen:
                if len(self.seen) >= _CACHE_SIZE:
                    self.seen.clear()
                self.seen[kind, value] = self.rules[kind](value)
            new = self.seen[kind, value]
            if new is None:
                return value
            found["phone" if kind == "plus" else kind] += 1
            return new

        return PATTERN.sub(replace, text), found


def pseudonymise(docs: DataFrame, key: str, backwards: bool = False) -> DataFrame:
    """`doc_id`, `text` with pseudonyms, `n_replaced` and `kinds`, the sorted
    kinds of data found.

    Numbers and dates are replaced only if they are valid: cards by their check
    digit, dates by the calendar, addresses and social security numbers by
    their ranges. Phone numbers may have any area code after +1 or in brackets;
    elsewhere area code and exchange must start with 2 to 9. `backwards`
    restores the values with the same key.

    - A missing text stays missing, an empty one empty.
    - Repeated rows stay; each row is handled by itself.
    - An empty table gives an empty result; other columns are ignored.
    """
    secret = hashlib.sha256(key.encode()).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = Pseudonymiser(secret, backwards)
        for batch in pieces(batches):
            done = [(None, Counter()) if t is None else change(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([t for t, _ in done], pa.string()),
                    pa.array([sum(c.values()) for _, c in done], pa.int64()),
                    pa.array([sorted(c) for _, c in done], pa.list_(pa.string())),
                ],
                ["doc_id", "text", "n_replaced", "kinds"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, n_replaced long, kinds array<string>")
