"""Pseudonyms for personal data that keep its format.

Numbers that pass their own checks (payment cards, bank accounts, network
addresses, phone and social security numbers), valid dates and e-mail
addresses are replaced by others of the same format.  Each format is a numbered
set of values, and a keyed Feistel network permutes the numbers: equal values
get equal pseudonyms in every document, different ones stay different, and
without the key neither can be undone.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from datetime import date, timedelta
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROUNDS = 8
DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, LAST_DAY = date(1900, 1, 1), date(2099, 12, 31)
REPLACED = "array<struct<kind:string,start:int,length:int>>"

EMAIL = re.compile(r"(?<![\w.%+-])(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]{0,63})(?=@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9]))")
ACCOUNT = re.compile(r"(?<![A-Za-z0-9])(?P<account>[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
NUMBER = re.compile(
    r"(?=[+(\d])(?<![\w.])(?:"
    r"(?P<phone>\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}|\(?\d{3}\)?[ .-]\d{3}[.-]\d{4})"
    r"|(?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.\d)"
    r"|(?P<day>\d{4}-\d\d-\d\d|\d\d[/.]\d\d[/.]\d{4})"
    r"|(?P<security>\d{3}-\d\d-\d{4})"
    r"|(?P<card>\d(?:[ -]?\d){12,18})"
    r")(?!\w)"
)
#: Part of a longer row of digits that may be a card: groups of four digits or more, three in the last one.
CARD_PART = re.compile(r"[2-6]\d{3,}(?:[ -]\d{4,})*(?:[ -]\d{3})?")


def permute(x: int, size: int, key: bytes, kind: str) -> int:
    """The place of ``x`` in a keyed permutation of the numbers below ``size``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = x >> half, x & mask
        for i in range(ROUNDS):
            data = i.to_bytes(1, "big") + size.to_bytes((size.bit_length() + 7) // 8, "big") + right.to_bytes(width, "big")
            mixed = blake2b(data, key=key, digest_size=min(64, width + 8), person=kind.encode()).digest()
            left, right = right, left ^ int.from_bytes(mixed, "big") & mask
        x = left << half | right
        if x < size:  # else on to the next number of the cycle
            return x


def _permute_signs(text: str, alphabets: list[str], key: bytes, kind: str) -> str:
    """Permute the texts whose signs each come from their own alphabet; a sign with an empty one stays."""
    x, size = 0, 1
    for c, letters in zip(text, alphabets):
        if letters:
            x, size = x * len(letters) + letters.index(c), size * len(letters)
    if size == 1:
        return text
    x, out = permute(x, size, key, kind), []
    for c, letters in zip(reversed(text), reversed(alphabets)):
        if letters:
            x, i = divmod(x, len(letters))
            c = letters[i]
        out.append(c)
    return "".join(reversed(out))


def _alphabet(c: str) -> str:
    return next((a for a in (DIGITS, LOWER, LOWER.upper()) if c in a), "")


def _luhn(digits: str) -> int:
    """What the check digit at the end is off by."""
    d = [int(c) for c in reversed(digits)]
    return sum(d[::2] + [sum(divmod(2 * x, 10)) for x in d[1::2]]) % 10


def _spread(signs: str, form: str) -> str:
    """``signs`` in the places of letters and digits of ``form``."""
    left = iter(signs)
    return "".join(next(left) if c.isalnum() else c for c in form)


def _account_check(country: str, rest: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in f"{rest}{country}00")) % 97


@functools.lru_cache(100_000)
def pseudonym(kind: str, value: str, key: bytes) -> str:
    """The stand-in for a value of the kind, or the value itself if it fails the kind's checks."""
    signs = "".join(c for c in value if c.isalnum())
    if kind == "email":
        return _permute_signs(value, [_alphabet(c) for c in value], key, kind)
    if kind == "card":
        if _luhn(signs) or len(set(signs)) == 1:
            return value
        body = signs[0] + _permute_signs(signs[1:-1], [DIGITS] * (len(signs) - 2), key, kind)
        return _spread(f"{body}{-_luhn(f'{body}0') % 10}", value)
    if kind == "phone":
        fixed = len(re.match(r"\+?(\d*)", value)[1]) if value[0] == "+" else 0
        rest = signs[fixed:]
        first = "23456789" if rest[:1] in tuple("23456789") else "01"
        return _spread(signs[:fixed] + _permute_signs(rest, [first, *[DIGITS] * (len(rest) - 1)], key, kind), value)
    if kind == "address":
        parts = [int(p) for p in value.split(".")]
        if max(parts) > 255 or not 0 < parts[0] < 224:
            return value
        x = permute(int.from_bytes(bytes(parts), "big") - (1 << 24), 223 << 24, key, kind) + (1 << 24)
        return ".".join(map(str, x.to_bytes(4, "big")))
    if kind == "security":
        area, group, serial = map(int, value.split("-"))
        if area in (0, 666) or area > 899 or not group or not serial:
            return value
        x = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
        x, serial = divmod(permute(x, 898 * 99 * 9999, key, kind), 9999)
        area, group = divmod(x, 99)
        return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"
    if kind == "account":
        if int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 != 1:
            return value
        body = _permute_signs(signs[4:], [_alphabet(c) for c in signs[4:]], key, kind)
        return _spread(f"{signs[:2]}{_account_check(signs[:2], body):02}{body}", value)
    form = "%Y-%m-%d"
    parts = value.split("-")
    if len(parts) == 1:
        first, second, year = value.split(value[2])
        month_first = int(second) > 12
        parts = [year, first, second] if month_first else [year, second, first]
        form = value[2].join(["%m", "%d", "%Y"] if month_first else ["%d", "%m", "%Y"])
    try:
        day = date(*map(int, parts))
    except ValueError:
        return value
    if not FIRST_DAY <= day <= LAST_DAY:
        return value
    day = FIRST_DAY + timedelta(permute((day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, key, kind))
    return day.strftime(form)


def _pseudonyms(pattern: re.Pattern, text: str, key: bytes) -> Iterator[tuple[int, int, str, str]]:
    """``start, end, kind, pseudonym`` of each value.

    A match that fails its checks may be a value with a neighbour: it is tried
    again without its last groups, and then from its next group on.
    """
    at = failed = 0
    while m := pattern.search(text, at):
        start, at, kind, value = m.start(), m.end(), m.lastgroup, m[0]
        ends = [len(value)]
        if kind in ("card", "account"):
            ends += [s.start() for s in re.finditer("[ -]", value)][::-1]
        for end in ends:
            part = value[:end]
            if kind == "card" and (end < len(value) or start < failed) and not (CARD_PART.fullmatch(part) and sum(map(str.isdigit, part)) > 12):
                continue
            if kind == "account" and not ACCOUNT.fullmatch(part):
                continue
            if (new := pseudonym(kind, part, key)) != part:
                at = start + end
                yield start, at, kind, new
                break
        else:
            if len(ends) > 1:
                failed, at = max(failed, at), start + ends[-1] + 1


def _replace(text: str | None, key: bytes) -> tuple[str | None, list[tuple[str, int, int]]]:
    """The text with pseudonyms, and what was replaced where."""
    found = []
    patterns = [EMAIL] if text and "@" in text else []
    if text and re.search(r"\d", text):
        patterns += [NUMBER, ACCOUNT]
    for pattern in patterns:
        found += _pseudonyms(pattern, text, key)
    if not found:
        return text, []
    out, spans, at, size = [], [], 0, 0
    for start, end, kind, new in sorted(found):
        if start >= at:
            out += [text[at:start], new]
            spans.append((kind, size + start - at, len(new)))
            size += start - at + len(new)
            at = end
    return "".join([*out, text[at:]]), spans


def pseudonymize(docs: DataFrame, key: bytes, text: str = "text", spans: str = "replaced") -> DataFrame:
    """The rows of ``docs`` with pseudonyms in ``text``, and ``spans``: kind, start and length of each in the new text.

    ``key`` is up to 64 secret bytes.  Rows without personal data, NULL and
    empty texts are unchanged; a column that has the name of ``spans`` is dropped.
    """
    docs = docs.drop(spans)
    schema = StructType([*docs.schema.fields, *StructType.fromDDL(f"{spans} {REPLACED}").fields])
    place = docs.columns.index(text)
    kinds = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = zip(*[_replace(t, key) for t in batch.column(place).to_pylist()]) if len(batch) else ([], [])
            columns = [*batch.columns[:place], pa.array(texts, batch.schema[place].type), *batch.columns[place + 1 :]]
            listed = [[dict(zip(("kind", "start", "length"), s)) for s in row] for row in found]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(listed, kinds.field(spans).type)], schema.names)

    return docs.mapInArrow(run, schema)
