"""Personal data in texts, found by anchors and confirmed by small parsers.

One pass of an Aho-Corasick automaton over a text finds the characters and words
that personal data cannot do without: at-signs, plus signs, digits, `://`, and
cues such as `token` or `account`.  From each anchor a parser for its kind walks
to both ends of the candidate and checks it.  Work and memory grow with the
length of a text, whatever it holds.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In the order in which spans are listed; those after `phone` need a cue or a checksum of their own.
KINDS = ["email", "ip", "card", "phone", "iban", "account", "login", "secret"]

_DIGITS = "0123456789"
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# Words before the number of an account or a document, and before a secret.
ACCOUNT_CUES = ["account", "acct", "konto", "kontonummer", "compte", "cuenta", "ssn", "passport"]
SECRET_CUES = ["token", "password", "passwd", "secret", "api_key", "apikey", "api key"]

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?:[ ]?(?i:no|nr|num|number)\b\.?)?[ ]{0,2}[:=#]?[ ]{0,2}([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19})(?![A-Za-z0-9])")
_LOGIN = re.compile(r"([^\s/?#@:]++:[^\s/?#@]++)@(?=[A-Za-z0-9\[])")
_SECRET = re.compile(r"""["']?[ ]{0,3}[:=][ ]{0,3}["']?([A-Za-z0-9_+/.~-]{8,}+)""")

Span = tuple[int, int] | None


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in _DIGITS)


class _Finder:
    """Parsers of one text.  Each gets an anchor's place and returns the candidate's
    ends and whether it holds; `free` is where the next one of a kind may start."""

    def __init__(self, text: str):
        self.text = text
        self.free = dict.fromkeys(KINDS, 0)
        self.found: list[tuple[int, int, int]] = []

    def take(self, kind: str, start: int, end: int, holds: bool) -> None:
        self.free[kind] = end
        if holds:
            self.found.append((KINDS.index(kind), start, end))

    def at_sign(self, start: int, end: int) -> None:
        domain = _DOMAIN.match(self.text, end)
        if not domain:
            return
        first = start
        while first > self.free["email"] and self.text[first - 1] in _LOCAL_PART:
            first -= 1
        if first < start:
            self.take("email", first, domain.end(), True)

    def plus(self, start: int, end: int) -> None:
        phone = _PHONE.match(self.text, start)
        if phone:
            self.take("phone", start, phone.end(), 9 <= len(_digits(phone[0])) <= 15)

    def digit(self, start: int, end: int) -> None:
        if start >= self.free["card"]:
            card = _CARD.match(self.text, start)
            if card:
                number = card[0].replace(" ", "").replace("-", "")
                self.take("card", start, card.end(), 13 <= len(number) <= 19 and _luhn(number))
        if start and self.text[start - 1] in _DIGITS:
            return  # inside a number, where neither an address nor an account begins
        if start >= self.free["ip"]:
            address = _IP.match(self.text, start)
            if address:
                parts = [p.lstrip("0") or "0" for p in address.groups()]
                self.take("ip", start, address.end(), all(len(p) <= 3 and int(p) <= 255 for p in parts))
        if start - 2 >= self.free["iban"]:
            self.iban(start - 2)

    def iban(self, start: int) -> None:
        if start and self.text[start - 1].isalnum():
            return
        account = _IBAN.match(self.text, start)
        if account:
            compact = account[0].replace(" ", "")
            value = int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4]))
            if value % 97 == 1:
                self.take("iban", start, account.end(), True)

    def value_after(self, kind: str, pattern: re.Pattern) -> Callable[[int, int], None]:
        def parse(start: int, end: int) -> None:
            value = pattern.match(self.text, end)
            if value and value.start(1) >= self.free[kind] and re.search("[0-9]", value[1]):
                self.take(kind, *value.span(1), True)

        return parse

    def run(self) -> list[tuple[int, int, int]]:
        parsers = {
            "@": self.at_sign,
            "+": self.plus,
            "0": self.digit,
            "://": self.value_after("login", _LOGIN),
            "account": self.value_after("account", _ACCOUNT),
            "secret": self.value_after("secret", _SECRET),
        }
        for last, (parser, length) in _anchors().iter(self.text):
            parsers[parser](last + 1 - length, last + 1)
        return sorted(self.found)


_automaton: ahocorasick.Automaton | None = None


def _anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors, built once per worker."""
    global _automaton
    if _automaton is None:
        built = ahocorasick.Automaton()
        anchors = {"@": "@", "+": "+", "://": "://"} | dict.fromkeys(_DIGITS, "0")
        for cues, parser in ((ACCOUNT_CUES, "account"), (SECRET_CUES, "secret")):
            anchors |= {form: parser for cue in cues for form in (cue, cue.capitalize(), cue.upper())}
        for anchor, parser in anchors.items():
            built.add_word(anchor, (parser, len(anchor)))
        built.make_automaton()
        _automaton = built
    return _automaton


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of all personal data in `text`, by kind, then start.

    Spans of one kind do not overlap; those of different kinds may.
    """
    return [(KINDS[kind], start, end) for kind, start, end in _Finder(text).run()]


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add `spans` to `docs`, one row per input row: an array of (kind, start, end).

    Null and empty texts have no spans.  An input column named `spans` is
    replaced; all others stay as they are, with repeated rows.
    """
    kept = docs.drop("spans")
    layout = kept.select("*", F.lit(None).cast(SPANS).alias("spans")).schema
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "")] for t in batch["text"]]
            yield pa.RecordBatch.from_pydict({n: batch[n] for n in batch.schema.names} | {"spans": pa.array(spans, kind)})

    return kept.mapInArrow(run, layout)


def span_list(spans: Column, kinds: list[str] | None = None) -> Column:
    """Spans as text, `kind:start:end` joined by commas; only those of `kinds` where given."""
    wanted = spans if kinds is None else F.filter(spans, lambda s: s["kind"].isin(kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
