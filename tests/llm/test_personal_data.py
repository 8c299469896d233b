"""Personal data against plain searches with the same patterns, and on made-up texts."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.llm import personal_data


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else (2 * int(d) - 9 if d > "4" else 2 * int(d))
    return total % 10 == 0


def plain_search(text: str) -> list[tuple[str, int, int]]:
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, holds in patterns for m in re.finditer(pattern, text) if holds(m)]


# made-up fragments that make and break each pattern
FRAGMENTS = [
    "a.b@c.de", "@", "x@y", ".com", "é", "😀", "10.0.0.1", "255.255.", "256", ".", "1", "00", "+1 (202) 555-0143", "+",
    "4111 1111 1111 1111", "4111111111111111", "-", " ", "\t", "5500-0055-5555-5559", "(", "token", "\n", "7.7.7.7.7", "_%",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_common_kinds_equal_a_plain_search(text):
    common = [s for s in personal_data.find_spans(text) if s[0] in ("email", "ip", "card", "phone")]
    assert common == plain_search(text)


def test_kinds_that_need_a_cue_or_checksum():
    # made-up credentials and account numbers; the IBAN is the usual documentation example
    text = (
        'token = "24be6443a9" and a token of thanks; see https://ann:pw1@host.example/x. '
        "IBAN DE89 3704 0044 0532 0130 00, not DE89 3704 0044 0532 0130 01. Account no. 1234-5678, account of 12 days."
    )
    found = {(kind, text[a:b]) for kind, a, b in personal_data.find_spans(text)}
    assert {f for f in found if f[0] not in ("email", "card")} == {
        ("secret", "24be6443a9"),
        ("login", "ann:pw1"),
        ("iban", "DE89 3704 0044 0532 0130 00"),
        ("account", "1234-5678"),
    }


def test_long_texts_take_linear_time():
    for text in ("a" * 500_000, "1" * 500_000, "1." * 250_000, "a@" * 250_000, "+1 " * 200_000, "+1" + " " * 400_000, "://a:" * 100_000):
        assert len(personal_data.find_spans(text)) <= 62_500


def test_rows_stay_and_odd_texts_have_no_spans(spark):
    rows = spark.createDataFrame([(1, None, "s"), (1, None, "s"), (2, "", "t"), (None, "é 10.0.0.1", "u")], "doc_id long, text string, spans string")
    found = personal_data.find_personal_data(rows)
    text = found.select("doc_id", "text", personal_data.span_list(found.spans).alias("spans"))
    assert sorted(map(tuple, text.collect()), key=str) == [(1, None, ""), (1, None, ""), (2, "", ""), (None, "é 10.0.0.1", "ip:2:10")]
    assert personal_data.find_personal_data(rows.limit(0)).count() == 0
