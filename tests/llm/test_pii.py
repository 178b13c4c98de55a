"""Pseudonyms: permutations within each format; all personal data here is made up for the tests."""

from __future__ import annotations

import re

from carelake.llm.pii import _account_check, _luhn, _replace, permute, pseudonym, pseudonymize

KEY = b"a key for tests"


def test_permutation_of_small_sets():
    for size in (1, 2, 10, 97, 1000):
        assert sorted(permute(x, size, KEY, "t") for x in range(size)) == list(range(size))
    assert [permute(x, 1000, b"other", "t") for x in range(99)] != [permute(x, 1000, KEY, "t") for x in range(99)]


def test_values_keep_their_format():
    account = f"DE{_account_check('DE', '370400440532013000'):02}370400440532013000"
    for kind, value, form in [
        ("card", "4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"), ("phone", "+1 (743) 555-3824", r"\+1 \([2-9]\d\d\) \d{3}-\d{4}"),
        ("address", "217.94.102.185", r"\d+(\.\d+){3}"), ("security", "078-05-1120", r"\d{3}-\d\d-\d{4}"),
        ("day", "1987-02-28", r"\d{4}-[01]\d-[0-3]\d"), ("day", "28/02/1987", r"[0-3]\d/[01]\d/\d{4}"),
        ("email", "Ann.b_7", r"[A-Z][a-z]{2}\.[a-z]_\d"), ("account", account, r"DE\d{20}"),
    ]:
        new = pseudonym(kind, value, KEY)
        assert new != value and re.fullmatch(form, new) and new == pseudonym(kind, value, KEY)
        if kind == "card":
            assert _luhn(re.sub(r"\D", "", new)) == 0
        assert pseudonym(kind, new, KEY) != new
    for kind, value in [("card", "4111 1111 1111 1112"), ("address", "300.1.1.1"), ("day", "2024-02-30"), ("security", "000-12-3456")]:
        assert pseudonym(kind, value, KEY) == value


def test_values_beside_other_numbers_and_words_are_found():
    card, account = "4111 1111 1111 1111", f"BE{_account_check('BE', '539007547034'):02} 5390 0754 7034"
    for text, value in [
        (f"{card} 12/27", card), (f"{card} 123", card), ("378282246310005 1234", "378282246310005"), (f"no. 7 {card}", card), (f"1234 {card}", card),
        (f"{account} EUR", account), (f"{account} AND BIC", account), ("on 12/25/2020", "12/25/2020"), ("on 12.25.2020.", "12.25.2020"),
    ]:
        new, spans = _replace(text, KEY)
        at = text.index(value)
        assert len(spans) == 1 and spans[0][1:] == (at, len(value)), text
        assert new[:at] == text[:at] and new[at + len(value) :] == text[at + len(value) :] and value not in new
    assert re.fullmatch(r"[01]\d/[0-3]\d/\d{4}", pseudonym("day", "12/25/2020", KEY))
    table = "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 9 1 2 3"
    assert _replace(table, KEY) == (table, []) and pseudonym("day", "02/30/2020", KEY) == "02/30/2020"


def test_texts_link_and_clean_ones_stay(spark):
    texts = [
        "Write to ann.lee.92@mail2.example.com### or 4111111111111111, +1 (743) 555-3824.",
        "4111111111111111 again, from ann.lee.92@mail2.example.com on 1987-02-28", "Chapter 2.0. holds 1234567890123456 and 30% of 12", None, "", "é " * 50_000 + "10.20.30.40",
    ]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = sorted(pseudonymize(spark.createDataFrame(rows, "doc_id long, text string, replaced string"), KEY).collect())
    assert [len(r.replaced) for r in got] == [3, 3, 0, 0, 0, 1]
    assert [got[i].text for i in (2, 3, 4)] == texts[2:5]
    named = [{s.kind: r.text[s.start : s.start + s.length] for s in r.replaced} for r in got]
    assert named[0]["card"] == named[1]["card"] and named[0]["email"] == named[1]["email"]
    assert re.fullmatch(r"Write to [a-z]{3}\.[a-z]{3}\.\d\d@mail2\.example\.com### or \d{16}, \+1 \(\d{3}\) \d{3}-\d{4}\.", got[0].text)
    assert pseudonymize(spark.createDataFrame([], "text string"), KEY).count() == 0
