"""Secret spans against plain patterns, and the models on held-out strings; all secrets here are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from carelake.llm.secret_scan import _ratio, base_spans, made_samples, samples, scan, train

ASSIGN = re.compile(r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def plain(text: str) -> list[tuple]:
    out = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(out + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_base_spans_equal_a_plain_search(spark):
    rng = random.Random(8)
    parts = ["token", "API_key", "PassWord", "=", ": ", '"', "abc", "token=abc", "😀", "é ", "AKIA", "ABCDEFGH01234567", "0a1b2c3d4e5f", "\n", " ", "."]
    texts = ["", "token=abcdef", "f" * 24, "token = 'abcdefg' " * 3000] + ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1500)]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i: [tuple(s) for s in r.s] for r in table.select("i", base_spans(F.col("t")).alias("s")).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def random_string(rng: random.Random) -> str:
    return "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=rng.randint(24, 44)))


def identifier(rng: random.Random) -> str:
    words = ["user", "account", "total", "count", "request", "handler", "monthly", "report", "index", "value", "2024", "v2"]
    return rng.choice("_-").join(rng.choices(words, k=6))


def test_models_tell_held_out_strings_apart(spark):
    rng = random.Random(9)
    make = lambda n: [(random_string(rng), True) for _ in range(n)] + [(identifier(rng), False) for _ in range(n)]
    weights = train(spark.createDataFrame(make(2000), "value string, secret boolean"))
    held_out = spark.createDataFrame(make(500), "value string, secret boolean")
    right = held_out.where((_ratio(F.col("value"), weights) > 0) == F.col("secret")).count()
    assert right >= 980
    key = random_string(rng) + "7q"
    rows = [(1, f"see {key} and user_account_total_count_2024_v2"), (2, f"token={key}"), (3, None), (1, f"see {key} and so on")]
    got = [(r.doc_id, len(r.base), [tuple(s) for s in r.random]) for r in scan(spark.createDataFrame(rows, "doc_id long, text string"), weights).collect()]
    span = [(4, 3, 4 + len(key), "random")]
    assert sorted(got) == [(1, 0, span), (1, 0, span), (2, 1, []), (3, 0, [])]
    docs = spark.createDataFrame([(1, f"the ordinary words around token={'0123456789abcdef' * 2} here")], "doc_id long, text string")
    assert {r.secret for r in samples(docs).collect()} == {True, False}
    assert scan(docs, []).first().random == []


LONG_WORDS = (
    "internationalization congratulations responsibilities Donaudampfschifffahrt acknowledgement straightforward uncharacteristically anticonstitutionnellement "
    "Rechtsschutzversicherung thoroughbred knowledgeable rhythmically psychophysics getHTTPResponseCode XMLHttpRequestFactory max_connections_per_host "
    "articles/2024/05/31/weather-report 2024-05-31T12 application/x-www-form-urlencoded jquery-3-7-min ==================== --------------x aaaaaaaaaaaaaaaaaaaa "
    "Mississippi-Ohio hippopotamuses Liechtenstein-Vaduz extraordinarily Wohnungseigentum"
).split()


def test_a_corpus_without_known_secrets_still_finds_random_strings(spark):
    """Short keys and keys without digits too, and long words, paths, dates and rulers are left alone."""
    rng = random.Random(10)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
    keys = ["".join(rng.choices(letters + "0123456789" * (i % 2), k=14 + i % 12)) for i in range(400)]
    docs = spark.createDataFrame([(i, f"my key {k} is here") for i, k in enumerate(keys)] + [(-1, " ".join(LONG_WORDS)), (-2, None)], "doc_id long, text string")
    weights = train(samples(docs.where("false")))
    got = {r.doc_id: [tuple(s)[:3] for s in r.random] for r in scan(docs, weights).collect()}
    assert sum(got[i] == [(7, 3, 7 + len(k))] for i, k in enumerate(keys)) >= 380
    found = [" ".join(LONG_WORDS)[a:b] for a, _, b in got[-1]]
    assert (found, got[-2]) == ([], [])


def test_a_text_with_very_many_tokens_is_scanned_in_one_pass(spark):
    text = "user_account_total " * 60000 + "Zq8RtX2mVb7LkP4w" + " monthly-report-index" * 60000
    row = scan(spark.createDataFrame([(1, text)], "doc_id long, text string"), train(made_samples(spark))).first()
    assert [(s.start, s.end) for s in row.random] == [(19 * 60000, 19 * 60000 + 16)]
