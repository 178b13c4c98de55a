"""Secrets in texts: fixed patterns, and strings that look random.

Two character Markov models are trained from labelled samples, one on secrets
and one on ordinary identifiers.  A token is reported if its letters follow each
other much more as in the first: by the log-likelihood ratio, summed over its
character pairs, so short tokens need clearer signs than long ones.  The samples
come from the texts themselves and from a small made-up set, so a corpus without
known secrets has models too.  All of it is DataFrame functions, so texts
never leave the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kind, pattern, group that holds the secret, and its least length. A match that is too short is dropped, not sought again.
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Tokens put to the models: those with a letter that are long enough to reach ``RANDOM``.
TOKEN = r"(?<![\p{L}\p{N}+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{12,}+(?![\p{L}\p{N}])"
IDENTIFIER = r"(?<![\p{L}\p{N}_-])[A-Za-z0-9][A-Za-z0-9_-]{5,63}(?![\p{L}\p{N}_-])"
#: Parts of the made-up identifiers.
WORDS = (
    "access account address array button cache client column config content count create current data default delete error event field file filter "
    "format group handler header image index input item key label length list load manager message method model name number object order output page "
    "parent path query read record request response result server service session size source start state string table target text time token type "
    "update user value version view width window write"
).split()
SIGNS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Ratio (in nats) from which a token counts as random.
RANDOM = 12.0
#: Weight of a pair's own frequency in the models, against that of its kind.
OWN = 0.7
MATCHES = "array<struct<start:int,end:int,size:int,value:string>>"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _found(text: Column, pattern: str, group: int, wanted: Callable[[Column], Column] | None = None) -> Column:
    """Start, end, length of the group and its text, for every match in order (code points); only those with a ``wanted`` text if given."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def add(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), F.length(part["value"]).alias("size"), part["value"].alias("value"))
        spans = F.concat(seen["spans"], F.array(span)).cast(MATCHES)
        if wanted:  # the spans are copied only where one is added
            spans = F.when(part["value"].isNotNull() & wanted(part["value"]), spans).otherwise(seen["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(MATCHES).alias("spans"))
    return F.aggregate(parts, first, add, lambda seen: seen["spans"])


def _spans(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    long = F.filter(_found(text, pattern, group), lambda s: s["size"] >= least)
    spans = F.transform(long, lambda s: F.struct(s["start"], F.lit(rank).alias("rank"), s["end"], F.lit(kind).alias("kind")))
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def base_spans(text: Column) -> Column:
    """``start, rank, end, kind`` of each match of the fixed patterns, by start and then by kind."""
    return F.array_sort(F.concat(*[_spans(text, rank, *pattern) for rank, pattern in enumerate(PATTERNS)]))


def made_samples(spark: SparkSession, number: int = 4000) -> DataFrame:
    """``value, secret``: made-up strings of each label, the same in every run."""
    pick = lambda n, part: F.pmod(F.xxhash64("id", F.lit(part)), F.lit(n)).cast("int")
    digest = F.sha2(F.col("id").cast("string"), 256)
    mixed = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    bare = F.regexp_replace(mixed, "[+/]", "")
    secret = F.element_at(F.array(mixed, bare, bare, F.upper(bare), F.lower(bare), F.left(digest, F.lit(40))), pick(6, 0) + 1)
    word = lambda part: F.element_at(F.array(*map(F.lit, WORDS)), pick(len(WORDS), part) + 1)
    joined = lambda sign: F.concat_ws(sign, word(1), word(2), word(3))
    camel = F.concat(word(1), F.initcap(word(2)), F.initcap(word(3)))
    day = F.date_add(F.lit("2000-01-01").cast("date"), pick(12000, 4)).cast("string")
    number_text = F.abs(F.xxhash64("id")).cast("string")
    ruler = F.repeat(F.substring(F.lit(SIGNS), pick(len(SIGNS), 7) + 1, F.lit(1)), 8)
    ordinary = F.element_at(
        F.array(joined("_"), joined("-"), joined("/"), camel, F.upper(joined("_")), F.concat(joined("_"), F.lit("_"), pick(100, 5)), day, number_text, ruler), pick(9, 6) + 1
    )
    labelled = F.array(F.struct(secret.alias("value"), F.lit(True).alias("secret")), F.struct(ordinary.alias("value"), F.lit(False).alias("secret")))
    return spark.range(number).select(F.inline(labelled))


def samples(docs: DataFrame, text: str = "text", tokens: int = 50000) -> DataFrame:
    """``value, secret``: up to ``tokens`` different labelled tokens of the texts, and the made-up ones.

    What the fixed patterns find is labelled secret, identifiers in the rest of
    the texts ordinary.  The tokens are those with the smallest hashes.
    """
    t = F.col(f"`{text}`")
    hits = F.concat(*[F.regexp_extract_all(t, F.lit(p), F.lit(g)) for _, p, g, _ in PATTERNS])
    hits = F.filter(hits, lambda v: F.length(v).between(16, 64) & v.rlike("[0-9]"))
    rest = t
    for _, p, _, _ in PATTERNS:
        rest = F.regexp_replace(rest, p, " ")
    ordinary = F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0))
    both = [F.struct(values.alias("values"), F.lit(secret).alias("secret")) for values, secret in ((hits, True), (ordinary, False))]
    labelled = docs.select(F.explode(F.array(*both)).alias("s")).select(F.explode("s.values").alias("value"), "s.secret").distinct()
    return labelled.orderBy(F.xxhash64("value"), "value", "secret").limit(tokens).union(made_samples(docs.sparkSession))


def train(labelled: DataFrame) -> list[float]:
    """The log-likelihood ratio of each pair of ``SIGNS``; empty if either label has no samples.

    What reaches the driver is one count for each pair and label.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, F.lit(2)))
    counts = (
        labelled.where("value is not null and length(value) > 1").select("secret", F.explode(pairs).alias("pair"))
        .groupBy("secret", "pair").count().collect()
    )
    by = {True: {}, False: {}}
    for r in counts:
        if all(c in SIGNS for c in r.pair):
            by[r.secret][r.pair] = r["count"]
    if not by[True] or not by[False]:
        return []
    kinds = [next(k for k, is_kind in enumerate((str.islower, str.isupper, str.isdigit, lambda c: True)) if is_kind(c)) for c in SIGNS]

    def chances(found: dict[str, int]) -> list[list[float]]:
        """How likely each sign follows each; partly by kind (lower case, upper case, digit, other), for pairs that the samples lack."""
        pairs = [[found.get(a + b, 0) for b in SIGNS] for a in SIGNS]
        by_kind = [[1 + sum(n for a, row in zip(kinds, pairs) for b, n in zip(kinds, row) if (a, b) == (k, m)) for m in range(4)] for k in range(4)]
        rough = [[by_kind[a][b] / sum(by_kind[a]) / kinds.count(b) for b in kinds] for a in kinds]
        return [[OWN * n / sum(row) + (1 - OWN) * q if any(row) else q for n, q in zip(row, near)] for row, near in zip(pairs, rough)]

    return [math.log(p / q) for secret, ordinary in zip(chances(by[True]), chances(by[False])) for p, q in zip(secret, ordinary)]


def _ratio(value: Column, weights: list[float]) -> Column:
    table = F.array(*[F.lit(w) for w in weights])
    sign = lambda i: F.instr(F.lit(SIGNS), F.substring(value, i, F.lit(1))) - 1
    return F.aggregate(
        F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
        lambda total, i: total + F.element_at(table, sign(i) * len(SIGNS) + sign(i + 1) + 1),
    )


def scan(docs: DataFrame, weights: list[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, base, random`` of each row: spans by the fixed patterns, and further ones by the models of ``train``.

    A NULL text counts as empty.  Random spans never overlap base ones.
    """
    rows = docs.select(F.col(f"`{key}`").alias(key), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("_text"))
    t = F.col("_text")
    rows = rows.select(key, base_spans(t).alias("base"), t)
    none = F.array().cast(SPANS)
    if not weights:
        return rows.select(key, "base", none.alias("random"))
    apart = lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    likely = F.filter(_found(t, TOKEN, 0, lambda value: _ratio(value, weights) >= RANDOM), apart)
    spans = F.transform(likely, lambda s: F.struct(s["start"], F.lit(len(PATTERNS)).alias("rank"), s["end"], F.lit("random").alias("kind")))
    return rows.select(key, "base", F.when(t.rlike(TOKEN), spans).otherwise(none).alias("random"))
