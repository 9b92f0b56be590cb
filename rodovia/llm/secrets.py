"""Find passwords, access keys and other secrets in texts.

Three patterns give the base spans. Other long tokens are tested for randomness, as keys are
random and words are not. Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.frames import DOCUMENTS
from rodovia.sources.tables import load_table

KINDS = ("assign", "access", "hex", "random")
NAME = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGN = NAME + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# The last two patterns match whole runs, so a shorter run has no match in it.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
SECRET_CHARS = 12  # the shortest value in an assignment
FALSE_SHARE = 0.01  # of the tokens taken for random, so many may be ordinary words

# Alphabets of the encodings in which keys are written; a token gets the first that holds it.
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_=",
)


def _spans(text: Column, pattern: str, kind: str, group: int = 0) -> Column:
    """Matches of ``pattern`` as an array of (start, end, kind, value), in code points.

    Spark gives the matches and the texts between them; their lengths add up to positions.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern)
    values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(found.alias("found"), F.slice(gaps, 1, F.size(found)).alias("gap"), values.alias("value"))
    none = F.array().cast("array<struct<start: int, end: int, kind: string, value: string>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = (start + F.char_length(part["found"])).cast("int")
        span = F.struct(start.cast("int").alias("start"), end.alias("end"), F.lit(kind).alias("kind"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda done: done["spans"])).otherwise(none)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def randomness(value: Column) -> Column:
    """How well a token agrees with random signs of its encoding: 0 at best, else negative.

    Adds the squares of three normal scores: how uneven the signs' frequencies are
    (chi-squared), how far the number of runs above and below the alphabet's middle is from
    the expected one, and how strongly each sign depends on the one before it.
    """
    alphabet = F.coalesce(*[F.when(F.translate(value, a, "") == "", F.lit(a)) for a in ENCODINGS])

    def measured(t: Column) -> Column:
        n, size = t["n"], t["size"]
        even = size / n * t["squares"] - n
        spread = 2 / (9 * (size - 1))
        uneven = F.greatest((F.pow(even / (size - 1), F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread), F.lit(0.0))
        runs = (t["runs"] - (n + 1) / 2) / F.sqrt((n - 1) / 4)
        serial = F.try_divide(t["products"], t["variance"]) * F.sqrt(n)
        return -(uneven * uneven + runs * runs + F.coalesce(serial * serial, n))

    def counted(t: Column) -> Column:
        codes, size = t["codes"], t["size"]
        later = F.slice(codes, 2, F.size(codes))
        pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), later, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        middle = (size - 1) / 2
        return F.struct(
            F.size(codes).cast("double").alias("n"),
            size.alias("size"),
            _total(
                F.transform(F.array_distinct(codes), lambda c: F.pow(F.size(codes) - F.size(F.array_remove(codes, c)), F.lit(2.0)))
            ).alias("squares"),
            (1 + _total(F.transform(pairs, lambda p: ((p["a"] > middle) != (p["b"] > middle)).cast("double")))).alias("runs"),
            _total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))).alias("products"),
            _total(F.transform(codes, lambda c: (c - middle) * (c - middle))).alias("variance"),
        )

    # Each step is an array of one element, so that the next one computes it once.
    token = F.struct(alphabet.alias("alphabet"), value.alias("value"))
    read = F.transform(
        F.array(token),
        lambda t: F.struct(
            F.char_length(t["alphabet"]).cast("double").alias("size"),
            F.transform(F.split(t["value"], ""), lambda c: F.position(c, t["alphabet"]) - 1).alias("codes"),
        ),
    )
    return F.transform(F.transform(read, counted), measured)[0]


def _score_limits(tokens: DataFrame) -> Column:
    """The least score of a random token, as a map by length band, from ``tokens`` (band, score, word).

    Tokens of letters alone stand for ordinary words. Within a band, a score is low enough if
    at most ``FALSE_SHARE`` as many words as other tokens reach it. Scores are whole numbers
    down to -1000 and bands are powers of two, so their counts are a small table.
    """
    reached = (
        tokens.groupBy("band", "score")
        .agg(F.count_if("word").alias("words"), F.count_if(~F.col("word")).alias("others"))
        .collect()
    )
    limits: dict[int, int] = {}
    for band in {r["band"] for r in reached}:
        words = others = 0
        for r in sorted((r for r in reached if r["band"] == band), key=lambda r: -r["score"]):
            words, others = words + r["words"], others + r["others"]
            if words <= FALSE_SHARE * others:
                limits[band] = r["score"]
    pairs = [F.lit(x) for pair in sorted(limits.items()) for x in pair]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<int,int>")


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for each row of ``docs`` (doc_id, text).

    ``base`` holds what the patterns find: ``assign`` a name such as password with a value of at
    least 12 characters, ``access`` an access key id, ``hex`` at least 16 hexadecimal digits.
    ``spans`` also holds ``random``: tokens of at least 20 characters that overlap no base span
    and pass the randomness tests. Both are arrays of structs with start, end and kind, in code
    points, the end exclusive. A null text counts as empty. Each row is judged on its own, so
    repeated and null ids do no harm.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(_spans(text, ASSIGN, "assign", 1), lambda s: F.char_length(s["value"]) >= SECRET_CHARS)
    base = F.concat(assigned, _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"))
    found = docs.select("doc_id", base.alias("base"), _spans(text, TOKEN, "random").alias("tokens"))

    def judged(t: Column) -> Column:
        score = F.greatest(F.round(randomness(t["value"])), F.lit(-1000.0)).cast("int")
        band = F.floor(F.log2(F.char_length(t["value"]))).cast("int")
        return F.struct(
            t["start"], t["end"], t["kind"], score.alias("score"), band.alias("band"), t["value"].rlike("^[A-Za-z]+$").alias("word")
        )

    free = F.filter(
        "tokens", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    )
    short = F.transform("base", lambda b: F.struct(b["start"], b["end"], b["kind"]))
    found = found.select(
        "doc_id", short.alias("base"), F.transform("tokens", judged).alias("all"), F.transform(free, judged).alias("free")
    ).checkpoint()
    limits = _score_limits(found.select(F.explode("all").alias("t")).select("t.band", "t.score", "t.word"))
    random = F.filter("free", lambda t: ~t["word"] & F.coalesce(t["score"] >= limits[t["band"]], F.lit(False)))
    added = F.transform(random, lambda t: F.struct(t["start"], t["end"], t["kind"]))
    return found.select("doc_id", "base", F.concat("base", added).alias("spans"))


def _listed(spans: str) -> Column:
    """kind:start:end of all spans, by start and then kind, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("k"), s["end"], s["kind"])
    )
    return F.array_join(
        F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of base spans of every document by kind, a digest of them, and all spans."""
    found = find_secrets(load_table(spark, data_dir, DOCUMENTS))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS[:3]]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
