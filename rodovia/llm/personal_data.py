"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict patterns give the base spans. Looser patterns give further candidates, on which four
labelers vote: the strict pattern, a checksum or range, a word list and the words before. How
far each labeler can be trusted is estimated from their agreement, by expectation-maximisation
over the counts of all vote patterns. The resulting probabilities are the labels from which a
classifier of visible traits learns; it decides on the candidates that are no base spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodovia.llm.frames import DOCUMENTS
from rodovia.sources.tables import load_table

KINDS = ("email", "ip", "card", "phone")
LABELERS = 4

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HIDDEN_EMAIL = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[]at[)\]] ?[\w-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[\w-]{2,63})+", re.ASCII)
_LOCAL_PHONE = re.compile(r"(?<![0-9+.(-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9.-])")
_ANY = re.compile(r"[0-9@]|[(\[]at[)\]]")

# Common top-level domains.
DOMAINS = {"com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "br", "it", "nl", "eu", "ch", "at"}
# Calling codes of large countries.
CALLING_CODES = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "39", "41", "43", "44", "48", "49", "52", "54", "55", "61", "81", "86", "91")
# First digits of the numbers of large card networks.
CARD_PREFIXES = ("34", "35", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
# First parts of IP addresses that name no public host.
RESERVED_NETWORKS = ("0.", "10.", "127.", "192.168.", "255.")
# Words that announce personal data of a kind, and words that announce other numbers.
CUES = {
    "email": re.compile(r"mail|contact|write to", re.I),
    "ip": re.compile(r"\bip\b|host|server|address|client", re.I),
    "card": re.compile(r"card|visa|credit|karte|carte|tarjeta", re.I),
    "phone": re.compile(r"phone|\btel|call|fax|mobil|whatsapp", re.I),
}
OTHER_NUMBERS = re.compile(r"isbn|version|order|invoice|serial|\bv$", re.I)


def luhn(digits: str) -> bool:
    """Whether the last digit is the checksum that card numbers have."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what the strict patterns find, in code points, by start and then kind."""
    found = [("email", a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _loose_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in (("email", _HIDDEN_EMAIL), ("ip", _IP), ("card", _CARD), ("phone", _LOCAL_PHONE)):
        for m in pattern.finditer(text):
            if kind != "card" or 12 <= sum(map(str.isdigit, m[0])) <= 19:
                yield kind, *m.span()


def _votes(kind: str, value: str, before: str, strict: bool) -> str:
    """One sign for each labeler: + for personal data, - against, 0 for no opinion."""
    digits = "".join(filter(str.isdigit, value))
    if kind == "email":
        listed, valid = re.split(r"\W+", value.lower())[-1] in DOMAINS, None
    elif kind == "ip":
        listed, valid = not value.startswith(RESERVED_NETWORKS), all(len(p) < 4 and int(p) < 256 for p in value.split("."))
    elif kind == "card":
        listed, valid = digits.startswith(CARD_PREFIXES), luhn(digits)
    else:
        listed, valid = digits.startswith(CALLING_CODES) if value[0] == "+" else None, 9 <= len(digits) <= 15
    cue = True if CUES[kind].search(before) else False if OTHER_NUMBERS.search(before) else None
    return "".join("0" if v is None else "+" if v else "-" for v in (strict or None, valid, listed, cue))


def _traits(kind: str, value: str, text: str, start: int, end: int) -> str:
    """What the classifier sees: kind, number of digits, separators, characters around, checksum."""
    digits = sum(map(str.isdigit, value))
    marks = "".join(sorted({c for c in value if c in " .-()+@"}))
    edge = ["w" if c.isalpha() else "s" if c.isspace() else "o" for c in (text[start - 1 : start] or " ", text[end : end + 1] or " ")]
    return f"{kind}|{0 if kind == 'email' else min(digits, 20)}|{marks}|{''.join(edge)}|{kind == 'card' and luhn(''.join(filter(str.isdigit, value)))}"


SPAN = "struct<kind: string, start: int, end: int, base: boolean, votes: string, traits: string>"


def candidate_spans(text: str | None) -> list[dict]:
    """Base spans, and loose ones that overlap none of them, with votes and traits."""
    if not text or not _ANY.search(text):
        return []
    spans = [(*s, True) for s in base_spans(text)]
    covered = sorted((a, b) for _, a, b, _ in spans)
    starts, reach = [a for a, _ in covered], np.maximum.accumulate([0, *(b for _, b in covered)])
    for kind, a, b in _loose_spans(text):
        if reach[np.searchsorted(starts, b)] <= a:
            spans.append((kind, a, b, False))
    return [
        {
            "kind": kind,
            "start": a,
            "end": b,
            "base": strict,
            "votes": _votes(kind, text[a:b], text[max(0, a - 30) : a], strict),
            "traits": _traits(kind, text[a:b], text, a, b),
        }
        for kind, a, b, strict in spans
    ]


def vote_probabilities(votes: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of personal data for each vote pattern, by expectation-maximisation.

    Each labeler has its own frequencies of + and - on true and on false candidates. Having no
    opinion says nothing about a candidate.
    """
    signs = np.array([["+-0".index(v) for v in pattern] for pattern in votes]).reshape(-1, LABELERS)
    true = 1 / (1 + np.exp(-1.5 * ((signs == 0).sum(axis=1) - (signs == 1).sum(axis=1))))
    for _ in range(rounds):
        chance = []
        for weight in (counts * true, counts * (1 - true)):
            log = np.log((weight.sum() + 1) / (counts.sum() + 2))
            for labeler in signs.T:
                seen = np.bincount(labeler, weights=weight, minlength=3)[:2] + 0.5
                log = log + np.append(np.log(seen / seen.sum()), 0)[labeler]
            chance.append(log)
        true = 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -50, 50)))
    return true


def accepted_traits(rows: list[tuple[str, str, str, int]]) -> list[str]:
    """Traits that the span classifier takes for personal data, from counts of (kind, votes, traits).

    The classifier is a logistic regression on the parts of the traits, one model for all kinds.
    """
    if not rows:
        return []
    kinds, votes, traits, counts = zip(*sorted(rows))
    counts, target = np.array(counts, float), np.zeros(len(rows))
    for kind in set(kinds):
        own = np.array([k == kind for k in kinds])
        target[own] = vote_probabilities([v for v, o in zip(votes, own) if o], counts[own])
    parts = [[t, *(f"{t.split('|')[0]}{i}{p}" for i, p in enumerate(t.split("|")))] for t in traits]
    names = {p: i for i, p in enumerate(sorted({p for row in parts for p in row}))}
    x = np.zeros((len(rows), len(names)))
    for i, row in enumerate(parts):
        x[i, [names[p] for p in row]] = 1
    weight, share = np.zeros(len(names)), np.sqrt(counts) / np.sqrt(counts).sum()
    for _ in range(500):
        score = 1 / (1 + np.exp(-(x @ weight)))
        weight -= 4 * (x.T @ (share * (score - target)) + 1e-4 * weight)
    return sorted({t for t, s in zip(traits, x @ weight) if s > 0})


def _listed(spans: Column) -> Column:
    """kind:start:end of all ``spans``, by start and then kind, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("k"), s["end"], s["kind"])
    )
    return F.array_join(
        F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) for each row of ``docs`` (doc_id, text).

    ``base`` holds what the strict patterns find and ``spans`` also what the classifier adds:
    arrays of structs with kind, start and end in code points, the end exclusive. A null text
    counts as empty. Each row is judged on its own, so repeated and null ids do no harm.
    """
    find = F.arrow_udf(lambda texts: pa.array([candidate_spans(t.as_py()) for t in texts], _SPANS), f"array<{SPAN}>")
    found = docs.select("doc_id", find("text").alias("found")).checkpoint()
    # Kinds, votes and traits are short codes, so that their combinations are few for any input.
    counts = found.select(F.explode("found").alias("s")).groupBy("s.kind", "s.votes", "s.traits").count()
    taken = F.array(*map(F.lit, accepted_traits([tuple(r) for r in counts.collect()]))).cast("array<string>")
    return found.select(
        "doc_id",
        F.filter("found", lambda s: s["base"]).alias("base"),
        F.filter("found", lambda s: s["base"] | F.array_contains(taken, s["traits"])).alias("spans"),
    )


_SPANS = pa.list_(
    pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()), ("votes", pa.string()), ("traits", pa.string())]
    )
)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of base spans of every document by kind, a digest of them, and all spans."""
    found = find_personal_data(load_table(spark, data_dir, DOCUMENTS))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
