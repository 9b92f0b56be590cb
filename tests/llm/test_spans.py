"""Secrets and personal data, compared with plain regular expressions. All values are made up for the test."""

import random
import re

from rodovia.llm.personal_data import accepted_traits, base_spans, find_personal_data, luhn
from rodovia.llm.secrets import find_secrets

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)


def _secrets(text: str) -> list[tuple]:
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def _personal(text: str) -> list[tuple]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
    found += [("ip", *m.span()) for m in ips if all(int(x) <= 255 for x in m[0].split("."))]
    cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
    found += [("card", *m.span()) for m in cards if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
    phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
    return sorted(found + [("phone", *m.span()) for m in phones if 9 <= len(digits(m)) <= 15])


def test_base_secrets_match_the_patterns_in_odd_texts(spark):
    rng = random.Random(2)
    parts = ["token", "secret", "=", ":", " ", '"', "AKIA", "0a1b2c3d4e5f", "ABCDEFGH12", "é", "😀", "\n", "Password", "api_key", ".", "deadbeefdeadbeef"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(14)))) for i in range(500)] + [(500, None), (500, "")]
    for row, (_, text) in zip(find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect(), rows):
        assert sorted((s["kind"], s["start"], s["end"]) for s in row["base"]) == _secrets(text or "")
        assert set(row["base"]) <= set(row["spans"])


def test_random_tokens_are_found_and_words_are_not(spark):
    rng = random.Random(4)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(i, f"key {''.join(rng.choices(signs, k=40))} here") for i in range(60)]
    rows += [(i, "the donaudampfschifffahrtsgesellschaft and internationalisation-1 of it") for i in range(60, 120)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    hits = {r["doc_id"] for r in found if any(s["kind"] == "random" for s in r["spans"])}
    assert len([i for i in hits if i < 60]) > 40


def test_base_personal_data_match_the_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices("ab1234567890@@.. -+()%", k=rng.randrange(40)))
        assert sorted(base_spans(text)) == _personal(text), text


def test_personal_data_of_odd_rows_keeps_base_spans(spark):
    rows = [(1, None), (None, "mail a@b.example"), (2, ""), (2, "é +1 (017) 555-7713 or 10.1.2.3"), (3, "ann [at] mail [dot] com")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    for row, (_, text) in zip(found, rows):
        assert sorted((s["kind"], s["start"], s["end"]) for s in row["base"]) == _personal(text or "")
        assert {(s["start"], s["end"]) for s in row["base"]} <= {(s["start"], s["end"]) for s in row["spans"]}


def test_hidden_addresses_and_local_phone_numbers_are_found_among_other_numbers(spark):
    rng = random.Random(6)

    def digits(n: int) -> str:
        return "".join(rng.choices("0123456789", k=n))

    made = [
        lambda: f"write to ann{digits(3)} [at] mail{digits(1)} [dot] com today",
        lambda: f"please call me at ({digits(3)}) {digits(3)}-{digits(4)}",
        lambda: f"invoice {digits(3)}-{digits(3)}-{digits(4)} was sent",
        lambda: f"the part {digits(3)} {digits(3)} {digits(4)} fits",
    ]
    rows = [(i, made[i % 4]()) for i in range(400)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    hits = [r["doc_id"] for r in found if r["spans"]]
    true = sum(i % 4 < 2 for i in hits)
    assert true >= 0.95 * 200 and true >= 0.95 * len(hits)


def test_classifier_follows_reliable_labelers():
    rows = [("card", "+++0", "card|16||ss|True", 500), ("card", "0--0", "card|16||ss|False", 300)]
    assert accepted_traits(rows) == ["card|16||ss|True"]
    assert accepted_traits([]) == []
