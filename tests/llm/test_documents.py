"""Operators on documents, compared with plain versions of themselves on small rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from rodovia.llm.decontamination import drop_contaminated, find_benchmark_passages
from rodovia.llm.jaccard import drop_near_duplicates, near_duplicate_components
from rodovia.llm.lines import drop_common_lines
from rodovia.llm.packing import pack_documents
from rodovia.llm.quality import document_quality, held_out, keep_good_documents, train_quality_model

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _prose(rng: random.Random, words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(words)]


@pytest.fixture(scope="module")
def copies() -> list[tuple]:
    """Documents with exact copies, a large group of edited copies, a shared passage and odd rows."""
    rng = random.Random(7)
    rows, base, shared = [], _prose(rng, 120), _prose(rng, 60)
    for i in range(90):
        text = list(base)
        for _ in range(rng.randrange(4)):
            text[rng.randrange(len(text))] = f"edit{rng.randrange(9999)}"
        rows.append(" ".join(text))
    rows += [" ".join([*_prose(rng, 40), *shared]) for _ in range(100)]
    rows += ["a b c", "A  b\nc", "a b c d", "one", "", " \n", None, "x " * 5000, " ".join(base)]
    return [(i * 3 + 1, text) for i, text in enumerate(rows)]


def _components(rows: list[tuple]) -> dict:
    sets = {}
    for doc_id, text in rows:
        words = [w.lower() for w in WORD.findall(text or "")]
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_duplicate_components_match_all_pairs(spark, copies):
    docs = spark.createDataFrame(copies, "doc_id bigint, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_components(docs).collect()}
    assert found == _components(copies)


def test_one_document_of_each_group_stays_with_all_its_columns(spark, copies):
    docs = spark.createDataFrame([(*row, 1, "x") for row in copies], "doc_id bigint, text string, n int, rep string")
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {i for i, (_, c) in _components(copies).items() if i == c}


def test_near_duplicates_of_an_empty_table_and_without_ids(spark):
    schema = "doc_id bigint, text string"
    assert near_duplicate_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (None, "other")]
    found = near_duplicate_components(spark.createDataFrame(rows, schema)).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == {(None, 5): 1, (5, 5): 2, (None, None): 1}


def test_common_lines_stay_only_in_the_last_document(spark):
    rng = random.Random(3)
    common = ["A line that many of the documents repeat, word by word", "ÄÖ other line that is repeated in many documents here"]
    rows = []
    for i in range(60):
        lines = rng.choices([common[0], f"\t{common[0].upper()} ", common[1], "short", "", f"a line of its own, found in no other one, {i}"], k=6)
        rows.append((i, "\n".join(lines), "kept"))
    rows += [(100, None, "null"), (101, "", "empty")]
    seen = defaultdict(set)

    def key(line: str) -> str:
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            seen[key(line)].add(doc_id)
    found = {r["doc_id"]: r for r in drop_common_lines(spark.createDataFrame(rows, "doc_id bigint, text string, n_lines string")).collect()}
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(seen[key(x)]) < 5 or max(seen[key(x)]) == doc_id]
        row = found[doc_id]
        assert (row["text"], row["n_lines"], row["n_dropped"]) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_lines_of_repeated_ids_count_once(spark):
    line = "a line of forty characters or more, repeated by copies"
    docs = spark.createDataFrame([(1, line)] * 6 + [(None, line)], "doc_id bigint, text string")
    assert all(r["n_dropped"] == 0 for r in drop_common_lines(docs).collect())
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_benchmark_passages_are_found_also_with_edits(spark):
    rng = random.Random(5)
    items = [(i, " ".join(_prose(rng, rng.randrange(12, 60)))) for i in range(40)] + [(40, "too short"), (41, None)]
    docs, planted = [], set()
    for i in range(120):
        text = _prose(rng, 150)
        if i % 3 == 0:
            item = rng.randrange(40)
            words = items[item][1].split()
            for _ in range(len(words) // 12):
                words[rng.randrange(len(words))] = "changed"
            text[70:70] = words
            planted.add((i, item))
        docs.append((i, " ".join(text)))
    docs += [(500, None), (501, ""), (None, items[0][1])]
    found = find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == planted
    empty = spark.createDataFrame([], "item_id bigint, text string")
    assert find_benchmark_passages(spark.createDataFrame(docs, "doc_id bigint, text string"), empty).count() == 0


def test_long_benchmark_items_are_found_at_the_greatest_number_of_edits(spark):
    rng = random.Random(8)
    items = [_prose(rng, n) for n in (57, 135, 263) for _ in range(40)]
    docs, planted = [], {}
    for i, item in enumerate(items):
        words = list(item)
        for k, at in enumerate(sorted(rng.sample(range(1, len(item)), len(item) // 5), reverse=True)):
            words[at : at + (i % 2 == 0 or k % 3 > 0)] = [] if i % 2 and k % 3 == 1 else [f"changed{k}"]
        docs.append((i, " ".join([*_prose(rng, 70), *words, *_prose(rng, 70)])))
        planted[i, i] = 70
    over = list(items[0])
    over[2:48:4] = ["changed"] * 12
    docs.append((999, " ".join(over)))
    found = find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id bigint, text string"),
        spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id bigint, text string"),
    ).collect()
    assert {(r["doc_id"], r["item_id"]): r["first_word"] for r in found} == planted
    assert all(r["edits"] <= len(items[r["item_id"]]) // 5 for r in found)


def test_short_benchmark_items_are_found_word_for_word(spark):
    items = [(1, "Zeta"), (2, "alpha beta"), (3, "one two three four"), (4, None), (5, " ")]
    docs = [(1, "x zeta y"), (2, "alpha  Beta"), (3, "beta alpha zetas"), (4, "one two three five four"), (5, "a one two three four"), (6, "Zeta")]
    docs, items = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"], r["first_word"]) for r in find_benchmark_passages(docs, items).collect()}
    assert found == {(1, 1, 1), (6, 1, 0), (2, 2, 0), (5, 3, 1)}
    assert drop_contaminated(docs, items).count() == 6
    assert {r["doc_id"] for r in drop_contaminated(docs, items, min_words=2).collect()} == {1, 3, 4, 6}


def test_all_stages_of_the_pipeline(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, folder).checkpoint()
        assert left.columns == docs.columns, name
        assert 0 < left.count() <= before.count(), name
    packed = corpus_pipeline.run(spark, folder).select("doc_id").distinct()
    assert sorted(packed.collect()) == sorted(left.select("doc_id").collect())


def test_packed_pieces_make_up_every_document_without_padding(spark):
    rng = random.Random(11)
    texts = [None, "", "é x  y", "word " * 9000, *(" ".join(_prose(rng, rng.randrange(400))) for _ in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    pieces = pack_documents(docs, length=256, open_windows=4).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    import tiktoken

    from rodovia.llm.tokens import _tokenizer, tokenizer_file

    encoding: tiktoken.Encoding = _tokenizer(tokenizer_file())[0]
    for doc_id, text in enumerate(texts):
        own = sorted(by_doc[doc_id], key=lambda p: p["start"])
        ids = np.concatenate([np.frombuffer(p["ids"], "<u4") for p in own]).tolist()
        assert ids == [*encoding.encode_ordinary(text or ""), 1]
        assert [p["start"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        total = sum(p["length"] for p in own)
        assert [p["offset"] for p in own] == np.cumsum([0, *(p["length"] for p in own)])[:-1].tolist()
        assert total <= 256 and total & (total - 1) == 0
    assert pack_documents(docs.limit(0)).count() == 0


def test_quality_model_separates_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = document_quality(spark, folder).join(labels, "doc_id").filter("held_out").collect()
    assert len(scored) > 50
    assert sum(r["predicted"] == r["quality"] for r in scored) / len(scored) > 0.95


def test_quality_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0.1), (2, "", 0.2), (3, "fine words here", 0.3)], "doc_id bigint, text string, quality_score double")
    model = train_quality_model(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert [tuple(r) for r in keep_good_documents(docs, model).collect()] == [tuple(r) for r in docs.collect()]
    assert docs.select(held_out(docs["doc_id"])).count() == 3
