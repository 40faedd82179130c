"""Exact copies, spelling variants and the dataset manifest against plain Python.

All texts and words here are made up for the tests.
"""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from strata.llm import exact_dedup, manifest, spelling

SCHEMA = "doc_id long, text string, lang string, Kept string, root string, n long"
TEXTS = [None, "", " ", "\t\n", "a  b", "a b", "a\x0bb", "a b", "A b", "long " * 30_000, "long  " * 30_000, *["copied text"] * 90]


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated and null ids, null groups, and columns named like those that the operators add."""
    rows = [(None if i == 3 else i // 2, t, [None, "", "en", "fr"][i % 4], "x", "y", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], SCHEMA)


def test_copies_equal_plain_grouping(docs):
    groups = {}
    for r in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or ""), []).append(r["doc_id"])
    want = Counter()
    for text, ids in groups.items():
        least = min((i for i in ids if i is not None), default=None)
        want.update((i, least, len(ids), sha256(text.encode()).hexdigest()) for i in ids)
    got = exact_dedup.find_copies(docs, "text", "doc_id")
    rows = got.collect()
    assert got.columns == ["doc_id", "lang", "root", "n", "keep_id", "group_size", "kept", "text_sha256"]
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in rows) == want
    assert sorted(r["text_sha256"] for r in rows if r["kept"]) == sorted(sha256(t.encode()).hexdigest() for t in groups)
    assert all(r["doc_id"] == r["keep_id"] for r in rows if r["kept"])


def test_one_document_of_equal_texts_stays(spark):
    docs = spark.createDataFrame([(3, "a b"), (1, "a  b"), (2, "c"), (None, "c"), (5, None), (4, "")], "id long, text string")
    assert {(r["id"], r["text"]) for r in exact_dedup.drop_copies(docs, "text", "id").collect()} == {(1, "a  b"), (2, "c"), (None, "c"), (4, "")}


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


@pytest.mark.parametrize("common", [50, 2])
def test_variants_equal_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(spelling, "COMMON", common)  # how long the lists get must not matter
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(4, 8))) for _ in range(250)} | {"x" * 3000, "x" * 3001}
    counts = {w: rng.choice([1, 2, 3, 4, 7, 9, 20, 50]) for w in words}
    texts = [(f"{w.upper() if w.isascii() else w} " * n, "x", 1) for w, n in counts.items()] + [(None, "x", 1), ("", "x", 1), ("42 ab", "x", 1)]
    occurrences = spelling.split_words(spark.createDataFrame(texts, "text string, form string, n int"), "text", "form", "n")
    got = {r["word"]: tuple(r)[1:] for r in spelling.group_variants(occurrences, "word").collect()}

    n = {w: c for w, c in counts.items() if len(w) >= 5 and c >= 3}
    around = {w: sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 2 * n[w] else None for w, v in around.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    assert got == {w: (form[w], root(w), n[w], len(around[w]), n[form[w]] if form[w] else None) for w in n}
    assert any(form[form[w]] for w in n if form[w])


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([hashed(*levels[-1][i:i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[tuple[int, str]]:
    return [(at >> k & 1, "".join(nodes[at >> k ^ 1:][:1])) for k, nodes in enumerate(levels[:-1])]


@pytest.mark.parametrize("height", [12, 2])
def test_manifest_equals_a_plain_tree(spark, height):
    sizes = {None: 1, "": 2, "en": 37, "fr": 8, "é": 5}
    rows = [(lang, i, hashed(str(lang), str(i)), hashed("changed", str(i)) if i % 5 == 0 else None, "x")
            for lang, size in sizes.items() for i in range(size)]
    trees = {lang: levels_of([r[2] for r in rows if r[0] == lang]) for lang in sizes}
    top = levels_of([tree[-1][0] for tree in trees.values()])
    want = {}
    for lang, i, leaf, changed, _ in rows:
        path, node = siblings(trees[lang], i) + siblings(top, list(sizes).index(lang)), changed or leaf
        for right, other in path:
            node = hashed(other, node) if right else hashed(node, other)
        want[leaf] = (i, trees[lang][-1][0], top[-1][0], hashed(*(s for _, s in path)), node, changed is None)
    table = spark.createDataFrame(rows, "lang string, id long, leaf string, claim string, root string").withColumn("claim", F.coalesce("claim", "leaf"))
    got = manifest.check_rows(table.repartition(5), "lang", "id", "leaf", "claim", height).collect()
    assert {r["leaf"]: (r["id"], r["subroot"], r["root"], r["proof_sha256"], r["folded_root"], r["verified"]) for r in got} == want


def test_digests_tell_nulls_and_lengths_apart(spark):
    row = spark.createDataFrame([(None, "é", "", 12)], "a string, b string, c string, d long")
    assert row.select(manifest.row_digest(*map(F.col, "abcd"))).first()[0] == hashed("-", "2:é", "0:", "2:12")


def test_empty_tables_stay_empty(docs):
    none = docs.where("false")
    assert exact_dedup.find_copies(none, "text", "doc_id").collect() == []
    assert spelling.group_variants(spelling.split_words(none, "text"), "word").collect() == []
    assert manifest.check_rows(none.withColumn("leaf", F.sha2("text", 256)).withColumn("copy", F.col("leaf")), "lang", "doc_id", "leaf", "copy").collect() == []


def test_repeated_rows_are_leaves_of_their_own(docs):
    leaves = docs.withColumn("leaf", manifest.row_digest(F.col("text"))).withColumn("copy", F.col("leaf"))
    got = manifest.check_rows(leaves, "lang", "doc_id", "leaf", "copy").collect()
    assert len(got) == docs.count() and all(r["verified"] for r in got)
