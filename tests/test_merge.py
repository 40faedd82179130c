"""Upsert semantics: whole-row replacement, NULL keys, idempotence."""

from strata.operators import merge
from strata.operators.merge import check_unique_keys, unmatched, unmatched_if_single, upsert, upsert_tagged

import pytest


def frame(spark, rows):
    return spark.createDataFrame(rows, "k int, v string")


def test_plain_equality_reinserts_null_keys(spark):
    target = frame(spark, [(1, "a"), (2, "b"), (None, "x")])
    batch = frame(spark, [(2, None), (3, "c"), (None, "y")])
    once = upsert(target, batch, ["k"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted([(1, "a"), (2, None), (3, "c"), (None, "x"),
                                                                  (None, "y")], key=str)
    twice = upsert(once, batch, ["k"])
    assert twice.count() == 6


def test_null_safe_merge_is_idempotent(spark):
    target = frame(spark, [(1, "a"), (2, "b"), (None, "x")])
    batch = frame(spark, [(2, None), (3, "c"), (None, "y")])
    once = upsert(target, batch, ["k"], null_safe=True)
    expected = sorted([(1, "a"), (2, None), (3, "c"), (None, "y")], key=str)
    assert sorted(map(tuple, once.collect()), key=str) == expected
    assert sorted(map(tuple, upsert(once, batch, ["k"], null_safe=True).collect()), key=str) == expected


def test_null_safe_replaces_every_matching_stored_row(spark):
    target = frame(spark, [(None, "x"), (None, "x")])
    batch = frame(spark, [(None, "y")])
    assert sorted(map(tuple, upsert(target, batch, ["k"], null_safe=True).collect())) == [(None, "y"), (None, "y")]


def test_origins(spark):
    target = frame(spark, [(1, "a"), (2, "b"), (4, "d")])
    batch = frame(spark, [(2, "b"), (4, "e"), (5, "f")])
    got = {r.k: r["merge_origin"] for r in upsert_tagged(target, batch, ["k"]).collect()}
    assert got == {1: "untouched", 2: "unchanged", 4: "updated", 5: "inserted"}


def test_repeated_batch_key_is_rejected(spark):
    with pytest.raises(ValueError):
        check_unique_keys(frame(spark, [(1, "a"), (1, "b")]), ["k"])
    check_unique_keys(frame(spark, [(None, "a"), (None, "b")]), ["k"], null_safe=False)


@pytest.mark.parametrize("few, in_place", [(10, True), (1, True), (0, False)])
def test_unmatched_rows_are_the_same_whichever_keys_are_sent_around(spark, monkeypatch, few, in_place):
    """Ten keys hold the whole batch, one holds what the batch lacks, and none holds neither."""
    monkeypatch.setattr(merge, "FEW_KEYS", few)
    target = frame(spark, [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "x")])
    batch = frame(spark, [(1, "e"), (2, "f"), (4, "g"), (None, "y")])
    for null_safe, expected in ((False, {"d", "x"}), (True, {"d"})):
        rows, stayed = unmatched(target, batch, ["k"], null_safe)
        assert stayed == in_place and {r.v for r in rows.collect()} == expected


@pytest.mark.parametrize("few, in_place", [(10, True), (2, True), (0, False)])
def test_a_null_safe_merge_notes_only_repeated_keys_that_the_batch_replaces(spark, monkeypatch, few, in_place):
    monkeypatch.setattr(merge, "FEW_KEYS", few)
    target = frame(spark, [(1, "a"), (2, "b"), (3, "c"), (3, "d"), (5, "e"), (None, "x")])
    rows, stayed = unmatched_if_single(target, frame(spark, [(1, "f"), (2, "g"), (None, "y")]), ["k"])
    assert stayed == in_place and {r.v for r in rows.collect()} == {"c", "d", "e"}
    assert unmatched_if_single(target, frame(spark, [(1, "f"), (2, "g"), (3, "h")]), ["k"]) is None
