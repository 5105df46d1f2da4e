"""Repeat removal and similarity joins against plain versions over small texts.

All texts are made up for these tests.
"""

import hashlib
import random

import numpy as np
import pytest

from chanscope.llm import shingle_join
from chanscope.llm.anchors import shared_keys
from chanscope.llm.components import components
from chanscope.llm.exact_copies import copy_groups, drop_copies
from chanscope.llm.repeated_windows import drop_repeats
from chanscope.llm.shingle_join import drop_near_copies, linked_documents

SCHEMA = "doc_id bigint, text string, starts string, anchor string"


@pytest.fixture(scope="module")
def texts():
    """Unrelated, copied, near-copied and odd texts; extra columns clash on purpose."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(70))
    docs = [" ".join(word() for _ in range(rng.randint(1, 150))) for _ in range(25)]
    docs += [docs[3], docs[3] + " ", passage, f"x {passage} y", f"{docs[4]}\n{passage}"]
    near = docs[5].split() + ["tail"] * 40
    docs += [" ".join(near), " ".join([*near, "more"]), " ".join(near).upper()]
    docs += [None, "", " \t ", "a" * 5000, "a" * 3000, "one two", "ONE two", "a b " * 400]
    return [(i * 3, t, "s", None) for i, t in enumerate(docs)]


def plain_removal(units, length):
    """Per document the units left when those in repeated windows are gone."""
    first, out = {}, {}
    for doc_id, u in units:
        for p in range(len(u) - length + 1):
            first.setdefault(tuple(u[p:p + length]), doc_id)
    for doc_id, u in units:
        gone = set()
        for p in range(len(u) - length + 1):
            if first[tuple(u[p:p + length])] < doc_id:
                gone.update(range(p, p + length))
        out[doc_id] = [x for i, x in enumerate(u) if i not in gone]
    return out


def test_repeated_word_windows(spark, texts):
    want = plain_removal([(i, (t or "").encode().split()) for i, t, *_ in texts], 50)
    got = drop_repeats(spark.createDataFrame(texts, SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == {i: b" ".join(w).decode() for i, w in want.items()}
    assert sum(r.n_removed for r in got) > 140


def test_frequent_keys_are_those_of_more_documents(spark):
    # Made up for the test: the letter c is in 12 texts, b in 11 and the others in few.
    docs = spark.createDataFrame([(i, bytes(t, "utf-8"), None) for i, t in enumerate(
        ["abc"] * 4 + ["bc"] * 7 + ["c", "d"])], "doc_id long, text binary, copied boolean")
    def letters(text):
        return np.unique(np.frombuffer(text, np.uint8)).astype(np.int64)
    for parts in (1, 5):
        got = shared_keys(docs.repartition(parts, "doc_id"), letters, hot=11).collect()
        assert {k for r in got for k in r.frequent} == {ord("c")}
        assert {r.doc_id: len(r.anchors) for r in got} == {
            i: 3 if i < 4 else 2 if i < 11 else 1 for i in range(12)}


def test_exact_copies_keep_the_longest_then_the_first(spark, texts):
    got = {r.doc_id: r for r in copy_groups(spark.createDataFrame(texts, SCHEMA)).collect()}
    assert len(got) == len(texts)
    original, copy, longer = (texts[i][0] for i in (3, 25, 26))
    assert {got[i].keep_id for i in (original, copy, longer)} == {longer}
    assert got[original].group_size == 3 and not got[original].kept and got[longer].kept
    blank = [i for i, t, *_ in texts if not (t or "").strip()]
    assert {got[i].keep_id for i in blank} == {blank[-1]}
    assert got[blank[0]].text_sha256 == hashlib.sha256(b"").hexdigest()


def test_one_row_stays_of_copies_with_repeated_or_null_ids(spark):
    near = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame(
        [(1, "same", "s", None), (1, "same", "s", None), (None, "also", "s", None),
         (2, "also", "s", None), (None, "lone", "s", None), (None, "lone", "s", None),
         (3, near, "s", None), (3, near + " x", "s", None), (None, near + " y", "s", None),
         (3, "other text", "s", None)], SCHEMA)
    exact = drop_copies(docs)
    assert sorted((r.doc_id or 0, r.text) for r in exact.collect()) == sorted([
        (1, "same"), (2, "also"), (0, "lone"), (3, near), (3, near + " x"), (0, near + " y"),
        (3, "other text")])
    groups = {r.keep_id for r in copy_groups(docs).where("group_size = 2").collect()}
    assert groups == {1, 2, None}
    left = [(r.doc_id, r.text[:5]) for r in drop_near_copies(docs).collect()]
    assert sorted(left, key=str) == sorted([
        (1, "same"), (2, "also"), (None, "lone"), (3, near[:5]), (3, "other")], key=str)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_linked_documents_lose_no_link(spark, texts):
    sets = {i: shingles(t) for i, t, *_ in texts}
    root = {i: i for i in sets}
    for _ in sets:  # the smallest label spreads along links
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = linked_documents(spark.createDataFrame(texts, SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == \
        {i: (len(s), root[i]) for i, s in sets.items()}


def test_large_groups_are_searched_in_blocks_without_losing_a_link(spark, monkeypatch):
    # Made up for the test: a chain of texts, each changed a little and longer than the last.
    words = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(40):
        texts.append((i, " ".join(words), "s", None))
        words = [*words[1:], f"x{i}", f"y{i}", f"z{i}"]
    read = []

    def keys_of(docs, find):
        read.append(docs._jdf.queryExecution().executedPlan().toString())
        return shared_keys(docs, find)

    monkeypatch.setattr(shingle_join, "BLOCK", 400)
    monkeypatch.setattr(shingle_join, "shared_keys", keys_of)
    got = linked_documents(spark.createDataFrame(texts, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict.fromkeys(range(40), 0)
    # Texts are cut into shingles where they are read, not moved first.
    assert len(read) == 1 and "Exchange" not in read[0]


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r.node: r.component for r in components(
        spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


@pytest.mark.parametrize("job", [drop_repeats, copy_groups, drop_copies,
                                 linked_documents])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
