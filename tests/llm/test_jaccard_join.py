"""Near-duplicate groups against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from corpus_pipeline import drop_near_copies
from nightjar.llm.jaccard_join import likely_pairs, one_of_each_group, shingle_sets, signatures, similar_groups
from nightjar.llm.line_dedup import without_repeated_lines


def shingles(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}


def groups(texts, n=3, similar=90):
    sets, parent = [shingles(t, n) for t in texts], list(range(len(texts)))

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= similar * len(a | sets[j]):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    return [(i, len(s), top(i)) for i, s in enumerate(sets)]


def edited(words, edits):
    words = list(words)
    for _ in range(edits):
        at = random.randrange(len(words))
        match random.randrange(4):
            case 0: words[at] = f"n{random.randrange(99)}"
            case 1: del words[at]
            case 2: words.insert(at, f"n{random.randrange(99)}")
            case 3: words = words[:-1]
    return words


@pytest.mark.parametrize("seed, shingle, similar", [(1, 3, 90), (2, 3, 90), (1, 5, 80), (2, 5, 80), (3, 4, 65)])
def test_groups_equal_brute_force(spark, seed, shingle, similar):
    random.seed(seed)
    texts = [None, "", "  ", "one", "One", "one two", "one  two\n", "one two three", "A B C", "é É", "é é"]
    for size in (9, 12, 20, 25, 40, 80, 150, 400):
        base = [f"w{random.randrange(3000)}" for _ in range(size)]
        # Copies of copies, so that groups hang together by chains and not by one original.
        family = [base]
        for _ in range(40 if size < 400 else 15):
            family.append(edited(random.choice(family[-8:]), random.randint(0, max(1, size // 40))))
        texts += [" ".join(w) for w in family]
    random.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r) for r in similar_groups(docs, shingle, similar).collect())
    expected = groups(texts, shingle, similar)
    assert len({c for _, _, c in expected}) < len(texts) - 50
    assert found == expected
    kept = {r.doc_id for r in one_of_each_group(docs, shingle, similar).collect()}
    assert kept == {i for i, _, top in expected if i == top}


@pytest.mark.parametrize("shingle, similar", [(3, 90), (5, 80), (4, 65)])
def test_similar_sets_share_a_signature(shingle, similar):
    random.seed(9)
    for _ in range(400):
        size = random.choice([9, 10, 19, 21, 33, 57, 100, 300])
        base = [f"w{random.randrange(10**6)}" for _ in range(size + 2)]
        other = edited(base, random.randint(1, max(1, size // 30)))
        a, b = shingle_sets([" ".join(base), " ".join(other)], shingle)
        if 100 * len(set(a) & set(b)) >= similar * len(set(a) | set(b)) and set(a) != set(b):
            (x, rooms), (y, others) = signatures(a, similar), signatures(b, similar)
            assert len(set(x) & set(y)) > max(0, min(rooms[np.isin(x, y)].max(), others[np.isin(y, x)].max()))


def test_only_sets_of_different_groups_are_compared(spark):
    # Made-up sets 1 to 21 that differ from their pivot 0 in the same ten elements; links to other pivots connect all but the last.
    compared = spark.createDataFrame([(i, 0, 20, 20, list(range(10)), False) for i in range(1, 22)],
                                     "same long, pivot long, size int, pivot_size int, apart array<long>, similar boolean")
    labels = spark.createDataFrame([(i, 21 if i == 21 else 1) for i in range(22)], "same long, label long")
    found = {(r.a, r.b) for r in likely_pairs(compared, labels, 80).collect()}
    assert found == {(i, 21) for i in range(1, 21)} | {(21, i) for i in range(1, 21)}
    assert likely_pairs(compared.where("same < 21"), labels, 80).count() == 0


def test_pipeline_drops_copies_with_a_few_edits(spark):
    base = [f"w{i}" for i in range(104)]
    third = [*base[:30], "third", *base[31:70], "third", *base[71:]]
    docs = spark.createDataFrame([(1, " ".join(base)), (2, " ".join(third))], "doc_id long, text string")
    assert [r.doc_id for r in drop_near_copies(spark, docs, "").collect()] == [1]
    assert similar_groups(docs).select("component_id").distinct().count() == 2


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame([(5, "a b c d", "x"), (3, "a b c d", "y"), (4, None, "z"), (9, "", None)], "doc_id long, text string, same string")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 9]
    assert one_of_each_group(docs.limit(0)).count() == 0


def test_stages_keep_clashing_names_and_maps(spark):
    rows = [(1, "a\nb\nc\nd e f", 7, 8, {"k": 1}), (1, "a\nb\nc\nd e f", 7, 8, {"k": 1}), (2, "a\nb\nc\nd e f", 0, 0, None), (3, "x y z", 1, 1, {})]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy_id long, repeated_id long, extra map<string,int>")
    near, lines = one_of_each_group(docs), without_repeated_lines(docs)
    assert near.columns == lines.columns == docs.columns
    assert sorted(tuple(r) for r in near.collect()) == [rows[0], rows[3]]
    assert sorted(tuple(r) for r in lines.collect()) == [rows[0], rows[3]]


def test_rows_without_an_id_stay_and_repeated_ids_stay_once(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (None, None), (2, "a b c d e f"), (3, "a b c d e f"),
            (5, "k l m n o p"), (5, "k l m n o p"), (7, "q\nr\ns\nt"), (7, "u\nv\nw\nx"), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = lambda kept: sorted((r.doc_id for r in kept.collect()), key=lambda i: i or 0)
    assert ids(one_of_each_group(docs)) == [None, None, None, 2, 5, 7, 8]
    assert ids(without_repeated_lines(docs)) == [None, None, None, 2, 3, 5, 7, 8]
