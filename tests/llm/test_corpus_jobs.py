"""Corpus jobs on small invented rows, with nulls, empty texts, repeated rows and clashing
column names, against brute force or held-out accuracy."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightjar.llm.corpus import pieces
from nightjar.llm.decontamination import clean_documents, find_matches
from nightjar.llm.language import identify, learn_profiles
from nightjar.llm.line_dedup import remove_repeated_lines, without_repeated_lines
from nightjar.llm.pii import find_personal_data, format_spans, learn_tagger, passes_luhn, tagged_spans
from nightjar.llm.secrets import candidates, scan
from nightjar.llm.subword import Bag, classify, learn
from nightjar.llm.vector_search import search, whole_vectors


def words(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_language_accuracy_on_unseen_texts(spark):
    rng, letters = random.Random(1), {"aa": "aeioulmn", "bb": "aeiourst", "cc": "äöüßstch"}
    rows = [(i, words(rng, letters[lang], rng.randint(5, 80)), lang, "row") for i, lang in enumerate(sorted(letters) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    profiles = learn_profiles(docs.where("doc_id < 120"))
    found = identify(docs.where("doc_id >= 120"), profiles, ["doc_id", "lang", "score"]).select("row.lang", "lang_pred", "score").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.9
    assert all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "½ ² Ⅷ ①"), (None, "aelo")], "doc_id long, text string")
    assert [r.lang_pred for r in identify(odd, profiles, ["doc_id"]).collect()][:4] == ["und"] * 4
    assert learn_profiles(docs.limit(0)) == {}
    assert identify(odd, {}, ["doc_id"]).where("lang_pred <> 'und'").count() == 0


def test_long_texts_are_cut_at_blanks():
    text = " ".join(f"word{i}" for i in range(900))
    for whole in (text, "\n" + text, text + " ", "", "x" * 2500):
        blocks = list(pieces([whole, "next", None], 1000))
        assert "".join(p for rows, parts in blocks for i, p in zip(rows, parts) if i == 0) == whole
        assert {i for rows, _ in blocks for i in rows} == {0, 1, 2}
        if "word" in whole:
            assert " ".join(p for rows, parts in blocks for i, p in zip(rows, parts) if i == 0).split() == whole.split()


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(4)
    texts = ["\n".join(rng.choice("abcdef ") for _ in range(rng.randint(1, 14))) for _ in range(80)] + [None, "", "\n\n\n\n", "a\nb"]
    first, expected = set(), {}
    for i, text in enumerate(texts):
        lines, covered = (text or "").split("\n"), set()
        for at in range(len(lines) - 2):
            window = tuple(lines[at:at + 3])
            if "".join(window).strip(" "):
                if window in first:
                    covered |= {at, at + 1, at + 2}
                first.add(window)
        expected[i] = text and "\n".join(x for at, x in enumerate(lines) if at not in covered)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, lines long")
    found = {r.doc_id: r.text_left for r in remove_repeated_lines(docs).select("row.doc_id", "text_left").collect()}
    assert {k: v or None for k, v in found.items()} == {k: v or None for k, v in expected.items()}
    kept = without_repeated_lines(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} >= {80, 81, 82, 83}
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_benchmark_matches_equal_brute_force(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(rng.choice(["a", "b", "C", "é", "d."]) for _ in range(n))
    items = [(str(i), text(rng.choice([0, 2, 5, 12]))) for i in range(9)] + [(None, "a b"), (None, "d a C b d é"), ("x", None)]
    docs = [(i, text(rng.randint(0, 60)), "x") for i in range(40)] + [(40, None, None)]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").replace("C", "c"))
    frame = spark.createDataFrame(docs, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block_words in (200_000, 15):
        found = {r.doc_id: r for r in find_matches(frame, benchmark, ["doc_id", "items"], 4, block_words).select("row.doc_id", "n_words", "n_hit", "items").collect()}
        for i, t, _ in docs:
            have, hit, names = split(t), set(), set()
            for name, item in items:
                want = split(item)
                n = min(4, len(want))
                for at in range(len(want) - n + 1 if n else 0):
                    for j in range(len(have) - n + 1):
                        if have[j:j + n] == want[at:at + n]:
                            hit |= set(range(j, j + n))
                            names.add(name)
            assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(have), len(hit), sorted(names - {None}))
    kept = clean_documents(frame, spark.createDataFrame([("q", "one two three")], "item_id string, text string"))
    assert kept.columns == frame.columns and kept.count() == len(docs)
    doc = spark.createDataFrame([(1, "keep this, One two Three! and this too")], "doc_id long, text string")
    for item in ("q", None):
        assert clean_documents(doc, spark.createDataFrame([(item, "one two three")], "item_id string, text string")).first().text == "keep this, ! and this too"


def test_personal_data(spark):
    rng, texts = random.Random(8), []
    # Numbers and addresses are invented for the test.
    for i in range(150):
        body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
        card = next(body + d for d in "0123456789" if passes_luhn(body + d))
        what = [f"ab.c{i}@mail{i % 9}.example.com", f"{i}.12.200.{i}", card, f"+1 (5{i % 90:02}) 555-01{i % 90:02}"][i % 4]
        texts.append(f"{words(rng, 'abcdeinor', 12)} {what} {words(rng, 'abcdeinor', 12)}")
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    tagger = learn_tagger(docs)
    rows = {r.doc_id: r for r in find_personal_data(docs, tagger, ["doc_id"]).select("row.doc_id", "*").collect()}
    assert rows[900].spans == rows[901].spans == ""
    for i, text in enumerate(texts):
        assert [rows[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [int(i % 4 == k) for k in range(4)]
    found = tagged_spans(texts, tagger)
    assert np.mean([set(format_spans(t)[0]) <= set(f) for t, f in zip(texts, found)]) > 0.8


def test_formats_equal_plain_patterns():
    """Against the patterns applied one after another, on random strings of the signs they use."""
    def plain(text):
        checks = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
                  (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda m: all(int(p) <= 255 for p in m.split("."))),
                  (r"[0-9](?:[\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[ -]", "", m)) <= 19 and passes_luhn(re.sub("[ -]", "", m))),
                  (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)]
        return [(k, *m.span()) for k, (p, check) in enumerate(checks) for m in re.finditer(p, text) if check(m[0])]
    rng = random.Random(12)
    for _ in range(20_000):
        text = "".join(rng.choice(["1", "0", "25", "4111", ".", ".", "+", "-", " ", "(", ")", "@", "a", "b.c", "é"]) for _ in range(rng.randint(1, 40)))
        assert format_spans(text)[0] == plain(text), text
    assert format_spans("1.2.3." + "0" * 9000)[0] == [(1, 0, 9006)]


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_classifier_on_unseen_texts(spark, label):
    rng = random.Random(2)
    texts = [words(rng, "aeilmnorst", 30) + (f" grumbl{rng.choice('abcdefgh')}{rng.choice('xyz')} " if i % 3 == 0 else " ") + words(rng, "aeilmnorst", 5) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(5000, None)], f"doc_id long, {label} int")
    model = learn(docs, labels, label, Bag(), epochs=8)
    score = {r.doc_id: r.score for r in classify(docs, model, ["doc_id"]).select("row.doc_id", "score").collect()}
    assert np.mean([(score[i] >= 0.5) == (i % 3 == 0) for i in range(300, 400)]) > 0.9
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 3_000_000)], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in classify(odd, model, ["doc_id"]).collect())


@pytest.mark.parametrize("cell_rows,query_rows", [(20_000, 20_000), (60, 7)])
def test_vector_search_equals_brute_force(spark, monkeypatch, cell_rows, query_rows):
    monkeypatch.setattr("nightjar.llm.vector_search.CELL_ROWS", cell_rows)
    monkeypatch.setattr("nightjar.llm.vector_search.QUERY_ROWS", query_rows)
    rng = np.random.default_rng(3)
    vectors = [rng.normal(0, 0.2, 8).tolist() for _ in range(300)] + [[0.5] * 8] * 150
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(900, None, ""), (901, [None] * 8, ""), (902, [float("nan")] * 8, ""), (903, [float("inf")] * 8, "")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cell string")
    found = [tuple(r) for r in search(whole_vectors(frame), F.col("vec_id") % 20 == 0, k=5, pivots=7).orderBy("query_id", "rank").collect()]
    x = np.floor(64 * np.array(vectors)).astype(int)
    expected = []
    for q in range(0, len(x), 20):
        best = sorted((-int(x[q] @ x[c]), c) for c in range(len(x)) if c != q)[:5]
        expected += [(q, n, c, -s) for n, (s, c) in enumerate(best, 1)]
    assert found == expected
    assert search(whole_vectors(frame.where("vec_id >= 900")), F.col("vec_id") > 0).count() == 0
    assert search(whole_vectors(frame.where("vec_id < 3")), F.lit(True)).count() == 6


def test_secret_scan(spark):
    rng, rows = random.Random(5), []
    # Keys and passwords are invented for the test.
    for i in range(240):
        key = "".join(rng.choice("0123456789abcdef") for _ in range(20))
        what = [f"password={key}", "internationalisation", "4" + str(rng.randrange(10**15, 10**16)), "AKIA" + "".join(rng.choice("ABCDEFGH234567") for _ in range(16))][i % 4]
        rows.append((i, f"{words(rng, 'abcdeinor', 9)} {what} {words(rng, 'abcdeinor', 9)}", "src"))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", "x")], "doc_id long, text string, label string")
    found = {r.doc_id: r.secret for r in scan(docs, "label").collect()}
    assert np.mean([found[i] == (i % 4 in (0, 3)) for i in range(240)]) > 0.97
    assert scan(docs.limit(0), "label").count() == 0


def test_every_run_of_a_token_is_a_candidate(spark):
    # Keys are invented for the test.
    key, other = "q7Zk2mX9" * 5, "AKIA" + "B2C3D4E5" * 2
    texts = [f"set AWS_SECRET_ACCESS_KEY={key} now", f"aws_access_key_id={other}", f'{{"a":"{key}","b":"{other}"}}',
             f"https://host.example/?first={key}&second={other}", None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    rows = candidates(docs, "source").collect()
    found = [{r.candidate for r in rows if r.doc_id == i} for i in range(len(texts))]
    assert [{key, other} & f for f in found] == [{key}, {other}, {key, other}, {key, other}, set(), set()]
    assert len({(r.doc_id, r.word, r.part) for r in rows}) == len(rows)


@pytest.mark.parametrize("text, values", [
    # Passwords and tokens are invented for the test.
    ("password=Xk93mQ2pL7w", ["Xk93mQ2pL7w"]),
    ("SPRING_DB_PASSWORD=aB!9@x#$%^&*q end", ["aB!9@x#$%^&*q"]),
    ("db_password: s3cr!t\nuser: bob", ["s3cr!t"]),
    ("password = 'p w 1' and more", ["p w 1"]),
    ('{"user": "bob", "password": "a,b=c:1", "port": 1}', ["a,b=c:1"]),
    ('{"password":"x!1","api_key":"k-2","user":"bob"}', ["x!1", "k-2"]),
    ('{\\"password\\":\\"x!1\\",\\"user\\":\\"bob\\"}', ["x!1"]),
    ("https://host.example/?token=t0k&user=bob", ["t0k"]),
    ("<password>x!1</password>", ["x!1"]),
    ("Authorization: Bearer ab.c1", ["Bearer", "ab.c1"]),
    ("passphrase=\"correct horse 7 battery\" next", ["correct horse 7 battery"]),
    ("user=Xk93mQ2pL7w and password", []),
])
def test_whole_values_of_named_credentials_are_candidates(spark, text, values):
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, source string")
    assert [r.candidate for r in candidates(docs, "source").orderBy("word", "part").collect()] == values
