"""The secret scan on credentials, placeholders and long values, all made up for the test."""

from __future__ import annotations

import random
import string
import time

from pyspark.sql import functions as F

from nightjar.llm.secrets import candidates, scan

KEY = string.ascii_letters + string.digits


def test_whole_passphrases_and_long_words(spark):
    phrase = " ".join(f"word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f'password="{phrase}" and more', "a"), (2, f"secret='{phrase}'", "a"), (3, "token" * 40_000, "a"), (4, 'say "hello there', "a")],
                                 "doc_id long, text string, source string")
    start = time.time()
    found = {(r.doc_id, r.candidate) for r in candidates(docs, "source").where("assigned").collect()}
    assert found == {(1, phrase), (2, phrase)}
    assert time.time() - start < 30


def test_held_out_placeholders_are_no_secrets(spark):
    rng = random.Random(7)
    key = lambda n: "".join(rng.choice(KEY) for _ in range(n))
    uuid = lambda: "-".join("".join(rng.choice("0123456789abcdef") for _ in range(n)) for n in (8, 4, 4, 4, 12))
    rows = []
    for i in range(400):
        real = i % 2
        value = key(rng.randint(20, 40)) if real else rng.choice([f"${{TOKEN_{i}}}", uuid(), f"your-token-{i}", f"changeme{i}"])
        rows.append((i, f"deploy with api_key={value} today", "conf", value, real))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, value string, real int")
    judged = docs.where("doc_id < 300").select(F.col("value").alias("candidate"), F.col("real").alias("label"))
    verdicts = {r.doc_id: r.secret for r in scan(docs.select("doc_id", "text", "source"), "source", judged).where("part = 0").collect()}
    unseen = [(verdicts[i], bool(real)) for i, *_, real in rows if i >= 300]
    assert sum(a == b for a, b in unseen) > 0.9 * len(unseen) == 90
