"""Packing: exact round trip through the tokenizer, and full sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from nightjar.llm.packing import END_ID, default_tokenizer, fullest, pack_texts, packing_plan, token_ids, vocabulary


def test_pieces_rebuild_every_document(spark):
    random.seed(3)
    word = lambda: "".join(random.choice("abcdeé ") for _ in range(random.randint(1, 9)))
    texts = [" ".join(word() for _ in range(random.choice([0, 1, 5, 60, 900, 2500]))) for _ in range(60)]
    texts += [None, "", "  a  b\n\n c \n", "a\x1cb\x85c", "don't　we'll \t\ty", "🎉 'tis", " \n\n  zz ", "same", "same", "<b>|</b>",
              "end   <|endoftext|> \n go", " " * 6000 + "a", "b" + "\n" * 7000 + "<|endoftext|>" + " " * 6000, " " * 12_000 + "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = pack_texts(docs, default_tokenizer(), 512).collect()
    # The same vocabulary, read by another library.
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc: dict[int, list] = {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
    assert sorted(by_doc) == list(range(len(texts)))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4")
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        assert [p.piece for p in pieces] == list(range(len(pieces)))
        assert sum(p.length for p in pieces) == len(ids)
        assert all(p.length == 512 for p in pieces[1:])
        for p in pieces:
            assert zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32
    filled: dict[int, list] = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    total = sum(r.length for r in rows)
    assert len(filled) <= total / 512 * 1.05 + 2


def test_millions_of_blanks_before_a_word():
    encoding = vocabulary(default_tokenizer())
    assert encoding.decode(token_ids(" " * 2_000_000 + "word", encoding).tolist()) == " " * 2_000_000 + "word"


def test_fullest_takes_the_best_sum():
    random.seed(5)
    for _ in range(200):
        counts = {random.randint(1, 30): random.randint(1, 3) for _ in range(random.randint(1, 6))}
        chosen = fullest(counts, 40)
        sums = {max(counts)}
        for length, n in counts.items():
            for _ in range(n - (length == max(counts))):
                sums |= {s + length for s in sums if s + length <= 40}
        assert sum(chosen) == max(sums)
        assert all(chosen.count(x) <= counts[x] for x in chosen)


def test_plan_uses_every_piece_once():
    stock = {2048: 7, 1000: 5, 24: 9, 1024: 3, 1: 100000}
    used: dict[int, int] = {}
    for length, low, high, *_ in packing_plan(stock):
        assert low == used.get(length, 0)
        used[length] = high
    assert used == stock


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_texts(docs, default_tokenizer()).count() == 0
