"""Two tokenizers over the same texts, against token pairs compared one by one."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from nightjar.llm.alignment import alignment_report

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, n) for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def byte_alphabet():
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return {chr(b) if b in shown else chr(next(other)): b for b in range(256)}


def spans(pieces):
    at, out = 0, []
    for i, p in pieces:
        out.append((i, at, at + len(p)))
        at += len(p)
    return out


def brute_force(texts):
    first, alphabet = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json")), byte_alphabet()
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    rows = []
    for text in texts:
        made = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(alphabet[c] for c in t)) for i, t in zip(made.ids, made.tokens)]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(p for _, p in a) != whole or b"".join(p for _, p in b) != whole:
            a = b = []
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b)) for low, high in zip([0, *cuts], cuts)]
        rows.append((len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in rows for pair in set(links))
    best = {a: max(n for (i, _), n in counts.items() if i == a) for a, _ in counts}
    return [(a, b, len(g), len(l), sum(counts[p] == best[p[0]] for p in l), sum(counts[p] for p in l),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for a, b, g, l in rows]


@pytest.mark.parametrize("shared_pairs", [10**6, 0])
def test_alignment_equals_brute_force(spark, shared_pairs):
    rng = random.Random(3)
    parts = ["the ", "token", "isation", "é", "ß", "你好", "\n\n", "  ", "\t", "<s>", "<|endoftext|>", "A1-b2", "🙂", "'s", "antidisestablishment", "\x00", ". "]
    texts = [None, "", " ", "a", "x" * 3000, "▁", "end <|endoftext|>", "a" + " " * 9000 + "b", "a" + " " * 7000 + "<|endoftext|>"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts += texts[-5:]
    docs = spark.createDataFrame([(i // 2, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, groups string, row long").coalesce(1)
    found = [tuple(r) for r in alignment_report(docs, *FILES, shared_pairs).collect()]
    assert sorted(found) == sorted((i // 2, *r) for i, r in enumerate(brute_force(texts)))
    assert sum(r[1] == 0 for r in found) == 3


def test_no_documents_give_no_rows(spark):
    assert alignment_report(spark.createDataFrame([], "doc_id long, text string"), *FILES).count() == 0
    none = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert {tuple(r)[1:] for r in alignment_report(none, *FILES).collect()} == {(0, 0, 0, 0, 0, 0, "")}
