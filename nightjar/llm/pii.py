"""Personal data in texts: fixed formats first, then a trained character tagger for more.

The formats (e-mail and IPv4 addresses, payment card and phone numbers) are found by
patterns and checks. Their spans label the training windows of a character tagger, which
then adds numbers and addresses that the patterns miss or the checks refuse, such as a card
number with a wrong digit."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.corpus import annotate, table
from nightjar.llm.tagger import Tagger, char_codes

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # number of the kind, start, end (exclusive), in code points

_LOCAL_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9+][\x20().0-9+-]*")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]")

BLOCK, MARGIN = 32, 16
WIDTH = BLOCK + 2 * MARGIN


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        # The local part is read backwards from the @, so long words are read only once.
        local = _LOCAL_BACKWARDS.match(text[free:at][::-1])
        domain = local and _DOMAIN.match(text, at + 1)
        if domain:
            yield at - local.end(), domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def format_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans of the fixed formats, leftmost and without overlap for each kind, in the order of
    ``KINDS`` and then of start; and the matches that failed their check."""
    found, refused = [], []
    if "@" in text:
        found += [(0, a, b) for a, b in _emails(text)]
    for area in _NUMBERS.finditer(text):
        if area.end() - area.start() < 7:
            continue
        for m in _IP.finditer(text, *area.span()):
            valid = all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))
            (found if valid else refused).append((1, *m.span()))
        for m in _CARD.finditer(text, *area.span()):
            digits = m[0].replace(" ", "").replace("-", "")
            (found if 13 <= len(digits) <= 19 and passes_luhn(digits) else refused).append((2, *m.span()))
        for m in _PHONE.finditer(text, *area.span()):
            (found if 9 <= sum(c.isdigit() for c in m[0]) <= 15 else refused).append((3, *m.span()))
    return sorted(found), refused


def training_windows(texts: list[str], per_text: int = 6, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Characters and tags (0: none, else 1 + kind) of windows around format spans and around
    other numbers. Windows that touch a refused match are left out: whether those
    numbers are personal is what the tagger is asked."""
    draw, chars, tags = np.random.default_rng(seed), [], []
    for text in texts:
        spans, refused = format_spans(text)
        code = np.full(len(text) + 2 * WIDTH, 32)
        code[WIDTH:-WIDTH] = char_codes(text)
        tag, unsure = np.zeros(len(code), np.int64), np.zeros(len(code), bool)
        for kind, a, b in refused:
            unsure[a + WIDTH:b + WIDTH] = b - a >= 9
        for kind, a, b in spans:
            tag[a + WIDTH:b + WIDTH], unsure[a + WIDTH:b + WIDTH] = kind + 1, False
        places = [a for _, a, _ in spans] or [m.start() for m in _HINT.finditer(text)][:per_text]
        for a in places[:per_text]:
            start = a + WIDTH - int(draw.integers(0, WIDTH - 8))
            if not unsure[start:start + WIDTH].any():
                chars.append(code[start:start + WIDTH])
                tags.append(tag[start:start + WIDTH])
    return np.array(chars).reshape(-1, WIDTH), np.array(tags).reshape(-1, WIDTH)


def learn_tagger(docs: DataFrame, texts: int = 1200, max_chars: int = 20_000) -> Tagger:
    """Tagger trained on windows of at most ``texts`` texts with a digit or an @, none longer
    than ``max_chars``: the bound of what the driver holds. Without any, it adds nothing."""
    usable = docs.where(F.col("text").rlike("[0-9@]") & (F.length("text") <= max_chars))
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)
    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text").orderBy("doc_id", "text").collect()
    tagger = Tagger(len(KINDS) + 1)
    chars, tags = training_windows([r.text for r in rows if r.text])
    if len(chars):
        tagger.fit(chars, tags)
    else:
        tagger.weights["d"][0] = 1e3
    return tagger


def _plausible(kind: int, text: str) -> bool:
    digits = sum(c.isdigit() for c in text)
    return ("@" in text and "." in text, text.count(".") == 3 and digits >= 4, digits >= 13, digits >= 8)[kind]


def tagged_spans(texts: list[str], tagger: Tagger, batch: int = 2048) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Texts are read in windows that overlap by half. Each window decides the tags of its
    middle block only, where it sees context on both sides, and the blocks are joined before
    spans are read off, so a span may cross windows. A span needs a digit or an @, so
    blocks without one nearby are not decoded."""
    windows, owner = [], []
    for i, text in enumerate(texts):
        hints = {m.start() // BLOCK for m in _HINT.finditer(text)}
        if hints:
            blocks = sorted({b for h in hints for b in (h - 1, h, h + 1) if 0 <= b * BLOCK < len(text)})
            code = np.full(len(text) + WIDTH + BLOCK, 32, np.uint8)
            code[MARGIN:MARGIN + len(text)] = char_codes(text)
            windows += [code[b * BLOCK:b * BLOCK + WIDTH] for b in blocks]
            owner += [(i, b) for b in blocks]
    tags: dict[int, np.ndarray] = {}
    for at in range(0, len(windows), batch):
        decoded = tagger.decode(np.stack(windows[at:at + batch]).astype(np.int64))
        for (i, b), row in zip(owner[at:at + batch], decoded):
            if row.any():
                tags.setdefault(i, np.zeros(len(texts[i]) + BLOCK, np.int8))[b * BLOCK:(b + 1) * BLOCK] = row[MARGIN:MARGIN + BLOCK]
    spans: list[list[Span]] = [[] for _ in texts]
    for i, tag in tags.items():
        edge = np.flatnonzero(np.diff(np.concatenate([[0], tag[:len(texts[i])], [0]])))
        for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
            part = texts[i][a:b]
            a, b = a + len(part) - len(part.lstrip()), b - len(part) + len(part.rstrip())
            if tag[a] and a < b and not texts[i][a - 1:a].isalnum() and not texts[i][b:b + 1].isalnum() and _plausible(int(tag[a]) - 1, texts[i][a:b]):
                spans[i].append((int(tag[a]) - 1, a, b))
    return spans


def written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(docs: DataFrame, tagger: Tagger, keep: list[str]) -> DataFrame:
    """``row`` (columns ``keep``), the number of format spans of each kind, their digest, and
    ``spans``: these and the tagger's further ones that overlap none of them. A null text
    counts as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def run(texts: list) -> list[list]:
        texts, out = [t or "" for t in texts], [[] for _ in range(6)]
        for at in range(0, len(texts), 500):
            part = texts[at:at + 500]
            for text, more in zip(part, tagged_spans(part, shared.value)):
                spans, _ = format_spans(text)
                more = [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in spans)]
                counts = [sum(k == kind for k, _, _ in spans) for kind in range(len(KINDS))]
                for column, value in zip(out, (*counts, hashlib.sha256(written(spans).encode()).hexdigest(), written(spans + more))):
                    column.append(value)
        return out

    return annotate(docs, keep, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", run)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return (find_personal_data(docs, learn_tagger(docs), ["doc_id"])
            .select("row.doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"))
