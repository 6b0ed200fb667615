"""Benchmark decontamination with a suffix automaton over the words of the test items.

Documents are streamed through the automaton word by word. At each word it knows the
longest run of words, ending there, that also occurs in some test item. Runs of at least
``WINDOW`` words, and whole items shorter than that, are marked and can be cut."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.corpus import annotate, saved, table

WINDOW = 10
BLOCK_WORDS = 200_000

# Bytes of a word: digits, letters and everything outside ASCII; A-Z count as a-z.
_WORD = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
_FOLDED = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _WORD else 0x20 for b in range(256))
_WORD_CHARS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED).split()


class ItemAutomaton:
    """Suffix automaton of all items: every run of words of any item is a path from state 0."""

    def __init__(self, items: list[tuple[str | None, str]], window: int = WINDOW):
        self.window, self.vocabulary = window, {}
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        ended, short, passed = [], {}, {}
        for item, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(text)]
            state = 0
            for word in ids:
                state = self._extend(state, word)
            if ids:
                ended.append((item, ids))
        self.ids = list(dict.fromkeys(item for item, _ in ended))
        number = {item: n for n, item in enumerate(self.ids)}
        by_length = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        # The state that stands for the last ``window`` words of each state's runs.
        self.tail = [0] * len(self.length)
        for v in by_length:
            self.tail[v] = v if self.length[self.link[v]] < window else self.tail[self.link[v]]
        for item, ids in ended:
            state = 0
            for at, word in enumerate(ids, 1):
                state = self.step[state][word]
                if at >= window:
                    passed.setdefault(self.tail[state], set()).add(number[item])
            if len(ids) < window:
                short.setdefault(state, []).append((len(ids), number[item]))
        self.owners = passed
        # Items shorter than a window that end wherever a state's runs end.
        self.short: list[tuple] = [()] * len(self.length)
        for v in by_length:
            self.short[v] = self.short[self.link[v]] + tuple(short.get(v, ()))
        self.least = min([window, *(n for v in short.values() for n, _ in v)])

    def _new(self, step: dict[int, int], link: int, length: int) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for ``state``'s longest run plus ``word``, cut off from longer runs."""
        to = self.step[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._new(dict(self.step[to]), self.link[to], self.length[state] + 1)
        self.link[to] = copy
        while state >= 0 and self.step[state].get(word) == to:
            self.step[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new = self._new({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def match(self, found: list[bytes]) -> tuple[list[list[int]], set[int]]:
        """Merged [first, last] word positions of all matches, and the numbers of their items."""
        spans: list[list[int]] = []
        items: set[int] = set()
        step, link, length, window = self.step, self.link, self.length, self.window
        get = self.vocabulary.get
        code = [get(w, -1) for w in found]
        known = np.concatenate([[False], np.array(code, np.int64) >= 0, [False]])
        edge = np.flatnonzero(known[1:] != known[:-1])
        runs = np.stack([edge[::2], edge[1::2]], 1)
        # Only stretches of known words that are long enough can hold a match.
        for begin, end in runs[runs[:, 1] - runs[:, 0] >= self.least].tolist():
            state = size = 0
            for at in range(begin, end):
                word = code[at]
                while word not in step[state]:
                    state = link[state]
                    size = length[state]
                state, size = step[state][word], size + 1
                hit = 0
                if size >= window:
                    hit = window
                    items |= self.owners[self.tail[state]]
                for n, item in self.short[state]:
                    if n <= size:
                        hit = max(hit, n)
                        items.add(item)
                if hit:
                    first = at - hit + 1
                    while spans and spans[-1][0] >= first:
                        spans.pop()
                    if spans and spans[-1][1] >= first - 1:
                        spans[-1][1] = at
                    else:
                        spans.append([first, at])
        return spans, items


def item_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[list[tuple[str | None, str]]]:
    """The test items in blocks of about ``block_words`` words, so that no automaton outgrows
    memory. Items come to the driver one partition at a time; null texts have no words, and
    items without an id count like others."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item"), "text").toLocalIterator():
        n = len(words(row.text))
        if block and size + n > block_words:
            yield block
            block, size = [], 0
        if n:
            block.append((row.item, row.text))
            size += n
    yield block


def find_matches(docs: DataFrame, benchmark: DataFrame, keep: list[str], window: int = WINDOW,
                 block_words: int = BLOCK_WORDS) -> DataFrame:
    """``row`` (columns ``keep``), ``n_words``, ``n_hit``, ``items`` and ``text_left``.

    ``n_hit`` counts the words inside any match, ``items`` lists the ids of the matching
    items that have one, and ``text_left`` is the text without the matches, or null where there are none.
    Each block of items is one pass over the documents, with the matches so far carried
    along, so a worker holds one automaton at a time. An empty benchmark matches nothing."""
    def marker(shared, last: bool):
        def run(texts: list, *before: list) -> list[list]:
            out: list[list] = [[], [], [], [], []]
            for i, text in enumerate(texts):
                found = words(text)
                spans, numbers = shared.value.match(found)
                items = {shared.value.ids[n] for n in numbers} - {None}
                if before:
                    spans, items = merged(before[0][i] + spans), items.union(before[1][i])
                n_hit = sum(b - a + 1 for a, b in spans)
                for column, value in zip(out, (len(found), n_hit, spans, sorted(items), cut(text, spans) if last and spans else None)):
                    column.append(value)
            return out
        return run

    spark, blocks = docs.sparkSession, item_blocks(benchmark, block_words)
    rows, block, inputs = docs.select(F.struct(*keep).alias("row"), "text"), next(blocks), ("text",)
    while block is not None:
        following = next(blocks, None)
        shared = spark.sparkContext.broadcast(ItemAutomaton(block, window))
        last = following is None
        rows = (annotate(rows, ["row"] if last else ["row", "text"],
                         "n_words long, n_hit long, spans array<array<int>>, items array<string>, text_left string",
                         marker(shared, last), inputs).select("row.*", "n_words", "n_hit", "spans", "items", "text_left"))
        if not last:
            rows = saved(rows, "decontamination")
        block, inputs = following, ("text", "spans", "items")
    return rows


def merged(spans: list[list[int]]) -> list[list[int]]:
    def add(done: list, span: list[int]) -> list:
        if done and span[0] <= done[-1][1] + 1:
            done[-1][1] = max(done[-1][1], span[1])
        else:
            done.append(list(span))
        return done
    return reduce(add, sorted(spans), [])


def cut(text: str, spans: list[list[int]]) -> str:
    """The text without the words of ``spans`` and what stands between them."""
    place = [m.span() for m in _WORD_CHARS.finditer(text)]
    kept, at = [], 0
    for first, last in spans:
        kept.append(text[at:place[first][0]])
        at = place[last][1]
    return "".join([*kept, text[at:]])


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return (find_matches(docs, table(spark, root, "benchmark"), ["doc_id"])
            .select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def clean_documents(docs: DataFrame, benchmark: DataFrame, max_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages: matches are cut from the text, and a document is
    dropped where they make up more than ``max_share`` of its words. Other rows and
    columns stay as they are."""
    text = F.coalesce("text_left", F.col("row.text"))
    return (find_matches(docs, benchmark, docs.columns)
            .where(F.col("n_hit") <= max_share * F.col("n_words"))
            .select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]))
