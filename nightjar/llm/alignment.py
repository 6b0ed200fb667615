"""Alignment of two tokenizers over the same texts, and how usual each pairing of tokens is.

Inside tasks the work is done on Arrow tables of all tokens of a block of texts. A running sum of
token lengths gives the byte at which each token ends. Joining both tokenizers on these ends gives
one row for each stretch between two of them: one token of either side covers it, which makes the
row a link, and where both sides end together, a group is complete."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.llm.corpus import saved, table
from nightjar.llm.packing import vocabulary

BLOCK_BYTES = 2_000_000
# Pair counts up to this number (16 bytes each) are sent to every executor; more are joined by shuffle.
SHARED_PAIRS = 4_000_000
# The split pattern goes back over white space before a word, which fails on very long runs. The last
# white space of a run is split off in any case, so texts can be cut in front of it.
_LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{5000,}(?=[^\S\x1c-\x1f][\S\x1c-\x1f])")


class ByteLevel:
    """The byte-level tokenizer whose ranks are in the file at ``path``; special tokens are plain text."""

    def __init__(self, path: str):
        self.encoding = vocabulary(path)
        self.token_bytes = pa.array(map(self.encoding.decode_single_token_bytes, range(self.encoding.n_vocab)), pa.binary())

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for text in texts:
            text = f" {text}"
            cuts = [0, *(m.end() for m in _LONG_BLANK.finditer(text)), len(text)]
            yield np.concatenate([self.encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip(cuts, cuts[1:])])


class Pieces:
    """The piece tokenizer in the file at ``path``, which puts a blank before each text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.token_bytes = pa.array([bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                                     for i, name in enumerate(names)], pa.binary())

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        return (np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1))


@lru_cache(maxsize=2)
def tokenizers(byte_level: str, pieces: str) -> tuple[ByteLevel, Pieces]:
    """Both tokenizers; a worker process reads their files once."""
    return ByteLevel(byte_level), Pieces(pieces)


def lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values)


def encoded(tokenizer: ByteLevel | Pieces, texts: list[str]) -> pa.ListArray:
    ids = list(tokenizer.encode(texts))
    return lists(pa.array(np.concatenate([*ids, np.empty(0, np.int64)]).astype(np.int64)), np.array([len(i) for i in ids], np.int64))


def token_ends(tokens: pa.ListArray, token_bytes: pa.Array, side: str) -> pa.Table:
    """(end, doc, ``side``): where each token ends, its text and its id.

    Ends are counted on from text to text. Both sides hold the same bytes, so a text ends at the
    same number on both, and no end belongs to two texts."""
    ids = pc.list_flatten(tokens)
    lengths = pc.cast(pc.binary_length(token_bytes), pa.int64()).take(ids)
    return pa.table({"end": pc.cumulative_sum(lengths), f"doc_{side}": pc.cast(pc.list_parent_indices(tokens), pa.int64()), side: ids})


def group_texts(spans: pa.Table, n_docs: int) -> tuple[pa.Array, np.ndarray]:
    """For each text, its groups as ``a1,a2|b1;a3|b2,b3`` and their number."""
    both = pc.and_(pc.is_valid(spans["a"]), pc.is_valid(spans["b"])).combine_chunks()
    sides = []
    for side in "ab":
        seen = pc.cumulative_sum(pc.cast(pc.is_valid(spans[side]), pa.int32())).filter(both)
        ids = pc.cast(spans[side].drop_null().combine_chunks(), pa.string())
        sides.append(pc.binary_join(lists(ids, np.diff(seen.to_numpy(), prepend=0)), ","))
    n_groups = np.bincount(spans["doc"].filter(both).to_numpy(), minlength=n_docs)
    return pc.binary_join(lists(pc.binary_join_element_wise(*sides, "|"), n_groups), ";"), n_groups


def align_block(texts: pa.Array, first: ByteLevel, second: Pieces) -> dict[str, pa.Array]:
    """Columns of ``align_texts`` for one block of texts."""
    whole = pc.binary_join_element_wise("", texts, " ")  # a blank and the text
    known = pc.fill_null(pc.greater(pc.binary_length(whole), 1), False)
    plain = pc.if_else(known, texts, "").to_pylist()
    tokens = [encoded(t, plain) for t in (first, second)]
    for t, ids in zip((first, second), tokens):
        joined = pc.binary_join(lists(t.token_bytes.take(ids.flatten()), ids.value_lengths().to_numpy()), b"")
        known = pc.and_(known, pc.fill_null(pc.equal(joined, pc.cast(whole, pa.binary())), False))
    none = pa.scalar([], tokens[0].type)
    a, b = (pc.if_else(known, ids, none) for ids in tokens)
    n = len(texts)

    spans = (token_ends(a, first.token_bytes, "a").join(token_ends(b, second.token_bytes, "b"), "end", join_type="full outer", use_threads=False)
             .sort_by("end").combine_chunks())
    spans = spans.append_column("doc", pc.coalesce(spans["doc_a"], spans["doc_b"]))
    groups, n_groups = group_texts(spans, n)

    # A stretch that only one side ends at is covered by the other side's next token.
    size = len(second.token_bytes)
    pair = pc.add(pc.multiply(pc.fill_null_backward(spans["a"]), size), pc.fill_null_backward(spans["b"]))
    key = pc.add(pc.multiply(spans["doc"], len(first.token_bytes) * size), pair)
    linked = pa.table({"key": key}).group_by("key", use_threads=False).aggregate([("key", "count")]).sort_by("key")
    doc, rest = np.divmod(linked["key"].to_numpy(), len(first.token_bytes) * size)
    left, right = np.divmod(rest, size)
    each = np.bincount(doc, minlength=n)
    return {"n_a": pc.list_value_length(a), "n_b": pc.list_value_length(b), "n_groups": pa.array(n_groups),
            "n_links": pa.array(np.bincount(spans["doc"].to_numpy(), minlength=n)), "groups": groups,
            "a_ids": lists(pa.array(left), each), "b_ids": lists(pa.array(right), each), "times": lists(linked["key_count"].combine_chunks(), each)}


ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "a_ids array<int>, b_ids array<int>, times array<int>")


def align_texts(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """For each row of ``docs``: numbers of tokens on both sides, of groups and links; the groups as text;
    and the distinct pairs of linked ids with how often each occurs.

    Null and empty texts, and those whose bytes one tokenizer does not keep, have no tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizers(byte_level, pieces)
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
            at = 0
            while at < len(batch):
                # Whole texts, as many as fit in a block, and one at least.
                end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + BLOCK_BYTES, "right")))
                block = batch.slice(at, end - at)
                made = {"doc_id": block.column("doc_id"), **align_block(block.column("text"), *both)}
                yield pa.RecordBatch.from_arrays([pc.cast(v, types[n]) for n, v in made.items()], names=list(made))
                at = end

    types = {"doc_id": pa.int64(), **dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), pa.int64()), "groups": pa.string(),
             **dict.fromkeys(("a_ids", "b_ids", "times"), pa.list_(pa.int32()))}
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, n, best): in how many texts each pair of ids is linked, and whether no pair of
    the same first id is in more. Batches are counted before the shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"a": pc.list_flatten(batch.column("a_ids")), "b": pc.list_flatten(batch.column("b_ids"))})
            yield from pairs.group_by(["a", "b"], use_threads=False).aggregate([([], "count_all")]).select(["a", "b", "count_all"]).to_batches()

    counts = (aligned.select("a_ids", "b_ids").mapInArrow(run, "a int, b int, count_all long")
              .groupBy("a", "b").agg(F.sum("count_all").alias("n")))
    # An id has at most as many partners as the other vocabulary has tokens.
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy("a")))


def _looked_up(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` from counts that every executor holds."""
    rows = counts.toArrow()
    key = rows["a"].to_numpy().astype(np.int64) << 32 | rows["b"].to_numpy()
    order = np.argsort(key)
    shared = aligned.sparkSession.sparkContext.broadcast((key[order], rows["n"].to_numpy()[order], rows["best"].to_numpy()[order]))
    kept = [c for c in aligned.columns if c not in ("a_ids", "b_ids", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            a, b, times = (pc.list_flatten(batch.column(c)).to_numpy().astype(np.int64) for c in ("a_ids", "b_ids", "times"))
            at = np.searchsorted(known, a << 32 | b)
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column("a_ids")).to_numpy())])
            sums = [np.diff(np.concatenate([[0], np.cumsum(v * times)])[ends]) for v in (best[at], n[at])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums)], names=[*kept, "n_best", "count_sum"])

    schema = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.mapInArrow(run, f"{schema}, n_best long, count_sum long")


def _joined(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """The same by a join, for counts of any size."""
    links = aligned.select("row", F.explode(F.arrays_zip("a_ids", "b_ids", "times")).alias("l"))
    sums = (links.select("row", F.col("l.a_ids").alias("a"), F.col("l.b_ids").alias("b"), "l.times").join(counts, ["a", "b"])
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("times")).alias("count_sum")))
    return (aligned.drop("a_ids", "b_ids", "times").join(sums, "row", "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("n_best", "count_sum")}))


def alignment_report(docs: DataFrame, byte_level: str, pieces: str, shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """One row for each row of ``docs``: how both tokenizers cut its text, and how usual its links are.

    ``n_best`` counts links whose pair is among the most frequent ones of its first id over all
    texts, and ``count_sum`` adds up the counts of all its links' pairs. Texts without tokens have zeros."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = saved(align_texts(docs, byte_level, pieces).withColumn("groups_sha256", digest).drop("groups")
                    .withColumn("row", F.monotonically_increasing_id()), "alignment")
    counts = saved(pair_counts(aligned), "alignment")
    scored = _looked_up if counts.count() <= shared_pairs else _joined
    return scored(aligned, counts).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """Both public vocabularies over every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_report(table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
