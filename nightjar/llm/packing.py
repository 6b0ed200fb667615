"""Best-fit packing of tokenised documents into training sequences by minimum bin slack.

Texts are tokenised on the executors and cut into pieces of at most one sequence. How to
fill sequences depends only on how many pieces there are of each length, so the plan is
made from that histogram: for one sequence at a time, a subset-sum over bitsets finds the
fullest combination of the lengths still available, which is used as often as they last.
Pieces then find their sequence and place by their number within their length."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.llm.corpus import saved, table

SEQUENCE = 2048
END_ID = 0
# The vocabulary's split pattern: contractions, words, numbers, other signs, white space.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
_END_OF_TEXT = "<|endoftext|>"
# The pattern goes back over white space before a word, which fails on very long runs. The last
# white space of a run is split off in any case, so texts can be cut in front of it.
_BLANK = "\\t\\n\\v\\f\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LONG_BLANK = re.compile(f"[{_BLANK}]{{5000,}}(?=[{_BLANK}](?!{re.escape(_END_OF_TEXT)})[^{_BLANK}])")


@lru_cache(maxsize=1)
def vocabulary(path: str) -> tiktoken.Encoding:
    """The byte-level vocabulary in the rank file at ``path``; a worker process reads it once."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_END_OF_TEXT: len(ranks)})


def token_ids(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    """Ids of a whole text; the end-of-text mark within it is its own token."""
    cuts = [0, *(m.end() for m in _LONG_BLANK.finditer(text)), len(text)]
    parts = [encoding.encode_to_numpy(text[a:b], allowed_special="all") for a, b in zip(cuts, cuts[1:])]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def token_pieces(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's pieces.

    A document is its tokens and ``end_id``; a null text is empty. One longer than a
    sequence is cut into full pieces behind a first one that takes the rest."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(tokenizer)
        for batch in batches:
            out: list[list] = [[], [], [], [], []]
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                tokens = token_ids(text.as_py() or "", encoding).astype("<u4").tobytes() + end
                total, start, piece = len(tokens) // 4, 0, 0
                while start < total:
                    length = (total - start) % sequence or sequence
                    crc = zlib.crc32(tokens[4 * start:4 * (start + length)])
                    for column, value in zip(out, (doc, piece, start, length, crc)):
                        column.append(value)
                    start, piece = start + length, piece + 1
            types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long"))


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, longest first, whose sum comes nearest to ``room`` from below.

    Bit s of ``sums`` says whether some choice among the lengths so far sums to s. The
    longest length is always taken, so the hardest pieces leave first."""
    lengths = sorted(counts, reverse=True)
    first, mask = lengths[0], (1 << room + 1) - 1
    sums, taken = 1 << first, []
    for length in lengths:
        left = counts[length] - (length == first)
        before, copies = sums, 0
        unit = 1
        while left > 0 and length * unit <= room:  # copies 1, 2, 4, ...: any number up to the stock
            use = min(unit, left)
            taken.append((length, use, sums))
            sums |= sums << length * use & mask
            left, unit = left - use, unit * 2
        if sums >> room & 1:
            break
    best = sums.bit_length() - 1
    chosen = [first]
    for length, use, before in reversed(taken):
        if not before >> best & 1:
            chosen += [length] * use
            best -= length * use
    return sorted(chosen, reverse=True)


def packing_plan(stock: dict[int, int], sequence: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, low, high, per_sequence, offset, first_sequence): pieces of ``length``
    numbered from ``low`` to below ``high`` go ``per_sequence`` to a sequence, from
    ``offset`` on, in the sequences from ``first_sequence`` on.

    A combination is repeated until one of its lengths runs short, so there are about as
    many rows as there are lengths, however many pieces there are."""
    left, used, rows, sequences = dict(stock), dict.fromkeys(stock, 0), [], 0
    while left:
        chosen = fullest(left, sequence)
        each = {n: chosen.count(n) for n in dict.fromkeys(chosen)}
        times, offset = min(left[n] // k for n, k in each.items()), 0
        for n, k in each.items():
            rows.append((n, used[n], used[n] + k * times, k, offset, sequences))
            used[n] += k * times
            left[n] -= k * times
            offset += n * k
            if not left[n]:
                del left[n]
        sequences += times
    return rows


def pack(pieces: DataFrame, sequence: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; equal pieces are all placed.

    Pieces are numbered within their length in buckets by a hash, so that one very common
    length is spread over tasks. The driver gets one row for each length."""
    spark = pieces.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(buckets)))
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    stock = {r["length"]: r["n"] for r in dealt.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(packing_plan(stock, sequence),
                                 "plan_length long, low long, high long, per_sequence long, first_offset long, first_sequence long")
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    number = F.col("earlier") + F.col("place") - 1
    turn = F.col("number") - F.col("low")
    return (dealt.withColumn("place", F.row_number().over(within)).join(sizes, ["length", "bucket"])
            .withColumn("number", number)
            # At most a few rows for each of the lengths up to one sequence.
            .join(F.broadcast(plan), (F.col("length") == F.col("plan_length")) & F.col("number").between(F.col("low"), F.col("high") - 1))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.floor(turn / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + turn % F.col("per_sequence") * F.col("length")).alias("offset")))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens of the public byte-level vocabulary."""
    return pack_texts(table(spark, root, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def pack_texts(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Tokenise, cut and pack ``docs``; pieces are written once, as they are read three times."""
    return pack(saved(token_pieces(docs, tokenizer, sequence), "packing"), sequence)
