"""Near-duplicates by SimHash fingerprints, found with a Gray-order hierarchical index.

Distinct fingerprints are sorted by their rank in the Gray code, where neighbours differ in few
bits, and every 64 in a row become a leaf. A node knows which bits all its fingerprints have set
and which none has; 64 nodes in a row share a node above. The index is joined with itself from
the top: two nodes whose fixed bits differ in more places than allowed are dropped with all
below them. Only pairs of leaves that are left are compared bit by bit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.llm.components import components
from nightjar.llm.corpus import saved, table

FAN = 64
SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a text in UTF-8: each bit is 1 if it is set in over half the hashes of its shingles.

    Shingles are ``shingle`` words in a row, repeats included, A-Z as a-z, joined by blanks. A text of
    fewer words is one shingle; one without words has fingerprint 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, last = [0, *ends[:-1].tolist()], (ends - 1)[shingle - 1:].tolist() or [len(joined)]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)], "<u8")
    set_bits = sum(np.unpackbits(hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
                   for at in range(0, len(hashes), 100_000))
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, code): the fingerprint of every whole text as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            codes = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(codes)], names=["doc_id", "code"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, code long")


def gray_rank(code: Column) -> Column:
    """Place of a 64-bit code in the Gray sequence, moved so that signed order is its order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-2**63))


def in_order(codes: DataFrame) -> DataFrame:
    """``codes`` with ``place``, their number in Gray order from 0. They are sorted in ranges; the
    driver gets the size of each range."""
    ranges = saved(codes.withColumn("rank", gray_rank(F.col("code"))).repartitionByRange("rank")
                   .select("code", "rank", F.spark_partition_id().alias("part")), "simhash")
    before, total = [], 0
    for part, n in sorted(ranges.groupBy("part").count().collect()):
        before.append((part, total))
        total += n
    # One row for each partition.
    before = F.broadcast(codes.sparkSession.createDataFrame(before, "part int, before long"))
    within = F.row_number().over(Window.partitionBy("part").orderBy("rank"))
    return ranges.join(before, "part").select("code", (F.col("before") + within - 1).alias("place"))


def parent(node: str = "node") -> Column:
    return F.floor(F.col(node) / FAN).cast("long")


def index_levels(codes: DataFrame) -> list[DataFrame]:
    """The levels of the index, leaves first, up to one of at most ``FAN`` nodes. Nodes have the
    bits that all their fingerprints have (``every``) or that any has (``some``)."""
    leaves = (in_order(codes).groupBy(parent("place").alias("node"))
              .agg(F.bit_and("code").alias("every"), F.bit_or("code").alias("some"), F.collect_list("code").alias("codes")))
    levels = [saved(leaves, "simhash")]
    nodes = levels[0].count()
    while nodes > FAN:
        above = levels[-1].groupBy(parent().alias("node")).agg(F.bit_and("every").alias("every"), F.bit_or("some").alias("some"))
        levels.append(saved(above, "simhash"))
        nodes = -(-nodes // FAN)
    return levels


def close_leaves(levels: list[DataFrame], bits: int) -> DataFrame:
    """(a, b): pairs of leaves, a <= b, whose fixed bits differ in ``bits`` places at most."""
    near = F.expr(f"bit_count((a_every & ~b_some) | (b_every & ~a_some)) <= {bits}")
    pairs = levels[0].sparkSession.createDataFrame([(0, 0, 0, -1)], "a long, b long, b_every long, b_some long")
    for level in reversed(levels):
        side = lambda n: level.select(parent().alias(f"{n}_parent"), F.col("node").alias(f"{n}_node"),
                                      F.col("every").alias(f"{n}_every"), F.col("some").alias(f"{n}_some"))
        half = (pairs.join(side("a"), (F.col("a") == F.col("a_parent")) & near)
                .select(F.col("a_node").alias("a"), "a_every", "a_some", F.col("b").alias("b_above")))
        pairs = (half.join(side("b"), (F.col("b_above") == F.col("b_parent")) & (F.col("a") <= F.col("b_node")) & near)
                 .select("a", F.col("b_node").alias("b"), "b_every", "b_some"))
    return pairs.select("a", "b")


def joined_pairs(x: np.ndarray, y: np.ndarray) -> tuple[list[int], list[int]]:
    """The pairs that connect fingerprints not yet connected by the pairs before them."""
    above: dict[int, int] = {}
    left, right = [], []
    for a, b in zip(x.tolist(), y.tolist()):
        ends = []
        for at in (a, b):
            while (up := above.get(at, at)) != at:
                above[at] = above.get(up, up)
                at = up
            ends.append(at)
        if ends[0] != ends[1]:
            above[ends[0]] = ends[1]
            left.append(a)
            right.append(b)
    return left, right


def code_links(codes: DataFrame, bits: int = 2) -> DataFrame:
    """(a, b): links between the distinct fingerprints in ``codes`` (column ``code``) that differ in at most
    ``bits`` bits. Links that close a ring among those of one batch are left out: they connect nothing new."""
    levels = index_levels(codes)
    members = [levels[0].select(F.col("node").alias(n), F.col("codes").alias(f"{n}_codes")) for n in "ab"]
    pairs = close_leaves(levels, bits).join(members[0], "a").join(members[1], "b").select("a_codes", "b_codes")

    def square(lists: pa.ListArray) -> np.ndarray:
        """One row of ``FAN`` codes for each leaf; a short one repeats its last code."""
        flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
        return flat[np.minimum(np.concatenate([[0], ends[:-1]])[:, None] + np.arange(FAN), ends[:, None] - 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[np.ndarray] = [np.empty((2, 0), np.int64)]
            for at in range(0, len(batch), 500):
                x, y = (square(batch.column(n).slice(at, 500)) for n in ("a_codes", "b_codes"))
                apart = np.bitwise_count((x[:, :, None] ^ y[:, None, :]).view(np.uint64))
                row, i, j = np.nonzero(apart <= bits)
                found.append(np.stack([x[row, i], y[row, j]]))
            x, y = np.concatenate(found, 1)
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in joined_pairs(x[x != y], y[x != y])], names=["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def fingerprint_groups(docs: DataFrame, shingle: int = 3, bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id): the smallest id that each document reaches by links between
    documents whose fingerprints differ in at most ``bits`` bits.

    Null and blank texts have fingerprint 0 and are linked like any other. Rows without an id are
    grouped too, but give no name to a group; a repeated id keeps a row for each of its texts."""
    marked = saved(fingerprints(docs, shingle), "simhash")
    codes = saved(marked.groupBy("code").agg(F.min("doc_id").alias("first_id")), "simhash")
    links = saved(code_links(codes.select("code"), bits), "simhash")
    linked = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().select("node", F.col("node").alias("label"))
    joined = components(linked, links).select(F.col("node").alias("code"), F.col("label").alias("group"))
    grouped = saved(codes.join(joined, "code", "left").withColumn("group", F.coalesce("group", "code")), "simhash")
    named = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    # Written before the last join, which lets Spark split a fingerprint that very many documents have.
    groups = saved(grouped.join(named, "group").select("code", "component_id"), "simhash")
    return marked.join(groups, "code").select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints and near-duplicate groups of all documents."""
    return fingerprint_groups(table(spark, root, "documents"))
