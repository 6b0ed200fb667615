"""Near-duplicate documents by an exact Jaccard join of word shingles with PartEnum signatures.

Sets are grouped in bands of size. For a band, the largest number of elements in which two
similar sets can differ is known; the element domain is split into more parts than that, so
some parts must agree, and the subsets of parts that may agree are the signatures.

Sets that share a signature are compared with one pivot each, not with one another: the
member that shares most signatures with others. Two sets that are similar to their pivot are
connected through it. Any other similar pair must share most of its differences from the
pivot, which a second join on those few elements finds. That join only pairs sets which the
links to pivots leave in different groups. So no two groups that a link connects stay apart, and
a group of copies never turns into all its pairs."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.llm.components import components
from nightjar.llm.corpus import one_row_per_id, saved, table
from nightjar.operators.correlate import broadcast_if_small

# Words of a shingle, and the least similarity of two near-duplicates in per cent.
SHINGLE, SIMILAR = 3, 90
BAND = 1.25
# One spare group of parts for so many differences.
SPARE = 4
# Texts to read again are looked up on every executor up to this number (16 bytes each), else by a shuffle.
SHARED_IDS = 4_000_000
# The parts that signatures of a group go without.
_ONE_OF_TWO, _TWO_OF_FIVE = (np.array(list(combinations(range(parts), n))) for parts, n in ((2, 1), (5, 2)))

_BLANKS = b" \t\n\v\f\r"
_FOLDED = bytes(b + 32 if 0x41 <= b <= 0x5A else 0x20 if b in _BLANKS else b for b in range(256))
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def few_apart(apart: Column, sizes: Column, similar: int) -> Column:
    """Whether two sets that differ in ``apart`` elements, of ``sizes`` elements together, have a
    similarity of ``similar`` per cent or more."""
    return apart * (100 + similar) <= sizes * (100 - similar)


def shingle_sets(texts: list[str | None], shingle: int = SHINGLE) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes. Words are runs without white
    space, A-Z as a-z; a text of fewer words than a shingle is one shingle as a whole."""
    out: list[np.ndarray] = []
    at = 0
    while at < len(texts):
        block, size = [], 0
        while at < len(texts) and (not block or size < 1_000_000):
            block.append(b" " + (texts[at] or "").encode("utf-8", "surrogatepass").translate(_FOLDED))
            size, at = size + len(block[-1]), at + 1
        code = np.frombuffer(b"".join(block) + b" ", np.uint8)
        edge = np.flatnonzero(np.diff((code != 0x20).view(np.int8)))
        first, last = edge[::2] + 1, edge[1::2] + 1
        place = np.arange(len(code)) - np.repeat(np.concatenate([[0], first]), np.diff(np.concatenate([[0], first, [len(code)]])))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(code + (place.astype(np.uint64) << np.uint64(8)) + np.uint64(1)))])
        word = mixed(total[last] - total[first])
        run = word.copy()
        for n in range(1, shingle):
            run = mixed(run[:-1] if len(run) else run) + word[n:]
        bounds = np.searchsorted(first, np.cumsum([0, *map(len, block)]))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= shingle:
                out.append(np.unique(run[a:b - shingle + 1]))
            else:
                whole = np.full(min(1, b - a), b - a, np.uint64)
                for n in range(a, b):
                    whole = mixed(whole) + word[n]
                out.append(whole)
    return out


def signatures(elements: np.ndarray, similar: int = SIMILAR) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of one set, and for each how many of its band the set can do without.

    A set takes part in the band of its size and in those below that the smaller set of a
    similar pair can be in. In a band of sizes up to s, similar sets differ in at most
    s * (100 - similar) / similar elements. With k possible differences, k / 2 + 1 groups of parts leave one group
    with at most one difference; each signature is a group without one of its two parts. For small k,
    where these would hold few elements, k / 3 + 1 groups of five parts leave one group with at most two
    differences, and signatures go without two parts.

    There are some spare groups, so similar sets share signatures in as many groups more than one.
    Signatures that very many sets have say little, empty ones least. A set leaves out the empty
    ones where no more groups have any than are spare; what is left of the spare groups is the
    number of further signatures that it can do without, the most common ones first. The last 6 bits
    of a signature are its band."""
    size, found, rooms = len(elements), [], []
    own = int(np.log(size) / np.log(BAND) + 1e-9) if size else 0
    for band in range(int(np.log(max(1, size * similar / 100 - 1e-6)) / np.log(BAND) + 1e-9), own + 1):
        k = int(BAND ** (band + 1) + 1e-6) * (100 - similar) // similar
        if not size or not k:
            continue
        spare, parts, without = (1, 5, _TWO_OF_FIVE) if k < 8 else (2 + k // SPARE, 2, _ONE_OF_TWO)
        groups = k // (without.shape[1] + 1) + 1 + spare
        part = ((mixed(elements) >> np.uint64(32)) * np.uint64(groups * parts) >> np.uint64(32)).astype(np.int64)
        value = mixed(elements + np.uint64(band))
        low, high = (np.bincount(part, v.astype(np.float64), groups * parts).astype(np.uint64).reshape(groups, parts)
                     for v in (value & np.uint64(0xFFFFFFFF), value >> np.uint64(32)))
        count = np.bincount(part, minlength=groups * parts).reshape(groups, parts)
        total = low + (high << np.uint64(32))
        rest, left = (x.sum(1, keepdims=True) - x[:, without].sum(2) for x in (total, count))
        label = np.arange(rest.size, dtype=np.uint64).reshape(rest.shape) + np.uint64(band << 32)
        names = mixed(rest + mixed(label)) & ~np.uint64(63) | np.uint64(band)
        room = spare - int((left == 0).any(1).sum())
        found.append(names.ravel() if room < 0 else names[left > 0])
        rooms.append(np.full(len(found[-1]), max(room, 0)))
    return (np.concatenate(found), np.concatenate(rooms)) if found else (np.empty(0, np.uint64), np.empty(0, np.int64))


def _arrays(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*values, np.empty(0, np.uint64)]).astype(np.uint64).view(np.int64))


def set_name(elements: np.ndarray) -> int:
    """One number for a set; equal sets have equal ones."""
    return int(mixed(elements + np.uint64(7)).sum().view(np.int64))


def described(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, n_shingles, same); documents with equal sets have equal ``same``, which is
    null for an empty set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text").to_pylist(), shingle)
            same = [set_name(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(same, pa.int64())],
                                             names=["doc_id", "n_shingles", "same"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, same long")


def signature_rows(docs: DataFrame, shingle: int, similar: int) -> DataFrame:
    """(signature, same, room): a row for each signature of each set; a set that a batch of texts
    repeats is listed once. Every pair that signatures bring together is compared afterwards,
    so 56 bits of each are enough, which makes the rows short where they are shuffled."""
    low = np.uint64(2**56 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {set_name(s): s for s in shingle_sets(batch.column("text").to_pylist(), shingle) if len(s)}
            names = list(sets)
            for at in range(0, len(names), 200):
                found = [signatures(sets[n], similar) for n in names[at:at + 200]]
                same = np.repeat(np.array(names[at:at + 200], np.int64), [len(f) for f, _ in found])
                columns = (np.concatenate([f for f, _ in found]) & low).view(np.int64), same, np.concatenate([r for _, r in found])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["signature", "same", "room"])

    return docs.select("text").mapInArrow(run, "signature long, same long, room long")


def pivot_pairs(rows: DataFrame) -> DataFrame:
    """(same, pivot): each set with the pivots of the signatures that it shares.

    Few signatures belong to more than one set. They are picked out in a single shuffle
    of all ``rows``, and only they are written and joined. Each set leaves out its most common
    ones as far as it has room. No link is lost: of two similar sets, the one that leaves out more
    has room for all that either leaves out, and they share one more."""
    group = Window.partitionBy("signature")
    members = saved(rows.withColumns({"low": F.min("same").over(group), "high": F.max("same").over(group), "n": F.count("*").over(group)})
                    .where("low <> high").select("signature", "same", "room", "n").distinct(), "jaccard-join")
    band = Window.partitionBy("same", F.col("signature").bitwiseAND(F.lit(63)))
    # Counts equally common ones together, so that equal signatures are treated alike.
    members = saved(members.withColumns({"place": F.count("*").over(band.orderBy(F.desc("n"))), "weight": F.sum("n").over(band)})
                    .where("place > room").select("signature", "same", "weight"), "jaccard-join")
    pivots = (members.groupBy("signature").agg(F.max(F.struct("weight", "same")).alias("top"))
              .select("signature", F.col("top.same").alias("pivot")))
    return members.join(pivots, "signature").where("same <> pivot").select("same", "pivot").distinct()


def differences(docs: DataFrame, sets: DataFrame, pairs: DataFrame, shingle: int, similar: int) -> DataFrame:
    """``pairs`` with the sizes of both sets, whether they are similar, and the elements that only one of
    them has; these are null for the only set of a pivot, which has no others to be compared with.
    Only texts that occur in a pair are read into sets again."""
    needed = pairs.select("same").union(pairs.select("pivot")).distinct()
    first = saved(sets.where("same IS NOT NULL").groupBy("same").agg(F.min("doc_id").alias("first_id")).join(needed, "same", "left_semi"), "jaccard-join")
    first = broadcast_if_small(first, SHARED_IDS)
    pairs = pairs.join(pairs.groupBy("pivot").agg((F.count("*") > 1).alias("several")), "pivot")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            elements = _arrays(shingle_sets(batch.column("text").to_pylist(), shingle))
            yield pa.RecordBatch.from_arrays([batch.column("same"), elements], names=["same", "elements"])

    texts = docs.select("doc_id", "text").join(first, F.col("doc_id") == F.col("first_id")).select("same", "text")
    elements = saved(texts.mapInArrow(run, "same long, elements array<long>"), "jaccard-join")
    both = (pairs.join(elements, "same")
            .join(elements.select(F.col("same").alias("pivot"), F.col("elements").alias("others")), "pivot"))
    return (both.select("same", "pivot", "several", F.size("elements").alias("size"), F.size("others").alias("pivot_size"),
                        F.concat(F.array_except("elements", "others"), F.array_except("others", "elements")).alias("apart"))
            .select("same", "pivot", "size", "pivot_size", F.when(F.col("several"), F.col("apart")).alias("apart"),
                    few_apart(F.size("apart"), F.col("size") + F.col("pivot_size"), similar).alias("similar")))


def likely_pairs(compared: DataFrame, labels: DataFrame, similar: int) -> DataFrame:
    """(pivot, a, b, a_label, b_label): sets of one pivot that may be similar although no links to pivots connect them.
    ``labels`` has the group (same, label) that these links put each set in.

    Sets of one group need no further link, so neither groups that are alone with a pivot nor elements that only one
    group differs in matter. Of two sets of different groups at least one, b, is not similar to the pivot.
    If u is not similar to the pivot, a similar v shares more than half of its own differences
    (corrected for size) with u, and either shares all of its own but as many as similar sets of its size can differ in.
    Sets look for partners by their rarest shared elements: as many as must contain a
    common one, given how many they have to share. From their first common element on, both must
    have enough elements left for that number."""
    several = F.min("label") < F.max("label")
    named = compared.where("apart IS NOT NULL").select("pivot", "same").join(labels, "same")
    open_pivots = named.groupBy("pivot").agg(several.alias("several")).where("several").select("pivot")
    named = saved(named.join(open_pivots, "pivot", "left_semi"), "jaccard-join")
    members = compared.join(broadcast_if_small(named, SHARED_IDS), ["pivot", "same"]).withColumn("n_apart", F.size("apart"))
    spread = members.select("pivot", "same", "label", "size", "pivot_size", "n_apart", "similar", F.explode("apart").alias("x"))
    common = spread.groupBy("pivot", "x").agg(F.count("*").alias("n"), several.alias("several")).where("several").drop("several")
    own = Window.partitionBy("pivot", "same")
    least = F.greatest(F.col("n_apart") - F.floor(F.col("size") * (100 - similar) / similar + 1e-9), F.lit(1))
    half = F.floor((F.col("n_apart") + (F.col("pivot_size") - F.col("size")) * (100 - similar) / (100 + similar)) / 2 + 1e-9)
    shared = saved(spread.join(common, ["pivot", "x"])
                   .withColumn("place", F.row_number().over(own.orderBy("n", "x")))
                   .withColumn("spare", F.count("*").over(own) + 1 - F.col("place"))
                   .where(F.col("spare") >= least)
                   .select("pivot", "x", "same", "label", "size", "n_apart", "similar", "spare", (F.col("spare") > half).alias("probe")), "jaccard-join")
    side = lambda rows, n: rows.select("pivot", "x", F.col("same").alias(n), *[F.col(c).alias(f"{n}_{c}") for c in ("label", "size", "n_apart", "spare")])
    sizes = F.col("a_size") + F.col("b_size")
    near = few_apart(F.abs(F.col("a_n_apart") - F.col("b_n_apart")), sizes, similar)
    enough = few_apart(F.col("a_n_apart") + F.col("b_n_apart") - 2 * F.least("a_spare", "b_spare"), sizes, similar)
    return (side(shared.where("probe"), "a").join(side(shared.where("NOT similar"), "b"), ["pivot", "x"])
            .where((F.col("a_label") != F.col("b_label")) & near & enough).select("pivot", "a", "b", "a_label", "b_label").distinct())


def links_beside_pivot(compared: DataFrame, labels: DataFrame, similar: int) -> DataFrame:
    """(a, b): different groups of ``labels`` that hold similar sets of one pivot."""
    maybe = likely_pairs(compared, labels, similar)
    sides = [compared.select("pivot", F.col("same").alias(n), F.col("size").alias(f"{n}_size"), F.col("apart").alias(f"{n}_apart")) for n in "ab"]
    gap = F.size("a_apart") + F.size("b_apart") - 2 * F.size(F.array_intersect("a_apart", "b_apart"))
    return (maybe.join(sides[0], ["pivot", "a"]).join(sides[1], ["pivot", "b"])
            .where(few_apart(gap, F.col("a_size") + F.col("b_size"), similar))
            .select(F.col("a_label").alias("a"), F.col("b_label").alias("b")).distinct())


def relabelled(labels: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """``labels`` (same, label) with the smallest label that ``links`` between values of the column ``node`` lead to."""
    linked = links.select("a").union(links.select("b")).distinct().withColumnsRenamed({"a": node})
    joined = components(labels.join(linked, node, "left_semi").select(F.col(node).alias("node"), "label").distinct(), links)
    return (labels.join(joined.select(F.col("node").alias(node), F.col("label").alias("least")), node, "left")
            .select("same", F.coalesce("least", "label").alias("label")))


def similar_groups(docs: DataFrame, shingle: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id that each document reaches by links
    between documents whose sets of ``shingle``-word shingles have a Jaccard similarity of
    ``similar`` per cent or more. Null and blank texts have no shingles and
    are alone; equal texts are together."""
    sets = saved(described(docs, shingle), "jaccard-join")
    pairs = saved(pivot_pairs(signature_rows(docs, shingle, similar)), "jaccard-join")
    compared = saved(differences(docs, sets, pairs, shingle, similar), "jaccard-join")
    first = sets.where("same IS NOT NULL").groupBy("same").agg(F.min("doc_id").alias("label"))
    labels = saved(relabelled(first, "same", compared.where("similar").select(F.col("same").alias("a"), F.col("pivot").alias("b"))), "jaccard-join")
    groups = relabelled(labels, "label", saved(links_beside_pivot(compared, labels, similar), "jaccard-join"))
    return (sets.select("doc_id", "n_shingles", "same").join(groups, "same", "left")
            .select("doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return similar_groups(table(spark, root, "documents"))


def one_of_each_group(docs: DataFrame, shingle: int = 5, similar: int = 80) -> DataFrame:
    """``docs`` with only the document of the smallest id of each group; columns unchanged.

    Rows without an id are compared with none and all stay. Of rows that repeat an id, one
    stays at most: the first by a hash of its columns stands for the id."""
    single = one_row_per_id(docs, "jaccard-join")
    copies = (similar_groups(single.where("doc_id IS NOT NULL"), shingle, similar).where("doc_id <> component_id")
              .select(F.col("doc_id").alias("copy_id")))
    return (single.select(F.struct("*").alias("row")).join(copies, F.col("row.doc_id") == F.col("copy_id"), "left_anti")
            .select("row.*"))
