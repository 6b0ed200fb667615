"""Clusters of vectors and SimHash groups against plain loops."""

from __future__ import annotations

import hashlib
import random
import re

import xxhash

from nightjar.llm.centroids import cluster_vectors, scaled_vectors
from nightjar.llm.simhash import code_links, fingerprint_groups


def clusters(rows, k, rounds, seed):
    name = lambda i: hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()
    centroids = [v for i, v in sorted(rows, key=lambda r: (name(r[0]), r[1]))[:k]]
    far = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    near = lambda v: min((far(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        owner = [near(v)[1] for _, v in rows]
        for n in range(len(centroids)):
            own = [v for (_, v), o in zip(rows, owner) if o == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    placed = [(i, *near(v)) for i, v in rows]
    sha = lambda c: hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()
    return [(i, n, d, sum(e for _, e, m in placed if m == n), sum(e for _, e, _ in placed), sha(centroids[n])) for i, d, n in placed]


def test_clusters_equal_a_plain_loop(spark):
    rng = random.Random(5)
    rows = [(i, [rng.uniform(-1, 1) + i % 5 for _ in range(4)]) for i in range(150)]
    rows += [(200, rows[0][1]), (200, rows[0][1]), (None, [0.1, 0.2, 0.3, 0.4]), (201, [0.0] * 4), (202, [-0.0, 1e5, -1e5, 5e5])]
    odd = [(300, None), (301, [1.0, 2.0, 3.0]), (302, [1.0, None, 2.0, 3.0]), (303, [float("nan")] * 4), (304, [float("inf")] * 4), (305, []), (306, [1e300] * 4)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    kept = scaled_vectors(table, size=4)
    whole = [(i, [int(x * 256 // 1) for x in v]) for i, v in rows]
    key = lambda r: (r[0] is None, r[0] or 0)
    for k, rounds in ((7, 3), (400, 1)):
        found = [tuple(r) for r in cluster_vectors(kept, k, rounds, seed=2).collect()]
        assert sorted(found, key=key) == sorted(clusters(whole, k, rounds, 2), key=key)
    assert cluster_vectors(kept.limit(0)).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(codes, bits):
    """For each code its group, as the position of the first code that it reaches."""
    group = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprint_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "One", "one two", "a b c", "A\tb  c", "é É x", "x" * 50_000, "word " * 30_000]
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([4, 60, 400]))]
        for _ in range(8):
            texts.append(" ".join(base))
            base = [*base]
            base[rng.randrange(len(base))] = f"n{rng.randrange(99)}"
    rows = [(900 - i, t, i) for i, t in enumerate(texts)]
    found = fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string, code long")).collect()
    codes = [plain_fingerprint(t) for _, t, _ in reversed(rows)]
    ids = [i for i, _, _ in reversed(rows)]
    expected = [(i, f"{c:016x}", ids[g]) for i, c, g in zip(ids, codes, smallest_reachable(codes, 2))]
    assert sorted(map(tuple, found)) == expected
    assert len({c for *_, c in expected}) < len(rows) - 20


def test_links_connect_the_same_codes_as_all_pairs(spark):
    """Random codes and dense families, over several levels of the index."""
    rng = random.Random(2)
    codes = {rng.getrandbits(64) for _ in range(4500)}
    for base in (0, 2**64 - 1, rng.getrandbits(64)):
        codes |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(600)}
    codes = sorted(codes)
    signed = lambda c: c - 2**64 if c >= 2**63 else c
    links = code_links(spark.createDataFrame([(signed(c),) for c in codes], "code long")).collect()
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 2 for r in links)

    def groups(pairs):
        above = {c: c for c in codes}

        def top(c):
            while above[c] != c:
                c = above[c]
            return c
        for a, b in pairs:
            a, b = sorted((top(a), top(b)))
            above[b] = a
        return [top(c) for c in codes]
    known = set(codes)
    flips = [1 << i | 1 << j for i in range(64) for j in range(i + 1)]
    near = [(c, c ^ f) for c in codes for f in flips if c ^ f in known]
    assert groups((r.a % 2**64, r.b % 2**64) for r in links) == groups(near)


def test_rows_without_an_id_and_empty_tables(spark):
    rows = [(None, "a b c d"), (4, "a b c d"), (None, "only here it stands"), (7, "q r s t"), (7, "u v w x y z")]
    found = fingerprint_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 4), (4, 4), (7, 7), (7, 7)]
    assert fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
