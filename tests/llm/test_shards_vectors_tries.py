"""Shuffled shards, whitened embeddings and conversation tries against plain NumPy and Python."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from adpulse.llm import prefix_trie, shards, whitening


def test_every_row_gets_one_place(odd_docs, no_docs):
    named_alike = odd_docs.withColumn("slot", F.lit("x")).withColumn("part", F.lit(1)).withColumn("row", F.lit(2))
    for cell_rows in (100, 3):
        got = shards.shuffled_shards(named_alike, 4, max_cell_rows=cell_rows)
        assert got.columns == [*[c for c in named_alike.columns if c != "slot"], "shard", "slot"]
        rows = got.collect()
        assert Counter((r.doc_id, r.text) for r in rows) == Counter((r.doc_id, r.text) for r in odd_docs.collect())
        places = defaultdict(list)
        for r in rows:
            places[r.shard].append(r.slot)
        assert sorted(places) == [0, 1, 2, 3]
        assert all(sorted(p) == list(range(4)) for p in places.values())
    assert shards.shuffled_shards(no_docs, 4).count() == 0
    assert shards.shuffled_shards(odd_docs.limit(1), 4).count() == 1


def test_counts_are_those_of_a_uniform_shuffle():
    # Parts of 3, 2 and 1 rows, cells of 3, 2 and 1: every matrix as often as plain shuffles give it.
    ends, sizes = np.array([3, 5, 6]), np.array([3, 2, 1])
    drawn = [tuple(tuple(int(c) for c in shards.part_row(p, ends, sizes, seed)) for p in range(3)) for seed in range(6000)]
    assert all(np.array(m).sum(0).tolist() == [3, 2, 1] and np.array(m).sum(1).tolist() == [3, 2, 1] for m in drawn)
    rng, parts = np.random.default_rng(2), np.repeat([0, 1, 2], [3, 2, 1])
    plain = Counter()
    for _ in range(6000):
        cells = rng.permutation(np.repeat([0, 1, 2], [3, 2, 1]))
        plain[tuple(tuple(int(((parts == p) & (cells == c)).sum()) for c in range(3)) for p in range(3))] += 1
    found = Counter(drawn)
    assert set(found) == set(plain)
    assert all(abs(found[m] - plain[m]) < 6 * np.sqrt(plain[m]) + 10 for m in plain)


def test_large_populations():
    rng = np.random.default_rng(4)
    good, bad, drawn = 3 * 10**10, 7 * 10**10, 10**10
    values = np.array([shards.hypergeometric(good, bad, drawn, rng) for _ in range(60)])
    spread = np.sqrt(drawn * 0.3 * 0.7 * 0.9)
    assert abs(values.mean() - drawn * 0.3) < 5 * spread / np.sqrt(60)
    assert 0.7 < values.std() / spread < 1.3
    sizes = np.full(30, 10**9)
    found = shards.draw_from(sizes, 10**10, rng)
    assert found.sum() == 10**10 and (found <= sizes).all() and abs(found - 10**10 / 30).max() < 10**6


def _vectors(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<double>").repartition(3)


def test_whitening_equals_numpy(spark):
    rng = np.random.default_rng(1)
    data = rng.normal(size=(300, 12)) @ np.diag(np.linspace(3, 0.2, 12)) @ rng.normal(size=(12, 12))
    rows = [(i, [float(c) for c in row]) for i, row in enumerate(data)]
    odd = [(-1, None), (-2, [float("nan")] * 12), (-3, [None] * 12), (-4, [float("inf")] * 12), (-5, [1.0]), (None, rows[0][1]), (0, rows[0][1])]
    vectors = _vectors(spark, rows + odd)
    vectors = whitening.usable_vectors(vectors.select("id", F.transform(whitening.fixed_point(F.col("vector"), 1024), lambda c: c + 100_000).alias("vector")))
    x = np.array([r.vector for r in vectors.collect()], np.int64)
    assert len(x) == 302
    values, directions = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    model = whitening.fit(vectors)
    assert np.allclose(model.variances, values[::-1][:8], rtol=1e-9)
    assert np.allclose(abs(np.sum(model.components * directions[:, ::-1][:, :8].T, axis=1)), 1, atol=1e-9)
    assert np.isclose(model.total_variance, values.sum())
    assert whitening.identity_error(vectors, model) < 1e-9
    # Fewer steps than dimensions: it goes on until the components have settled.
    assert np.allclose(whitening.fit(vectors, 1, max_steps=2).variances, values[::-1][:1], rtol=1e-9)
    sums = x.sum(0)
    expected = Counter(int(((len(x) * row - sums) ** 2).sum()) for row in x)
    assert Counter(int(r.deviation) for r in whitening.whiten(vectors, model).collect()) == expected


def test_whitening_of_equal_variances_and_few_directions(spark):
    corners = [[a, b, c, 0] for a in (-9, 9) for b in (-9, 9) for c in (-9, 9)]
    vectors = whitening.usable_vectors(_vectors(spark, [(i, [float(c) for c in row]) for i, row in enumerate(corners)]))
    model = whitening.fit(vectors)
    assert np.allclose(model.variances, [81, 81, 81])
    assert whitening.identity_error(vectors, model) < 1e-9
    for rows in ([], [(1, [5.0, 5.0])] * 3, [(1, [])]):
        vectors = whitening.usable_vectors(_vectors(spark, rows))
        model = whitening.fit(vectors)
        assert len(model.variances) == 0
        assert whitening.whiten(vectors, model).count() == len(rows)


def _trie(conversations):
    """Every node by brute force, with the columns of the result."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    rows = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(i) for i in sorted(i for i in ids if len(conversations[i]) == len(node)))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], sum(not children[n] for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=repr)


def test_trie_equals_brute_force(spark):
    # Made-up turns: few different ones, so that openings are shared; two long chains; one conversation without turns.
    rng = np.random.default_rng(6)
    conversations = {int(i): [("user", "äbc"[: int(k)]) for k in rng.integers(0, 3, rng.integers(1, 9))] for i in range(60)}
    conversations |= {100: [("user", str(i)) for i in range(70)], 101: [("user", str(i)) for i in range(40)] + [("", "")], 102: []}
    turns = [(c, t if t else None, role or None, text or None) for c, said in conversations.items() for t, (role, text) in enumerate(said)]
    table = spark.createDataFrame(turns + [(None, 1, "user", "lost")], "conv_id long, turn int, role string, text string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    got = prefix_trie.prefix_trie(table, ids).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _trie(conversations)
    del conversations[102]
    assert sorted((tuple(r) for r in prefix_trie.prefix_trie(table).collect()), key=repr) == _trie(conversations)


def test_trie_without_conversations(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(empty).count() == 0
    assert prefix_trie.prefix_trie(empty, empty.select("conv_id")).count() == 0
