"""Operators on whole tables against plain Python that goes through every row."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import pytest
import regex

from adpulse.llm import contamination, mixture, target_ratio, warc

FOLDERS = ["sf0.01", "odd"]


def _table(spark, data_root, folder, name):
    return spark.read.parquet(f"{data_root}/{folder}/{name}.parquet")


def _shingles(text):
    words = [w for w in regex.split(r"[^\p{L}\p{N}]+", (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_benchmark_items_in_documents(spark, data_root, folder):
    held, items, found = defaultdict(set), defaultdict(set), Counter()
    for r in _table(spark, data_root, folder, "documents").select("doc_id", "text").collect():
        held[r.doc_id] |= _shingles(r.text)
    for r in _table(spark, data_root, folder, "benchmark").select("item_id", "text").collect():
        items[r.item_id] |= _shingles(r.text)
    owners = defaultdict(list)
    for item, shingles in items.items():
        for s in shingles:
            owners[s].append(item)
    for doc, shingles in held.items():
        found.update((doc, item) for s in shingles for item in owners.get(s, ()))
    expected = {(d, i, len(items[i]), n) for (d, i), n in found.items() if 10 * n >= 8 * len(items[i])}
    got = contamination.contaminated_documents(spark, f"{data_root}/{folder}").collect()
    assert len(got) == len(expected) > 0
    assert {(r.doc_id, r.item_id, r.n_shingles, r.n_found) for r in got} == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_structure_and_scores_of_texts(spark, data_root, folder):
    docs, labels = (_table(spark, data_root, folder, name) for name in ("documents", "labels"))
    chosen = {r.doc_id for r in labels.where("quality = 1 AND toxic = 0").select("doc_id").collect()} - {None}
    texts = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    buckets = [Counter(target_ratio.ngram_buckets(text).tolist()) for _, text in texts]
    every, trusted = Counter(), Counter()
    for (doc_id, _), own in zip(texts, buckets):
        every.update(own)
        if doc_id in chosen:
            trusted.update(own)
    scale = trusted.total() / every.total()
    expected = []
    for (doc_id, text), own in zip(texts, buckets):
        words = [w for w in regex.split("[\\x20\\x09-\\x0D]+", text) if w]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if regex.search("[^\\x20\\x09-\\x0D]", line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        score = sum(n * math.log((trusted[b] + 10) / (every[b] * scale + 10)) for b, n in own.items()) / max(own.total(), 1)
        counts = len(words), sum(map(len, words)), len(regex.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        expected.append(((doc_id, *counts, failed), score))
    got = target_ratio.trusted_text_rules(spark, f"{data_root}/{folder}").collect()
    assert Counter(tuple(r)[:7] for r in got) == Counter(row for row, _ in expected)
    in_order = sorted(((tuple(r)[:7], r.log_ratio) for r in got), key=repr)
    assert [s for _, s in in_order] == pytest.approx([s for _, s in sorted(expected, key=repr)], abs=1e-4)
    # One limit decides for all texts that pass the base rules.
    kept, left = ([r.log_ratio for r in got if not r.base_failed and r.kept == side] for side in (True, False))
    assert min(kept) >= max(left, default=-9)


def _shared(total, nodes):
    """What each of ``nodes`` (name: weight, capacity) gets, filled up a little at a time until all is spent."""
    given = dict.fromkeys(nodes, 0.0)
    while total > 1e-6 and (free := [n for n in nodes if nodes[n][1] - given[n] > 1e-9]):
        weight = sum(nodes[n][0] for n in free)
        step = min(total / weight, min((nodes[n][1] - given[n]) / nodes[n][0] for n in free))
        for n in free:
            given[n] += step * nodes[n][0]
        total -= step * weight
    return given


@pytest.mark.parametrize("fraction", [0.5, 2.5])
@pytest.mark.parametrize("folder", FOLDERS)
def test_mixture_reaches_its_budgets(spark, data_root, folder, fraction):
    docs = _table(spark, data_root, folder, "documents")
    leaves, largest = Counter(), Counter()
    for r in docs.select("text", "lang", "source").collect():
        tokens = -(-len((r.text or "").encode()) // 4)
        leaf = ("long-form" if len(r.text or "") >= 2000 else "short-form", r.lang, r.source)
        if tokens:
            leaves[leaf] += tokens
            largest[leaf] = max(largest[leaf], tokens)
    budgets = {(): fraction * leaves.total()}
    for level in (1, 2, 3):
        for parent in [p for p in budgets if len(p) == level - 1]:
            children = {leaf[:level] for leaf in leaves if leaf[: level - 1] == parent}
            held = {c: 4 * sum(n for leaf, n in leaves.items() if leaf[:level] == c) for c in children}
            budgets |= _shared(budgets[parent], {c: (mixture.CORPUS_WEIGHTS.get(c, 1.0), held[c]) for c in children})
    chosen, epochs = Counter(), defaultdict(Counter)
    for r in mixture.mix(docs, mixture.corpus_levels(), fraction, weights=mixture.CORPUS_WEIGHTS, keep=("doc_id",)).collect():
        leaf = r.domain, r.language, r.origin
        chosen[leaf] += r.n_tokens
        epochs[leaf][r.epoch] += r.n_tokens
    for leaf, tokens in leaves.items():
        # Rows that are equal in id and text are chosen together, hence twice the largest.
        assert budgets[leaf] - 1 <= chosen[leaf] <= budgets[leaf] + 2 * largest[leaf]
        assert all(epochs[leaf][e] == tokens for e in range(max(epochs[leaf], default=0)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_archived_pages_come_back(spark, data_root, folder):
    pages = [(r.page_id, (r.html or "").encode()) for r in _table(spark, data_root, folder, "pages").select("page_id", "html").collect()]
    last = {}
    for page_id, payload in pages:
        if len(payload) >= 1000:
            last[payload] = max(last.get(payload, page_id), page_id)
    expected = Counter()
    for page_id, payload in pages:
        first = last.get(payload, page_id)
        kind = ("response", None) if first == page_id else ("revisit", first)
        expected[page_id, len(payload), hashlib.sha1(payload).hexdigest(), *kind] += 1
    got = warc.archived_pages(spark, f"{data_root}/{folder}").collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == expected
