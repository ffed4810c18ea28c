"""The corpus pipeline on documents that hold planted copies, benchmark items and personal data."""

from __future__ import annotations

import numpy as np

import corpus_pipeline

WORDS = [a + b for a in "ba de fi go lu mi no pa re su ta ve".split() for b in "lan mer sik tor dun pel".split()]


def test_planted_documents(spark, scratch):
    # Made-up texts: varied prose is good, one repeated word is bad.
    rng = np.random.default_rng(2)
    prose = lambda n: " ".join(rng.choice(WORDS, n))
    docs = {i: prose(150) for i in range(120)} | {i: "spam " * 100 + str(i) for i in range(200, 260)}
    near = docs[3].split()
    near[70] = "changed"
    docs |= {300: docs[3], 301: " ".join(near), 302: None, 303: ""}
    item = prose(40)
    docs |= {310: f"{prose(60)} {item} {prose(60)}", 311: f"{prose(80)} write to jane.roe@acme.com now {prose(40)}"}
    tables = {
        "documents": ([(i, t, "en", "web", len(t or "")) for i, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i < 200), 0) for i in docs if i < 300], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    kept = spark.read.parquet(f"{scratch}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = corpus_pipeline.store(stage(spark, kept, scratch), "tests")
        seen[name] = {r.doc_id: r.text for r in kept.collect()}
    good = set(range(120)) | {310, 311}
    assert good | {300, 301} <= set(seen["quality classifier"]) and not set(range(200, 260)) & set(seen["quality classifier"])
    assert {300, 301} & set(seen["near duplicates"]) == set() and good <= set(seen["near duplicates"])
    assert 310 not in seen["benchmark decontamination"] and good - {310} <= set(seen["benchmark decontamination"])
    cleaned = seen["personal data"]
    assert "jane.roe@acme.com" not in cleaned[311] and all(cleaned[i] == docs[i] for i in range(120))
    assert 0 < len(seen["source mixture"]) < len(cleaned)
