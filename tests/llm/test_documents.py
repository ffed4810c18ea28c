"""Operators on documents against brute force, on odd rows and on no rows."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from adpulse.llm import contamination, mixture, quality_model, repeated_passages, similar_texts, surrogates, target_ratio
from tests.llm.conftest import sentence


def _without_repeats_plainly(rows) -> dict:
    """Words, removed words and text left for each document of ``(doc_id, text)``, by going through all windows."""
    seen, expected = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = text.encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return expected


def test_repeats_equal_brute_force(odd_docs, no_docs):
    got = Counter(tuple(r) for r in repeated_passages.without_repeats(odd_docs).collect())
    expected = _without_repeats_plainly({(r.doc_id if r.doc_id is not None else -1, r.text) for r in odd_docs.collect() if r.text})
    for doc_id, *rest in got:
        assert tuple(rest) == expected.get(-1 if doc_id is None else doc_id, (0, 0, ""))
    assert sum(got.values()) == odd_docs.count()
    assert repeated_passages.without_repeats(no_docs).count() == 0


def test_a_passage_found_everywhere_is_compared_in_turns(spark):
    """Tasks that get more windows than they hold at once still find every repeat."""
    rng = np.random.default_rng(5)
    passage = sentence(1, 45)
    texts = [" ".join(f"v{w}" for w in rng.integers(0, 3, 30)) + f" {passage} " + sentence(i % 50 + 2, 25) for i in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    marked = repeated_passages.repeated_windows(docs, windows_per_task=5_000, batch_chars=2_000, windows_at_once=40).collect()
    expected = _without_repeats_plainly(enumerate(texts))
    runs = {r.doc: r.runs for r in marked}
    for i, text in enumerate(texts):
        count = len(text.split())
        assert repeated_passages.covered_words(count, runs.get(i, []), 20).sum() == expected[i][1]


def test_equal_windows_have_equal_anchors():
    """Whatever surrounds them, also where runs of one word and few different words make merging differ."""
    rng = np.random.default_rng(4)
    for kinds in (1, 2, 3, 50):
        passages = [" ".join(f"w{w}" for w in rng.integers(0, kinds, 26)) for _ in range(40)]
        texts = [" ".join(passages[i] for i in rng.integers(0, 40, rng.integers(1, 6))) for _ in range(150)]
        doc, start, names, anchors = repeated_passages.windows_of(texts, 20)
        content = [tuple(texts[d].split()[s : s + 20]) for d, s in zip(doc, start)]
        assert len(set(zip(content, anchors.tolist()))) == len(set(content)) == len(set(names.tolist()))
        if kinds == 50:
            assert (anchors != names).mean() > 0.99
            assert len(set(anchors.tolist())) < len(set(content)) / 3


def test_substring_names_depend_on_content_alone():
    words = np.random.default_rng(3).integers(0, 5, 400).astype(np.uint64)
    for length in (8, 20):
        names = repeated_passages.substring_names(words, length)
        content = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        assert len(set(zip(content, names.tolist()))) == len(set(content)) == len(set(names.tolist()))


def test_similar_texts(odd_docs, no_docs):
    got = {(r.doc_id, r.group_id, r.n_links > 0) for r in similar_texts.similar_text_groups(odd_docs).collect()}
    group = {doc_id: name for doc_id, name, _ in got}
    assert group[1] == group[2] == group[3] == 1 and (3, 1, True) in got
    assert group[12] == 4 and group[9] == 8 and group[11] == 11 and group[7] == 7
    assert group[5] == 5 and group[6] == 6 and group[None] is None
    kept = similar_texts.one_per_group(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 10, 11, 13, 14]
    assert similar_texts.similar_text_groups(no_docs).count() == 0


def test_similar_texts_in_a_large_group(spark):
    # Made-up near copies: each differs from the base text in one word of its own.
    base = sentence(1, 120).split()
    texts = [(i, " ".join([*base[: i % 120], f"own{i}", *base[i % 120 + 1 :]])) for i in range(90)]
    groups = similar_texts.similar_text_groups(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r.group_id for r in groups.collect()} == {0}


def test_links_in_large_groups_equal_brute_force(spark):
    # Made-up near copies with one or two words changed: many pairs lie on either side of the threshold.
    texts = []
    for i in range(400):
        words = sentence(1 + i % 2, 100).split()
        words[i * 7 % 100] = f"x{i}"
        if i % 3:
            words[i * 13 % 100] = f"y{i}"
        texts.append((i, " ".join(words)))
    sets = [set(similar_texts.shingle_set(t).tolist()) for _, t in texts]
    pairs = [(a, b) for a, b in itertools.combinations(range(400), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    got = {r.doc_id: (r.group_id, r.n_links) for r in similar_texts.similar_text_groups(docs).collect()}
    links = Counter(itertools.chain(*pairs))
    assert len(pairs) > 5_000 and {i: n for i, (_, n) in got.items()} == {i: links[i] for i in range(400)}
    assert all(got[a][0] == got[b][0] for a, b in pairs)


def test_contamination(spark, odd_docs, no_docs):
    # Made-up test items: one inside the long text, one with too few of its words there, and odd ones.
    long_words = sentence(7, 30_000).split()
    items = [
        (1, " ".join(long_words[20_000:20_030])), (2, " ".join(long_words[50:70]) + " " + sentence(99, 20)),
        (3, None), (4, ""), (5, "one two"), (6, " ".join(long_words[300:340]).upper() + "."),
    ]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_items(odd_docs, items).collect()}
    assert found == {(7, 1), (7, 6)}
    left = contamination.without_contaminated(odd_docs, items)
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count() - 1
    assert contamination.find_items(no_docs, items).count() == 0
    assert contamination.find_items(odd_docs, items.limit(0)).count() == 0


def test_factorisation_uses_pairs_of_features():
    # Label 1 only if exactly one of two features is set, which no linear score can tell.
    rows, labels = [], []
    for a, b in itertools.product((0, 1), repeat=2):
        index = np.array([0, 1 + a, 3 + b], np.int32)
        rows += [(index, np.ones(3, np.float32))] * 50
        labels += [float(a != b)] * 50
    model = quality_model.fit(rows, np.array(labels), 5, epochs=300, batch=20)
    assert ((model.scores(rows) > 0.5) == np.array(labels)).all()
    index, value = rows[0]
    v = model.factors[index] * value[:, None]
    pairs = sum(v[i] @ v[j] for i, j in itertools.combinations(range(3), 2))
    assert np.isclose(model.margins(index, value, np.array([0]))[0][0], model.bias + model.weights[index] @ value + pairs, atol=1e-4)


def test_quality_on_held_out_documents(spark, data_root, odd_docs, no_docs):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    scored = quality_model.document_quality(spark, f"{data_root}/sf0.1").join(labels, "doc_id").where("held_out")
    right = scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")).alias("share"))
    assert all(r.share > 0.93 for r in right.collect())
    model = quality_model.train(odd_docs, labels.limit(0))
    assert {r.score for r in quality_model.score(odd_docs, model).collect()} == {0.5}
    assert quality_model.keep_good(odd_docs, model).count() == odd_docs.count()
    assert quality_model.score(no_docs, model).count() == 0


def test_structure_counts(odd_docs, no_docs):
    assert target_ratio.repeated_words(b"a b c d e x a b c d e".split()) == 10
    assert target_ratio.repeated_words(b"a a a a a a".split()) == 6
    assert target_ratio.repeated_lines("a\n\na\n \nb\na") == 2
    trusted = odd_docs.where("doc_id = 4")
    got = {r.doc_id: r for r in target_ratio.target_ratio_rules(odd_docs, trusted).collect()}
    assert got[10].base_failed and got[5].base_failed and not got[5].kept and got[4].kept
    assert got[14].n_words == 2 and got[14].word_chars == 10
    assert target_ratio.target_ratio_rules(no_docs, trusted).count() == 0


def test_good_documents_stay_when_few_are_trusted(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("documents", "labels"))
    good = sorted(r.doc_id for r in labels.where("quality = 1 AND toxic = 0").collect())
    bad = {r.doc_id for r in labels.where("quality = 0 OR toxic = 1").collect()}
    trusted = spark.createDataFrame([(i,) for i in good[::2]], "doc_id long")
    kept = {r.doc_id: r.kept for r in target_ratio.target_ratio_rules(docs, trusted).collect()}
    assert np.mean([kept[i] for i in good[1::2]]) > 0.95
    assert np.mean([kept[i] for i in bad]) < 0.6


def test_mixture_budgets(spark, odd_docs, no_docs):
    leaves = [("a\x1fx", 100), ("a\x1fy", 900), ("b\x1fz", 1000)]
    leaves = spark.createDataFrame(leaves, "leaf string, tokens long")
    got = {r.leaf: r.budget for r in mixture.leaf_budgets(leaves, 2, 1200.0, 1, {}).collect()}
    # x can only use 100 of its 300, and its sibling takes the rest.
    assert got == {"a\x1fx": 100.0, "a\x1fy": 500.0, "b\x1fz": 600.0}
    got = {r.leaf: r.budget for r in mixture.leaf_budgets(leaves, 2, 1800.0, 1, {("b",): 0.25}).collect()}
    assert got == {"a\x1fx": 100.0, "a\x1fy": 900.0, "b\x1fz": 800.0}
    got = {r.leaf: r.budget for r in mixture.leaf_budgets(leaves, 2, 1500.0, 1, {("b",): 0}).collect()}
    assert got == {"a\x1fx": 100.0, "a\x1fy": 900.0, "b\x1fz": 0.0}
    got = {r.leaf: r.budget for r in mixture.leaf_budgets(leaves, 2, 1500.0, 1, {("a",): 0, ("b",): 0}).collect()}
    assert set(got.values()) == {0.0}
    levels = {"language": F.col("lang"), "origin": F.col("source")}
    chosen = mixture.mix(odd_docs, levels, fraction=2.0, max_epochs=3)
    assert {r.epoch for r in chosen.collect()} <= {0, 1, 2} and chosen.where("doc_id IN (5, 6)").count() == 0
    assert mixture.mix(no_docs, levels).count() == 0


def test_surrogates(spark, odd_docs, no_docs):
    # Made-up personal data and secrets.
    text = (
        'Mr John Smith <john.smith@acme.com>, +1 (437) 555-0689, 10.2.3.4, card 4111 1111 1111 1111, order 1234567890123456, '
        'token = "0cf1bbc67ab39b2ddebadc80"; JOHN.SMITH@ACME.COM and Mary Smith'
    )
    fresh, found = surrogates.replace_entities(text, b"k")
    kinds = Counter(kind for kind, _, _ in found)
    assert kinds == {"person": 2, "email": 2, "phone": 1, "ip": 1, "card": 1, "secret": 1}
    assert "order 1234567890123456" in fresh and all(original not in fresh for _, original, _ in found)
    by_original = {original: new for _, original, new in found}
    assert by_original["JOHN.SMITH@ACME.COM"] == by_original["john.smith@acme.com"].upper()
    assert by_original["John Smith"].split()[1] == by_original["Mary Smith"].split()[1]
    assert by_original["John Smith"].split()[0].lower() in surrogates.GIVEN_NAMES[0]
    card = by_original["4111 1111 1111 1111"].replace(" ", "")
    assert surrogates.check_digit(card[:-1]) == card[-1]
    assert sorted(surrogates.permute(b"k", "x", i, 1000) for i in range(1000)) == list(range(1000))
    same = surrogates.with_surrogates(odd_docs, "k")
    assert Counter(map(tuple, same.collect())) == Counter(map(tuple, odd_docs.collect()))
    assert surrogates.with_surrogates(no_docs, "k").count() == 0
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.format_string("call +1 (%03d) 555-%04d", F.col("id") % 10, "id").alias("text"))
    assert surrogates.shared_surrogates(surrogates.with_surrogates(many, "k", "found")).count() == 0
    alike = spark.createDataFrame([([("email", "a@b.com", "x"), ("email", "c@d.com", "X")],)], f"found {surrogates.ENTITIES}")
    assert surrogates.shared_surrogates(alike).count() == 1


def test_every_kind_of_personal_data_is_replaced():
    # Made-up persons, numbers and addresses.
    texts = {
        "Mr 王伟 called": "王伟", "ask Priya Sharma": "Priya Sharma", "call 0171 2345678 now": "0171 2345678", "call (030) 1234567": "(030) 1234567",
        "pay to DE89 3704 0044 0532 0130 00.": "DE89 3704 0044 0532 0130 00", "pay GB82WEST12345698765432": "GB82WEST12345698765432",
        "from 2001:db8:85a3::8a2e:370:7334": "2001:db8:85a3::8a2e:370:7334", "Г-жа Мария Иванова": "Мария Иванова",
    }
    for text, entity in texts.items():
        fresh, found = surrogates.replace_entities(text, b"k")
        assert [original for _, original, _ in found] == [entity], text
        assert entity not in fresh and len(fresh) >= len(text) - 12
    fresh, found = surrogates.replace_entities("John Smith left. Smith said that John had met Smithson.", b"k")
    first, last = found[0][2].split()
    assert fresh == f"{first} {last} left. {last} said that {first} had met Smithson."
    # Made-up account number: its surrogate has valid check digits too.
    account = surrogates.surrogate(b"k", "iban", "DE89370400440532013000")
    assert account[:2] == "DE" and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    for key in (b"k", b"trial key, not secret"):
        assert all(surrogates.surrogate(key, "person", name) != name for name in surrogates.NAME_LISTS)
        assert all(surrogates.permute(key, "x", i, n) != i for n in (2, 3, 10) for i in range(n))
    hosts = [surrogates.surrogate(b"k", "email", f"a@{host}") for host in ("acme.com", "acme.com.example", "acme.com.invalid")]
    assert len(set(hosts)) == 3
    for clean in ("at 12:30:45 std::vector a::b", "section 0 12 and 007", "DE12 3456 7890 1234 5678 90"):
        assert surrogates.replace_entities(clean, b"k") == (clean, [])


def test_cards_beside_other_numbers():
    # Made-up texts around a well-known test number.
    plain, spaced = "4111111111111111", "4111 1111 1111 1111"
    for card in (plain, spaced):
        for text in ("{} 12/27", "{} 123", "{} 12/27 123", "7 {}", "12345 {} 99", "{} 10.2.3.4", "10.2.3.4 {}", "{}-123", "{} 5500000000000004"):
            fresh, found = surrogates.replace_entities(text.format(card), b"k")
            assert card not in fresh and "card" in {kind for kind, _, _ in found}, text
    numbers = "10 20 30 40 50 60 70 80 90 100 110 120"
    assert surrogates.replace_entities(numbers, b"k") == (numbers, [])


def test_copies_that_resemble_only_their_original_form_one_group(spark):
    # Made-up text: each copy changes two other words of the original, so two copies share too little.
    original = [f"w{i}" for i in range(110)]
    texts = []
    for i in range(150):
        copy = list(original)
        copy[5 + i % 45], copy[55 + i * 7 % 50] = f"x{i}", f"y{i}"
        texts.append((i, " ".join(copy)))
    docs = spark.createDataFrame([*texts, (500, " ".join(original))], "doc_id long, text string")
    sizes = Counter(r.group_id for r in similar_texts.similar_text_groups(docs).collect())
    # Copies are found by samples, and here all of them lie close to the threshold.
    assert max(sizes.values()) >= 0.95 * 151


def test_rows_without_an_id_of_their_own_are_judged_one_by_one(spark):
    # Made-up texts: near copies, exact copies and clean texts among rows with a null or shared id.
    text = sentence(1, 60)
    near = sentence(1, 59) + " changed"
    rows = [(None, text), (None, near), (None, sentence(2, 40)), (None, sentence(3, 40)), (None, sentence(3, 40)),
            (4, sentence(4, 40)), (4, near), (5, text), (6, sentence(6, 40)), (6, sentence(6, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter((r.doc_id, r.text) for r in similar_texts.one_per_group(docs).collect())
    expected = [(None, sentence(2, 40)), (None, sentence(3, 40)), (4, sentence(4, 40)), (5, text), (6, sentence(6, 40))]
    assert kept == Counter(expected)
    items = spark.createDataFrame([(1, sentence(2, 30)), (2, sentence(4, 30))], "item_id long, text string")
    left = contamination.without_contaminated(docs, items)
    clean = [r for r in rows if r[1] not in (sentence(2, 40), sentence(4, 40))]
    assert Counter(map(tuple, left.collect())) == Counter(clean)
