"""Near duplicates and fingerprints against brute force, and the whole corpus pipeline."""

import random

import numpy as np
import pytest

import corpus_pipeline
from sharecast.llm import fingerprints, near_duplicates


def made_up_texts():
    """Originals, copies with one word changed, short, empty and repeated texts."""
    rng = random.Random(6)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "", " ", "one", "one", "one two", "w " * 50_000]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(60, 200))
        for _ in range(4):
            changed = list(base)
            changed[rng.randrange(len(base))] = "changed"
            texts.append(" ".join(changed))
        texts += [" ".join(base), " ".join(base), " ".join(base[: len(base) // 2])]
    return texts


def classes_by_brute_force(texts):
    bags = near_duplicates.shingles(texts)
    label = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if (texts[i] or "") == (texts[j] or "") or near_duplicates.similarity(a, b) >= 0.8:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(40):
        keys = rng.integers(0, 2**63, 300).astype("uint64")
        a, b = rng.integers(0, 12, 300), rng.integers(0, 12, 300)
        a = np.where(rng.random(300) < 0.6, b, a)
        one, two = near_duplicates.signatures([(keys[a > 0], a[a > 0]), (keys[b > 0], b[b > 0])])
        errors.append((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_classes_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)],
                                 "doc_id long, text string, class_id string, key string").repartition(4)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert got == dict(enumerate(classes_by_brute_force(texts)))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).isEmpty()


def test_copies_among_pages_of_one_template(spark):
    rng = random.Random(4)
    template = [f"t{i}" for i in range(180)]
    pages = [template + [f"p{page}x{i}" for i in range(23)] for page in range(800)]
    pages += [page[:182] + [f"c{n}x{i}" for i in range(21)] for n, page in enumerate(pages[:20])]
    one, two, copy = near_duplicates.shingles([" ".join(pages[i]) for i in (0, 1, 800)])
    assert 0.79 < near_duplicates.similarity(one, two) < 0.8 < near_duplicates.similarity(one, copy) < 0.81
    ids = rng.sample(range(len(pages)), len(pages))
    docs = spark.createDataFrame([(i, " ".join(page)) for i, page in zip(ids, pages)], "doc_id long, text string")
    want = {i: i for i in ids} | {i: min(pair) for pair in zip(ids[:20], ids[800:]) for i in pair}
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs).collect()} == want


@pytest.mark.parametrize("seed, few", [(0, 0), (1, 12)])
def test_one_bucket_loses_no_link(spark, seed, few):
    """Edited copies of one text, longer and shorter, just over and under the limit, all in one bucket."""
    rng = random.Random(seed)
    base = [f"w{i}" for i in range(120)]
    texts = [base[:100], base[:100] + ["x"], base[:99]] if not seed else []
    for _ in range(3 if not seed else 60):
        changed = base[:rng.randint(90, 120)] if rng.random() < 0.5 or not texts else list(rng.choice(texts))
        for _ in range(rng.randint(0, 4)):
            changed[rng.randrange(len(changed))] = f"e{rng.randrange(60)}"
        texts.append(changed)
    texts = sorted({" ".join(t) for t in texts})
    bags = near_duplicates.shingles(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    met = spark.createDataFrame([(1, i, i, int(n.sum()), rng.randrange(5)) for i, (_, n) in enumerate(bags)],
                                "key long, own long, label long, size long, hub long")
    links = []
    while not met.isEmpty():
        found, met = near_duplicates.split_buckets(met, rows, 0.8, few)
        links += [tuple(r) for r in found.collect()]
    label = list(range(len(texts)))
    for a, b in links:
        assert near_duplicates.similarity(bags[a], bags[b]) >= 0.8
        old, new = max(label[a], label[b]), min(label[a], label[b])
        label = [new if x == old else x for x in label]
    assert label == classes_by_brute_force(texts)


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91)], "a long, b long")
    got = {r["node"]: r["label"] for r in near_duplicates.components(chain).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 91: 90}


def test_fingerprints_of_odd_texts_and_likeness(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: (r["high"], r["low"]) for r in fingerprints.fingerprint_texts(docs, "doc_id").collect()}
    assert len(got) == len(texts) and got[0] == got[1] == got[3] == (0, 0)
    assert all(got[i] == got[j] for i, a in enumerate(texts) for j, b in enumerate(texts) if a == b)
    near = bin((got[8][0] ^ got[9][0]) & (2**64 - 1)).count("1") + bin((got[8][1] ^ got[9][1]) & (2**64 - 1)).count("1")
    assert near < 30


@pytest.mark.parametrize("radius, blocks", [(1, 2), (3, 8)])
def test_radius_search_finds_all(spark, radius, blocks):
    rng = random.Random(radius)
    values = [rng.getrandbits(128) for _ in range(5)]
    values += [v ^ sum(1 << b for b in rng.sample(range(128), rng.randint(1, 5))) for v in values for _ in range(12)]

    def halves(v):
        return [int.from_bytes(x, "big", signed=True) for x in (v.to_bytes(16, "big")[:8], v.to_bytes(16, "big")[8:])]

    prints = spark.createDataFrame([halves(v) for v in values * 2], "high long, low long")
    found = fingerprints.within_radius(prints.limit(20), prints, radius, blocks).collect()
    got = {(r["query_high"], r["query_low"], r["high"], r["low"]) for r in found}
    asked = {tuple(r) for r in prints.limit(20).collect()}
    assert len(got) == len(found)
    assert got == {(*halves(a), *halves(b)) for a in values for b in values
                   if tuple(halves(a)) in asked and 0 < (a ^ b).bit_count() <= radius}


def test_documents_without_an_id_of_their_own_stay(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(50)) for x in "abcd")
    docs = spark.createDataFrame([(None, a), (None, b), (7, b), (5, c), (5, d), (9, d), (5, c)], "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sorted((r["text"], r["doc_id"]) for r in kept) == [(a, None), (b, 7), (c, 5), (d, 5)]


def test_pipeline_keeps_one_of_each_group(spark, tmp_path):
    good = [" ".join(f"{chr(97 + j % 26)}ord{i}x{j}" for j in range(100)) for i in range(6)]
    texts = [None, "", "too short", "junk ### " * 60, *good, good[0], good[1] + " more"]
    rows = [(i, t, "en", "s", None) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(4, 8)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.collect()} == set(range(4, 10))
    docs = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES:
        docs_out = stage(spark, docs, folder)
        assert docs_out.isEmpty()


def test_filtering_stages_keep_columns_that_share_names_with_helpers(spark):
    """Made-up documents whose extra columns are named like columns that the stages add."""
    text = " ".join(f"word{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, 1, 2, 3, 4), (2, text, 5, 6, 7, 8)],
                                 "doc_id long, text string, _m int, _kept int, key int, document int")
    kept = corpus_pipeline.quality_rules(spark, docs, "")
    assert kept.columns == docs.columns and set(kept.collect()) <= set(docs.collect())
    first, = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert tuple(first) == (1, text, 1, 2, 3, 4)
