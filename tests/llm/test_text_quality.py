"""Rules, quality model and language identification on small made-up texts."""

import random

import numpy as np
import pytest

from sharecast.llm import language_id, quality_model, quality_rules

COLUMNS = "doc_id long, text string, n_words string, score string"  # the last two clash on purpose
CLEAN = " ".join(f"word{i} and" for i in range(60)) + "."
ODD = [(1, None, "x", "y"), (2, "", "x", "y"), (3, CLEAN, "x", "y"), (3, CLEAN, "x", "y"),
       (4, "a b c " * 40, "x", "y"), (5, " \n\t ", "x", "y"), (6, "x" * 300_000, "x", "y"),
       (7, CLEAN.replace(" ", "*$% "), "x", "y")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, COLUMNS)


def test_measures_count_what_they_say():
    text = "a b c d\na b c e\n\na b c d\n# x\u00a0y"
    got = dict(zip(quality_rules.MEASURES, quality_rules.measure_text(text)))
    assert got == {"n_words": 14, "word_chars": 16, "n_symbols": 1, "n_dup_lines": 1,
                   "n_repeat_words": 11, "n_lines": 4, "n_upper": 0, "n_letters": 14}


def test_rules_judge_every_row(odd_docs):
    ledger = quality_rules.apply_policy(quality_rules.rule_ledger(odd_docs), "v1")
    kept = sorted((r["doc_id"], r["kept"]) for r in ledger.collect())
    assert kept == [(1, False), (2, False), (3, True), (3, True), (4, False), (5, False), (6, False), (7, False)]
    again = quality_rules.with_verdict(odd_docs, "v1")
    assert sorted((r["doc_id"], r["_kept"]) for r in again.collect()) == kept
    assert quality_rules.rule_ledger(odd_docs.limit(0)).isEmpty()


def test_ablation_equals_judging_again_without_the_rule(odd_docs):
    rows = quality_rules.rule_ledger(odd_docs).collect()
    for r in quality_rules.rule_ablation(quality_rules.rule_ledger(odd_docs), "v1").collect():
        bit = quality_rules.rule_mask([r["rule"]])
        assert r["failed"] == sum(bool(x["failed_rules"] & bit) for x in rows)
        assert r["rejected_by_it_alone"] == sum(x["failed_rules"] == bit for x in rows)


def test_quality_model_separates_what_its_labels_do(spark, odd_docs):
    rng = random.Random(3)
    rows = []
    for i in range(200):
        words = [rng.choice("alpha beta gamma delta epsilon".split()) + str(i) for _ in range(80)]
        rows.append((i, (" ### " if i % 2 else " ").join(words), i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    labels = docs.selectExpr("doc_id", "1 - bad as quality")
    model = quality_model.learn_quality(docs.where("doc_id < 150"), labels)
    scored = quality_model.score_quality(docs.where("doc_id >= 150"), model).collect()
    assert all((r["score"] >= 0.7) == (r["bad"] == 0) for r in scored)
    scores = [r["score"] for r in quality_model.score_quality(odd_docs, model).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    one_label = quality_model.learn_quality(docs, labels.where("quality = 1"))
    assert one_label.rules == () and one_label.intercept > 0


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    net = language_id.ByteNetwork.fresh(["a", "b", "c"], 4, rng)
    for name in ("embed", "recur", "out", "bias"):
        setattr(net, name, getattr(net, name).astype("float64"))
    codes, language = rng.integers(0, 257, (7, 5)).astype("int16"), rng.integers(0, 3, 5)

    def loss():
        p = net.probabilities(net.read(codes))[:, language, np.arange(5)]
        real = codes != language_id.PAD
        return -(np.log(p) * real).sum() / real.sum()

    for weight, gradient in zip(net.weights(), net.gradients(codes, language)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[at] += 1e-4
        above = loss()
        weight[at] -= 2e-4
        assert (above - loss()) / 2e-4 == pytest.approx(gradient[at], rel=1e-4)
        weight[at] += 1e-4


def test_languages_are_learned_and_odd_texts_defined(spark, odd_docs):
    rng = random.Random(5)
    parts = {"aa": ["sol", "mar", "luz"], "bb": ["tik", "wek", "zup"]}  # made-up languages
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=2)) for _ in range(40)), k)
            for i in range(80) for k in parts]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    net = language_id.learn_languages(docs.where("doc_id < 60"))
    said = docs.where("doc_id >= 60").select("lang", language_id.identify(docs.text, net).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang_pred"] and 0.5 < r["p"]["score"] <= 1 for r in said)
    odd = odd_docs.select("doc_id", language_id.identify(odd_docs.text, net).alias("p")).collect()
    assert {r["doc_id"] for r in odd if r["p"]["lang_pred"] == "und"} == {1, 2, 5}
    assert language_id.learn_languages(docs.limit(0)) is None
