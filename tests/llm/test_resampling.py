"""Drawing documents by likeness to a target, against plain counting. All texts are made up."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow as pa

from sharecast.llm import resampling
from sharecast.llm.resampling import hashed_features, pieces, resample

DOC = "doc_id long, text string"


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [crc32(f.encode()) % 10_000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def drawn(docs, target, percent, min_words):
    """doc_id -> n_features, weight, score and rank, by counting in plain Python."""
    corpus, wanted = (Counter(b for t in texts for b in features(t)[1]) for texts in ([t for _, t in docs], target))
    s, t = sum(corpus.values()), sum(wanted.values())

    def gain(b):
        return math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))

    rows = {}
    for i, text in docs:
        words, buckets = features(text)
        weight = sum(map(gain, buckets)) // max(1, len(buckets))
        h = int(sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None,
                   len(words)]
    long = sorted((i for i in rows if rows[i][4] >= min_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(long[:len(long) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r[:4]) for i, r in rows.items()}


def result_of(frame):
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in frame.collect()}


def made_up_documents():
    odd = [None, "", " \n", "ÀB-c3", "one", "A\x00b A\x00B", "é ß 漢字 x", "word " * 3000]
    return list(enumerate(odd + [" ".join(f"w{(i * k) % 17}" for k in range(i % 9 + 1)) for i in range(300)]))


def test_draw_equals_plain_counting(spark):
    docs, target = made_up_documents(), ["w1 w2 w3", None, "W4, w8 w12", "é ß"]
    got = resample(spark.createDataFrame(docs, DOC).repartition(5),
                   spark.createDataFrame([(t,) for t in target], "text string"), percent=40, min_words=3)
    want = drawn(docs, target, 40, 3)
    assert result_of(got) == want
    assert sum(r[3] is not None for r in want.values()) > 50


def test_equal_scores_go_to_the_smaller_id(spark, monkeypatch):
    from pyspark.sql import functions as F
    monkeypatch.setattr(resampling, "gumbel_noise", lambda seed, id_col: F.lit(0).cast("long"))
    docs = spark.createDataFrame([(i, "same few words") for i in (5, 3, 9, 1)], DOC)
    got = result_of(resample(docs, docs, percent=75, min_words=1))
    assert {i: r[3] for i, r in got.items()} == {1: 1, 3: 2, 5: 3, 9: None}


def test_empty_tables_null_ids_and_clashing_columns(spark):
    none = spark.createDataFrame([], DOC)
    assert result_of(resample(none, none)) == {}
    docs = spark.createDataFrame([(None, "a b", 1, 2), (1, "a b", 1, 2), (1, "a b", 1, 2)], DOC + ", score long, _before long")
    rows = resample(docs, none, percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3] and {r.n_features for r in rows} == {3}


def test_batches_are_cut_between_texts(monkeypatch):
    monkeypatch.setattr(resampling, "BYTES_AT_ONCE", 10)
    batch = pa.RecordBatch.from_arrays([pa.array(["a" * 25, None, "b", "c" * 9, "d", ""])], ["text"])
    cut = [p["text"].to_pylist() for p in pieces(batch)]
    assert sum(cut, []) == batch["text"].to_pylist() and len(cut) == 2
    assert [len(x) for x in hashed_features(pa.array([], "string"))] == [0, 0, 0]
