"""Language identification with a small recurrent network over bytes.

A gated recurrent network reads every window of a text forwards and backwards and gives a
language distribution at each byte, so switches within a text can be seen; the mean over
all bytes is the text's own distribution. It is trained here in numpy, by backpropagation
through time on a bounded sample of labelled windows, and applied by Spark tasks that run
thousands of windows side by side.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sharecast.sources.tables import read_table

UNDETERMINED = "und"
PAD = 256
WINDOW = 128
LANES = 1024


@dataclass
class ByteNetwork:
    """Weights; the first axis of the recurrent ones is the direction, forwards or backwards.

    embed (2, 3H, 257), recur (2, 3H, H), out (L, 2H), bias (L, 1). The 3H rows are the
    update gate, the reset gate and the candidate state."""

    languages: list[str]
    embed: np.ndarray
    recur: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def fresh(cls, languages: list[str], hidden: int, rng: np.random.Generator) -> ByteNetwork:
        def small(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype("float32")

        return cls(languages, small(2, 3 * hidden, PAD + 1), small(2, 3 * hidden, hidden),
                   small(len(languages), 2 * hidden), np.zeros((len(languages), 1), "float32"))

    def weights(self) -> list[np.ndarray]:
        return [self.embed, self.recur, self.out, self.bias]

    def read(self, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States (steps, 2H, lanes) for byte codes (steps, lanes); ``trace`` gets each step's gates.

        A gate is 0.5 + 0.5 tanh(v). Buffers are reused, as most of the time goes to memory."""
        steps, lanes = codes.shape
        h = self.recur.shape[2]
        codes = codes.astype(np.intp)
        states = np.empty((steps, 2, h, lanes), self.recur.dtype)
        state = np.zeros((2, h, lanes), self.recur.dtype)
        x, u = (np.empty((2, 3 * h, lanes), self.recur.dtype) for _ in range(2))
        gates, new, u_new = x[:, :2 * h], x[:, 2 * h:], u[:, 2 * h:]
        update, reset = gates[:, :h], gates[:, h:]
        for t in range(steps):
            np.take(self.embed[0], codes[t], axis=1, out=x[0], mode="clip")
            np.take(self.embed[1], codes[steps - 1 - t], axis=1, out=x[1], mode="clip")
            np.matmul(self.recur, state, out=u)
            gates += u[:, :2 * h]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            if trace is not None:
                trace.append([state.copy(), u_new.copy(), update.copy(), reset.copy()])
            u_new *= reset
            new += u_new
            np.tanh(new, out=new)
            if trace is not None:
                trace[-1].append(new.copy())
            state -= new
            state *= update
            state += new
            states[t, 0], states[steps - 1 - t, 1] = state
        return states.reshape(steps, 2 * h, lanes)

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Language distribution (steps, L, lanes) at every byte."""
        z = self.out @ states + self.bias
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def gradients(self, codes: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, each labelled with its window's
        language; padding does not count."""
        steps, lanes = codes.shape
        h = self.recur.shape[2]
        trace: list = []
        states = self.read(codes, trace)
        error = self.probabilities(states)
        error[:, language, np.arange(lanes)] -= 1
        real = codes != PAD
        error *= (real / max(1, real.sum()))[:, None, :]
        d_out = np.einsum("tlb,thb->lh", error, states, optimize=True)
        d_states = (self.out.T @ error).reshape(steps, 2, h, lanes)
        d_embed, d_recur = np.zeros_like(self.embed), np.zeros_like(self.recur)
        carry = np.zeros((2, h, lanes), self.recur.dtype)
        one_hot = np.eye(PAD + 1, dtype=self.recur.dtype)
        for t in reversed(range(steps)):
            before, u_new, update, reset, new = trace[t]
            carry = carry + np.stack([d_states[t, 0], d_states[steps - 1 - t, 1]])
            d_new = carry * (1 - update) * (1 - new * new)
            d_update = 2 * carry * (before - new) * update * (1 - update)
            d_reset = 2 * d_new * u_new * reset * (1 - reset)
            d_x = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_u = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            d_embed[0] += d_x[0] @ one_hot[codes[t]]
            d_embed[1] += d_x[1] @ one_hot[codes[steps - 1 - t]]
            d_recur += d_u @ before.transpose(0, 2, 1)
            carry = carry * update + self.recur.transpose(0, 2, 1) @ d_u
        return [d_embed, d_recur, d_out, error.sum(axis=(0, 2))[:, None]]


def windows_of(data: bytes, size: int) -> np.ndarray:
    """The bytes of a text as rows of ``size`` codes, the last one padded."""
    codes = np.full((-(-len(data) // size), size), PAD, dtype="int16")
    codes.reshape(-1)[:len(data)] = np.frombuffer(data, dtype="uint8")
    return codes


def train(windows: np.ndarray, labels: np.ndarray, hidden: int = 12, rounds: int = 300,
          batch: int = 256, rate: float = 0.02, seed: int = 1) -> ByteNetwork:
    """Fit a network to windows (rows of codes) and their languages with Adam.

    Every batch draws languages evenly, however rare they are, and cuts some windows short,
    so that short texts are learned too."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    rows = [np.flatnonzero(labels == name) for name in languages]
    net = ByteNetwork.fresh(languages, hidden, rng)
    mean = [np.zeros_like(w) for w in net.weights()]
    square = [np.zeros_like(w) for w in net.weights()]
    for i in range(1, rounds + 1):
        language = rng.integers(0, len(languages), batch)
        codes = windows[[rng.choice(rows[k]) for k in language]].T.copy()
        ends = rng.integers(4, 4 * len(codes), batch)
        codes[np.arange(len(codes))[:, None] >= ends] = PAD
        step = rate * min(1.0, 2 * (1 - i / (rounds + 1)))
        for w, g, m, s in zip(net.weights(), net.gradients(codes, language), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= step * (m / (1 - 0.9 ** i)) / (np.sqrt(s / (1 - 0.99 ** i)) + 1e-8)
    return net


def learn_languages(docs: DataFrame, per_language: int = 500, per_text: int = 4,
                    size: int = 64) -> ByteNetwork | None:
    """Train on labelled rows of doc_id, text and lang; None if there are none.

    Of each language the ``per_language`` ids with the smallest hashes are used, and of each
    of their texts ``per_text`` windows spread over its whole length. One task trains on this
    sample, whose size is set by these numbers and that of languages."""
    smallest = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where("lang is not null")
    chosen = (labelled.select("doc_id", "lang").withColumn("_rank", F.row_number().over(smallest))
              .where(F.col("_rank") <= per_language).select("doc_id").distinct())

    def cut(batches):
        for b in batches:
            rows = []
            for text, lang in zip(b["text"], b["lang"]):
                codes = windows_of(text.encode("utf-8", "replace"), size)
                for i in np.unique(np.linspace(0, len(codes) - 1, per_text).astype(int)):
                    rows.append((lang, codes[i].tobytes()))
            yield pd.DataFrame(rows, columns=["lang", "codes"])

    def fit(batches):
        sample = pd.concat([pd.DataFrame({"lang": [], "codes": []}), *batches])
        if len(sample):
            sample = sample.sort_values(["lang", "codes"])
            codes = np.frombuffer(b"".join(sample["codes"]), "int16").reshape(-1, size)
            yield pd.DataFrame({"net": [pickle.dumps(train(codes, sample["lang"].to_numpy()))]})

    found = (labelled.where("text != ''").select("doc_id", "text", "lang")
             .join(F.broadcast(chosen), "doc_id", "semi").select("text", "lang")
             .mapInPandas(cut, "lang string, codes binary").repartition(1)
             .mapInPandas(fit, "net binary").first())
    return pickle.loads(found["net"]) if found else None


def label_texts(net: ByteNetwork, texts: list[str]):
    """Yield (index, bytes' language distributions as (n, L)) for every text, a part at a time."""
    parts, owners, width = [], [], 0
    for i, text in enumerate(texts):
        codes = windows_of(text.encode("utf-8", "replace"), WINDOW)
        for at in range(0, len(codes), LANES):
            part = codes[at:at + LANES]
            if width + len(part) > LANES:
                yield from _label(net, parts, owners)
                parts, owners, width = [], [], 0
            parts.append(part)
            owners.append(i)
            width += len(part)
    yield from _label(net, parts, owners)


def _label(net: ByteNetwork, parts: list[np.ndarray], owners: list[int]):
    if parts:
        codes = np.concatenate(parts)
        p = net.probabilities(net.read(np.ascontiguousarray(codes.T))).transpose(2, 0, 1)
        at = 0
        for owner, part in zip(owners, parts):
            real = part.reshape(-1) != PAD
            yield owner, p[at:at + len(part)].reshape(len(real), -1)[real]
            at += len(part)


def identify(text: Column, net: ByteNetwork | None) -> Column:
    """Struct of lang_pred, score (the mean probability of that language) and lang_share
    (the share of bytes labelled with it).

    Null texts and those without a letter are ``und`` with score 0, as is every text if the
    network had nothing to learn from."""
    @pandas_udf("lang_pred string, score double, lang_share double")
    def languages(texts: pd.Series) -> pd.DataFrame:
        n = len(net.languages) if net else 1
        total, votes = np.zeros((len(texts), n)), np.zeros((len(texts), n))
        readable = [t if net and t and any(map(str.isalpha, t)) else "" for t in texts]
        for i, p in label_texts(net, readable):
            total[i] += p.sum(axis=0)
            votes[i] += np.bincount(p.argmax(axis=1), minlength=n)
        size, best = np.maximum(1, votes.sum(axis=1)), total.argmax(axis=1)
        every = np.arange(len(texts))
        return pd.DataFrame({
            "lang_pred": [net.languages[k] if t else UNDETERMINED for k, t in zip(best, readable)],
            "score": np.minimum(1.0, total[every, best] / size), "lang_share": votes[every, best] / size})

    return languages(text)


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the ids is never learned from."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    net = learn_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), net).alias("p"))
            .select("doc_id", "held_out", "p.*"))
