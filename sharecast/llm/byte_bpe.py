"""Byte-level BPE over Arrow batches: texts to ids, and ids back to the exact bytes.

A rank file lists tokens as bytes, the lowest rank merging first. The tokenizers library
works on characters, so each byte is mapped to a printable character, the ranks become
vocabulary and merges, and decoding maps the characters of the ids back to bytes.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

from sharecast.llm.encoding import word_encoder
from sharecast.sources.tables import read_table

# How a text is split before merging: contractions, then words, numbers and other marks,
# each with a space before it, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable in Latin-1, else the
    next character from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(name: str, folder: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file, by default from TOKENIZER_DIR."""
    lines = (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def tokenizer_of_ranks(ranks: dict[bytes, int], split: str = SPLIT) -> str:
    """A tokenizer's JSON text that encodes by ``ranks``.

    Ranks allow any two neighbours to merge whose joined bytes are a token, so every way to
    cut a token into two others becomes a merge, in the order of the joined token's rank."""
    names = byte_characters()
    text = {token: "".join(names[b] for b in token) for token in ranks}
    merges = [(text[token[:i]], text[token[i:]]) for token in sorted(ranks, key=ranks.get)
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(BPE({text[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = Sequence([Split(Regex(split), "isolated"),
                                        ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


@lru_cache(maxsize=1)
def token_bytes(definition: str) -> list[bytes]:
    """The bytes of each id, from the tokenizer's JSON text."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    vocab = json.loads(definition)["model"]["vocab"]
    table = [b""] * (max(vocab.values()) + 1)
    for name, i in vocab.items():
        table[i] = bytes(byte_of[c] for c in name)
    return table


def id_arrays(texts: pa.Array, definition: str) -> pa.ListArray:
    parts = word_encoder(definition).encode(texts.to_pylist())
    ends = np.cumsum([0] + [len(p) // 4 for p in parts]).astype("int32")
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(parts), dtype="<i4"))


def joined_bytes(rows: pa.ListArray, definition: str) -> pa.Array:
    table = token_bytes(definition)
    return pa.array([b"".join(map(table.__getitem__, row.values.to_numpy().tolist() if row.is_valid else ()))
                     for row in rows], pa.binary())


def encode(text: Column, definition: str) -> Column:
    """array<int> of ids; empty for null and empty texts."""
    return arrow_udf(lambda texts: id_arrays(texts, definition), "array<int>")(text)


def decode(ids: Column, definition: str) -> Column:
    """The bytes that the ids stand for, binary; empty for null.

    A token may hold part of a character, so bytes are joined first: cast the result to
    string for text, but only once all ids of a text are there."""
    return arrow_udf(lambda rows: joined_bytes(rows, definition), "binary")(ids)


def encode_and_decode(text: Column, definition: str) -> Column:
    """Struct of a text's ids and of the bytes they decode to, in one pass over the texts."""
    @arrow_udf("ids array<int>, bytes binary")
    def both(texts: pa.Array) -> pa.Array:
        ids = id_arrays(texts, definition)
        return pa.StructArray.from_arrays([ids, joined_bytes(ids, definition)], ["ids", "bytes"])

    return both(text)


def byte_offsets(ids: Column, definition: str) -> Column:
    """array<int>: the UTF-8 byte of the text at which each token starts."""
    @arrow_udf("array<int>")
    def starts(rows: pa.Array) -> pa.Array:
        size = np.array([len(t) for t in token_bytes(definition)], dtype="int64")
        lengths = [size[np.array(row or (), dtype="int64")] for row in rows.to_pylist()]
        return pa.array([np.cumsum(n) - n for n in lengths], pa.list_(pa.int32()))

    return starts(ids)


def encode_documents(spark: SparkSession, tables_dir: str,
                     ranks_file: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    definition = tokenizer_of_ranks(read_ranks(ranks_file))
    docs = read_table(spark, tables_dir, "documents")
    return (docs.select("doc_id", encode_and_decode(F.col("text"), definition).alias("t"))
            .select("doc_id", F.size("t.ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2("t.bytes", 256).alias("decoded_sha256")))
