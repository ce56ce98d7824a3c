"""Packing documents into fixed-length training sequences with little padding.

Documents are dealt at random into groups of bounded size, and each group is packed on its
own: whole sequences are cut from long documents, and the rests are placed first-fit
decreasing. A tournament tree over the free room of the open sequences finds the first one
with room in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharecast.llm.encoding import tokenizer_text, word_encoder
from sharecast.sources.tables import read_table

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long, ids binary")


class RoomTree:
    """Tournament tree of the room left in up to ``n`` sequences, all empty at first.

    Each inner node holds the larger of its two children, so the first sequence with room
    for a piece is found by going left wherever the left half has room."""

    def __init__(self, n: int, room: int):
        self.leaves = 1 << max(0, n - 1).bit_length()
        self.best = [room] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put a piece into the first sequence with room: its number and the room it had."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.best[node] < size:
                node += 1
        room = self.best[node]
        self.best[node] = room - size
        found = node - self.leaves
        while node > 1:
            node //= 2
            self.best[node] = max(self.best[2 * node], self.best[2 * node + 1])
        return found, room


def pack_lengths(lengths: list[int], size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece; sequences count from 0.

    Every multiple of ``size`` within a document fills a sequence of its own. The rests are
    placed longest first, ties in the order given."""
    sequence = 0
    rests = []
    for doc, n in enumerate(lengths):
        for start in range(0, n - size + 1, size):
            yield doc, start, size, sequence, 0
            sequence += 1
        if n % size:
            rests.append((n % size, doc))
    tree = RoomTree(len(rests), size)
    for n, doc in sorted(rests, key=lambda r: (-r[0], r[1])):
        found, room = tree.place(n)
        yield doc, lengths[doc] - n, n, sequence + found, size - room


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = 2048,
                   group_docs: int = 1000, with_ids: bool = True, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode texts, end each with ``end_id`` and pack the ids into sequences of ``size``.

    One row per piece, as in PIECE_SCHEMA: where it starts in its document, its ids
    (little-endian unsigned 32-bit integers) and their CRC-32, and its place in a sequence.
    Null and empty texts consist of the end id. A group holds about ``group_docs`` documents
    chosen by a hash of id and text, so its work and memory stay the same for any number of
    documents, while their count grows. Rows that repeat an id are packed as documents of
    their own."""
    groups = max(1, docs.count() // group_docs)

    def pack(key: tuple[int], batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["id", "text"], ignore_index=True)
        end = end_id.to_bytes(4, "little")
        ids = [x + end for x in word_encoder(tokenizer).encode(batch["text"].tolist())]
        rows = []
        for doc, start, n, sequence, offset in pack_lengths([len(x) // 4 for x in ids], size):
            part = ids[doc][4 * start:4 * (start + n)]
            own = batch["id"][doc]
            rows.append((None if own is None else int(own), start, n, zlib.crc32(part), len(ids[doc]) // 4,
                         (key[0] << 32) + sequence, offset,
                         part if with_ids else None))
        # objects, since a column of numbers with a null would round large ids
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECE_SCHEMA.split(", ")], dtype="object")

    group = F.pmod(F.xxhash64(F.col(id_col), F.col(text), F.lit("packing")), F.lit(groups))
    return (docs.select(F.col(id_col).cast("string").alias("id"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"), group.alias("group"))
            .groupBy("group").applyInPandas(pack, PIECE_SCHEMA))


def pack_training_sequences(spark: SparkSession, tables_dir: str,
                            tokenizer_file: str = "byte_bpe_50k.json") -> DataFrame:
    """Pack all documents into sequences of 2048 ids and list the pieces."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, tokenizer_text(tokenizer_file), end_id=1,
                          with_ids=False).drop("ids")
