"""The tree of shared beginnings of conversations.

Conversations that start with the same turns share a node for each of these turns, so a
model can read the shared part once. Turns become positional columns, eight to a block, and
one ROLLUP over a block's columns aggregates all its prefixes together. A longer conversation
goes on in further blocks, each keyed by the node that the one before ended in. All blocks
take part in the same ROLLUP, so long conversations need no further jobs.

A node belongs to its smallest conversation, and so do all deeper nodes on that one's path.
Sums over the different nodes of a subtree are therefore sums over the conversations in it,
each with what belongs to it, and a second ROLLUP finds them for every node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sharecast.sources.tables import checkpoint, read_table

BLOCK = 8
TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
KEY = ["depth", "k1", "k2"]
TURN_RANGE = 1 << 14
ID_RANGE = 1 << 10


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, place (from 1 on) and turn of every row; equal turns have equal ``turn`` structs.

    Places follow the turn numbers, null first; equal numbers go by role, then text (by its
    first 32 characters, then its hash). A very long conversation is put in order range by
    range of its turn numbers, not in one task."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").select(
        "conv_id", F.col("turn").alias("number"), F.coalesce(F.floor(F.col("turn") / TURN_RANGE), F.lit(-1 << 62)).alias("part"),
        role.alias("role"), F.substring(text, 1, 32).alias("start"),
        F.struct(F.md5(F.concat(F.md5(role.cast("binary")), text).cast("binary")).alias("id"),
                 F.octet_length(text).cast("long").alias("n_bytes")).alias("turn"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (turns.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))
             .select("conv_id", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("conv_id", "part").orderBy(F.asc_nulls_first("number"), "role", "start", "turn")
    return (turns.withColumn("place", F.row_number().over(within)).join(parts, ["conv_id", "part"])
            .select("conv_id", (F.col("place") + F.col("before")).alias("place"), "turn"))


def with_shared_openings(turns: DataFrame, every: int = 5, longest: int = BLOCK) -> DataFrame:
    """Numbered turns after each conversation's opening is replaced by that of a common one.

    Of each ``every`` neighbouring conversation ids, all take their first h turns from the
    first, or as many as it has, and keep their own turns after the first h. The id's hash
    gives h, from 0 to ``longest``. A conversation left without a turn keeps a row with place 0."""
    h = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (longest + 1)).alias("h")
    openings = (turns.where((F.col("conv_id") % every == 0) & (F.col("place") <= longest)).groupBy("conv_id")
                .agg(F.sort_array(F.collect_list(F.struct("place", "turn"))).alias("opening"))
                .withColumnRenamed("conv_id", "first"))
    taken = (turns.where("place = 1").select("conv_id", h, (F.col("conv_id") - F.col("conv_id") % every).alias("first"))
             .join(openings, "first", "left")
             .select("conv_id", "h", F.coalesce(F.expr("slice(opening, 1, cast(h as int))"), F.array()).alias("opening")))
    own = (turns.join(taken.select("conv_id", "h", F.size("opening").alias("n")), "conv_id").where("place > h")
           .select("conv_id", (F.col("place") - F.col("h") + F.col("n")).alias("place"), "turn"))
    none = F.struct(F.lit(0).cast("long").alias("place"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"))
    return own.unionByName(taken.select("conv_id", F.explode(F.concat(F.array(none), "opening")).alias("o"))
                           .select("conv_id", "o.*"))


def node_key(depth: Column, turns: Column) -> list[Column]:
    """Two 64-bit halves that tell apart the nodes reached from a block's own key by ``turns``."""
    return [F.when(F.size(turns) == 0, F.col(k)).otherwise(F.col(k).bitwiseXOR(F.xxhash64(F.lit(i), depth, turns))).alias(k)
            for i, k in enumerate(KEY[1:])]


def turn_blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block of turns: t1 to t8, the conversation's length, and the
    node that the block continues (depth, k1, k2)."""
    at = F.greatest(F.col("place") - 1, F.lit(0))
    blocks = (turns.groupBy("conv_id", (F.floor(at / BLOCK) * BLOCK).alias("depth"))
              .agg(F.max("place").alias("length"),
                   *[F.max(F.when((at % BLOCK == i) & (F.col("place") > 0), F.col("turn"))).alias(t)
                     for i, t in enumerate(TURNS)]))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    steps = [F.coalesce(F.bit_xor(F.xxhash64(F.lit(i), "depth", F.array(*TURNS))).over(earlier), F.lit(0)).alias(k)
             for i, k in enumerate(KEY[1:])]
    return blocks.select("conv_id", "depth", *steps, *TURNS, F.max("length").over(whole).alias("length"))


def prefix_sums(blocks: DataFrame, sums: str) -> DataFrame:
    """Aggregates of the conversations that start with each prefix: one row per node.

    Beside the node's key there are its parent's (k1_above, k2_above) and ``last``, its last turn."""
    columns = ", ".join(TURNS)
    found = blocks.sparkSession.sql(f"""
        SELECT depth, k1, k2, {BLOCK} - bit_count(grouping_id()) AS n, array({columns}) AS turns, {sums}
        FROM {{blocks}} GROUP BY depth, k1, k2, ROLLUP({columns})""", blocks=blocks)
    # A conversation that ended earlier has no turn at this place; a block's start is the end of the one before.
    found = found.where("if(n = 0, depth = 0, turns[n - 1] is not null)")
    own = node_key(F.col("depth"), F.expr("slice(turns, 1, n)"))
    above = node_key(F.col("depth"), F.expr("slice(turns, 1, greatest(n - 1, 0))"))
    rest = [c for c in found.columns if c not in (*KEY, "n", "turns")]
    return found.select((F.col("depth") + F.col("n")).alias("depth"), *own, *[c.alias(f"{k}_above") for c, k in zip(above, KEY[1:])],
                        F.expr("if(n = 0, null, turns[n - 1])").alias("last"), *rest)


def ends_hashes(blocks: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of the ids of the conversations that end there, in order.

    Ids are first joined into runs, so that a node where very many end is read as few rows,
    one after the other."""
    ends = blocks.where(f"length between if(depth = 0, 0, depth + 1) and depth + {BLOCK}")
    n = (F.col("length") - F.col("depth")).cast("int")
    keyed = ends.select("conv_id", F.col("length").alias("depth"), *node_key(F.col("depth"), F.slice(F.array(*TURNS), F.lit(1), n)))
    runs = (keyed.groupBy(*KEY, F.floor(F.col("conv_id") / ID_RANGE).alias("run"))
            .agg(F.sort_array(F.collect_list("conv_id")).cast("array<string>").alias("ids"))
            .select(*KEY, "run", F.concat_ws(",", "ids").alias("ids")))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in batch.itertuples(index=False):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*KEY, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*KEY, "ends_sha256"])

    return (runs.repartition(*KEY).sortWithinPartitions(*KEY, "run").select(*KEY, "ids")
            .mapInPandas(hashed, "depth long, k1 long, k2 long, ends_sha256 string"))


def prefix_trie(turns: DataFrame) -> DataFrame:
    """All nodes of the tree over numbered turns (conv_id, place and turn, as ``numbered_turns`` gives).

    A node's conv_id is its smallest conversation; with depth it names the node. n_convs
    conversations pass through or end there, ends_sha256 is over the ids of those that end.
    n_leaves and saved_tokens sum up the subtree: nodes without children, and the bytes of
    turns that need not be read again because an earlier conversation had them."""
    blocks = checkpoint(turn_blocks(turns))
    nodes = checkpoint(prefix_sums(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs, max(length) AS longest")
                       .withColumn("cost", (F.col("n_convs") - 1) * F.coalesce("last.n_bytes", F.lit(0))))
    higher = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("cost_above", F.coalesce(F.sum("cost").over(higher), F.lit(0)))
    owners = nodes.groupBy("conv_id").agg(F.sum("cost").alias("cost"),
                                          F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    subtrees = prefix_sums(blocks.join(owners, "conv_id"), "sum(cost) AS costs, sum(leaf) AS n_leaves")
    above = [F.col(f"{k}_above").alias(k) for k in KEY[1:]]
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), *above)
                .agg(F.count(F.lit(1)).alias("n_children")))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(k).alias(f"{k}_above") for k in KEY[1:]],
                           F.col("conv_id").alias("parent_conv_id"))
    joined = reduce(lambda a, b: a.join(b, KEY, "left"),
                    [subtrees.select(*KEY, "costs", "n_leaves"), children, ends_hashes(blocks)], nodes)
    return joined.join(parents, ["depth", "k1_above", "k2_above"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves", (F.col("costs") - F.col("cost_above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256"))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """The tree of ``conversations`` (conv_id, turn, role, text) after neighbours share openings.

    Null roles and texts count as empty, rows without conv_id are left out, repeated rows are
    turns of their own and other columns are ignored. Without any conversation there is no
    node, not even the root."""
    return prefix_trie(with_shared_openings(numbered_turns(conversations)))


def share_conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much reading the conversations' shared beginnings save, node by node."""
    return conversation_tree(read_table(spark, tables_dir, "conversations"))
