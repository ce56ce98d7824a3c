"""The tree of shared beginnings against one built turn by turn. All turns are made up."""

from hashlib import sha256
from zlib import crc32

import pytest

from sharecast.llm.conversation_trie import conversation_tree, numbered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All nodes by direct counting over every prefix."""
    members: dict[tuple, list[int]] = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)

    def below(prefix):
        return [p for p in members if p[:len(prefix)] == prefix]

    rows = set()
    for prefix, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(prefix))
        children = [p for p in members if len(p) == len(prefix) + 1 and p[:-1] == prefix]
        leaves = [p for p in below(prefix) if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below(prefix) if p)
        rows.add((min(found), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(found), len(children),
                  len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return rows


def with_openings(own: dict[int, list]) -> dict[int, list]:
    return {c: own.get(c - c % 5, [])[:crc32(str(c).encode()) % 9] + turns[crc32(str(c).encode()) % 9:]
            for c, turns in own.items()}


def rows_of(frame):
    found = [tuple(r) for r in frame.select(COLUMNS).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.fixture(scope="module")
def own():
    """Conversations of 0 to 40 turns with few different ones, so that many beginnings agree."""
    return {c: [("user" if i % 2 == 0 else "bot", f"é{(c * 7 + i * i) % (2 if i < 12 else 3)}")
                for i in range([3, 17, 8, 1, 16, 40, 9][c % 7])] for c in [*range(40), 2000, 5_000_000_000]}


def test_tree_equals_one_built_prefix_by_prefix(spark, own):
    rows = [(c, i, *t) for c, turns in own.items() for i, t in enumerate(turns)]
    frame = spark.createDataFrame(rows, SCHEMA)
    assert rows_of(prefix_trie(numbered_turns(frame))) == tree_of(own)
    assert rows_of(conversation_tree(frame)) == tree_of(with_openings(own))


def test_turns_are_ordered_null_first_and_across_ranges(spark):
    rows = [(7, 90_000, "user", "c"), (7, None, None, None), (7, -3, "user", "a"), (7, 20_000, "bot", "b"),
            (7, 20_000, "bot", "b"), (None, 1, "user", "lost")]
    places = numbered_turns(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(r.place, r.turn.n_bytes) for r in places] == [(1, 0), (2, 1), (3, 1), (4, 1), (5, 1)]
    assert places[2].turn == places[3].turn and len({r.turn.id for r in places}) == 4


def test_conversations_without_a_turn_end_at_the_root(spark):
    # the opening that 9 takes its first turns from is missing, and it has no more turns than that
    assert crc32(b"9") % 9 >= 1 and crc32(b"14") % 9 >= 1
    frame = spark.createDataFrame([(9, 0, "user", "x"), (14, 0, "user", "y")], SCHEMA)
    root, = rows_of(conversation_tree(frame))
    assert root == (9, 0, None, 2, 0, 1, 0, sha256(b"9,14").hexdigest())


def test_empty_tables_have_no_nodes_and_other_columns_do_not_matter(spark):
    empty = spark.createDataFrame([], SCHEMA + ", depth int, k1 string, length string")
    assert rows_of(conversation_tree(empty)) == set()
    frame = spark.createDataFrame([(5, 0, "user", "x", 1, "a", "b")], SCHEMA + ", depth int, k1 string, length string")
    assert len(rows_of(conversation_tree(frame))) == 2
