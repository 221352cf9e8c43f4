"""Conversation prefix trie tests. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from faultsieve.llm import prefix_trie, queries
from faultsieve.sources.storage import create_local_dataframe
from tests.llm.corpus import bag, write_table

CONVERSATION_SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>"
TURNS = [
    ("user", "hi"),
    ("user", "hé \U0001f600"),
    ("assistant", "hi"),
    ("", "userhi"),
    ("user", ""),
    ("", ""),
]


def build_reference_trie(conversations):
    convs_by_prefix = defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            convs_by_prefix[tuple(turns[:depth])].append((conv_id, len(turns)))
    child_counts = Counter(prefix[:-1] for prefix in convs_by_prefix if prefix)
    nodes = Counter()
    for prefix, convs in convs_by_prefix.items():
        subtree = [path for path in convs_by_prefix if path[: len(prefix)] == prefix]
        saved_chars = sum(
            (len(convs_by_prefix[path]) - 1) * len(path[-1][1])
            for path in subtree
            if path
        )
        terminal_ids = ",".join(
            str(conv_id) for conv_id, turns in sorted(convs) if turns == len(prefix)
        )
        node_key = (
            min(convs)[0],
            len(prefix),
            min(convs_by_prefix[prefix[:-1]])[0] if prefix else None,
        )
        node_stats = (
            len(convs),
            child_counts[prefix],
            sum(not child_counts[path] for path in subtree),
            saved_chars,
        )
        nodes[
            *node_key, *node_stats, hashlib.sha256(terminal_ids.encode()).hexdigest()
        ] += 1
    return nodes


def make_conversations(count=300):
    """Generate random conversations, about a third of which are identical."""
    rng = random.Random(4)
    conv_ids = rng.sample(range(-50, 5000), count)
    return [
        (
            conv_id,
            TURNS[:3] if conv_id % 3 == 0 else rng.choices(TURNS, k=rng.randint(1, 5)),
        )
        for conv_id in conv_ids
    ]


def make_turn_rows():
    return [
        (conv_id, 10 * i, *turn)
        for conv_id, turns in make_conversations()
        for i, turn in enumerate(turns)
    ]


@pytest.mark.parametrize(
    ("turns_per_shard", "broadcast_rows"), [(10**6, 1000), (40, 2)]
)
def test_nodes_match_reference_trie_regardless_of_shard_count(
    spark, setting, turns_per_shard, broadcast_rows
):
    setting("spark.faultsieve.broadcastRows", broadcast_rows)
    long_conv = [("user", f"turn {i}") for i in range(150)]
    conversations = [
        *make_conversations(),
        (2**40, []),
        (7000, []),
        (7001, long_conv),
        (7002, long_conv[:90]),
        *[(7003, TURNS[:3])] * 2,
    ]
    trie_df = prefix_trie.build_prefix_trie(
        create_local_dataframe(spark, conversations, CONVERSATION_SCHEMA),
        turns_per_shard,
    )
    assert bag(trie_df) == build_reference_trie(conversations)


def test_truncated_splitters_do_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "_SAMPLE_BYTES", 1)
    assert bag(
        prefix_trie.build_prefix_trie(
            create_local_dataframe(spark, make_conversations(), CONVERSATION_SCHEMA),
            100,
        )
    ) == build_reference_trie(make_conversations())


def test_heavily_duplicated_conversation_is_split_across_shards(spark):
    paths_df = create_local_dataframe(
        spark, [(i, b"x" * 20) for i in range(4000)], "conv_id long, path binary"
    )
    boundaries = [
        0,
        *(conv_id for _, conv_id in prefix_trie._sample_splitters(paths_df, 800)),
        4000,
    ]
    assert (
        max(end - start for start, end in zip(boundaries, boundaries[1:], strict=False))
        < 800
    )


@given(st.lists(st.text("ab", max_size=4), min_size=1, max_size=12), st.data())
def test_only_splitter_trie_nodes_span_multiple_shards(words, data):
    keys = sorted(
        (b"".join(letter.encode() * 20 for letter in word), i)
        for i, word in enumerate(words)
    )
    splitter_trie = prefix_trie._SplitterTrie(
        sorted(data.draw(st.sets(st.sampled_from(keys))))
    )
    shards = defaultdict(list)
    for key in keys:
        shards[sum(splitter <= key for splitter in splitter_trie.splitters)].append(
            (None, *key)
        )
    nodes = [
        row[0]
        for shard_id, shard_rows in shards.items()
        for row in prefix_trie._traverse_shard(splitter_trie, shard_id, shard_rows)
    ]
    prefixes = {word[:depth] for word in words for depth in range(len(word) + 1)}
    assert nodes.count(None) + len(set(nodes) - {None}) == len(prefixes)


def test_edge_case_turns_are_sorted_and_nulls_filled(spark, tmp_path):
    long_text = "é" * 300_000
    rows = [
        (1, 5, "b", "x"),
        (1, None, None, "first"),
        (1, 5, "a", None),
        (1, 5, "b", "x"),
        (None, 0, "a", "nobody"),
    ]
    rows += [
        (2, -1, "", "first"),
        (2, 0, "a", ""),
        (3, 0, "a", long_text),
        (4, 9, "a", long_text),
        (5, 0, "a", long_text + "!"),
    ]
    first_conv = [("", "first"), ("a", ""), ("b", "x"), ("b", "x")]
    expected = [
        (1, first_conv),
        (2, first_conv[:2]),
        (3, [("a", long_text)]),
        (4, [("a", long_text)]),
        (5, [("a", long_text + "!")]),
    ]
    assert bag(
        queries.conversation_trie(spark, write_table(tmp_path, rows, "conversations"))
    ) == build_reference_trie(expected)


def test_null_turns_end_at_root_and_empty_table_returns_no_nodes(spark, empty_corpus):
    input_df = create_local_dataframe(
        spark,
        [(2, None), (1, [None, (None, None)]), (None, TURNS)],
        CONVERSATION_SCHEMA,
    )
    assert bag(prefix_trie.build_prefix_trie(input_df)) == build_reference_trie(
        [(2, []), (1, [("", "")] * 2)]
    )
    assert queries.conversation_trie(spark, empty_corpus).collect() == []
