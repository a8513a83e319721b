"""Tests for the conversation prefix trie against a tuple-based reference. All chat turns are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm.prefix_trie import build_prefix_trie
from fleetlens.llm.zfast import ZFastTrie, two_fattest
from tests.llm.corpora import collect_multiset, with_clashing_columns
from tests.samples import make_df

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_trie_nodes(conversations):
    conv_ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])

    def build_node_row(prefix):
        subtree = [node for node in conv_ids_by_prefix if node[: len(prefix)] == prefix]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids_by_prefix[prefix]
            if len(conversations[conv_id]) == len(prefix)
        )
        return (
            conv_ids_by_prefix[prefix][0],
            len(prefix),
            conv_ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(conv_ids_by_prefix[prefix]),
            len(children[prefix]),
            sum(not children[node] for node in subtree),
            sum(
                (len(conv_ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in subtree
                if node
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return Counter(map(build_node_row, conv_ids_by_prefix))


def make_trie(spark, conversations, **options):
    rows = [
        (conv_id, 700 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    conv_ids_df = make_df(
        spark, "conv_id bigint", [(conv_id,) for conv_id in conversations]
    )
    return build_prefix_trie(make_df(spark, SCHEMA, rows[::-1]), conv_ids_df, **options)


def hash_prefixes(text):
    return b"".join(
        hashlib.md5(text[:depth].encode()).digest() for depth in range(len(text) + 1)
    )


@given(st.integers(0, 300), st.integers(1, 300))
def test_two_fattest_returns_number_with_most_trailing_zeros(lower_bound, width):
    assert two_fattest(lower_bound, lower_bound + width) == max(
        range(lower_bound + 1, lower_bound + width + 1), key=lambda n: n & -n
    )


@given(st.text("ab", max_size=5), st.lists(st.text("ab", max_size=24), max_size=30))
def test_exit_depth_equals_longest_common_prefix_length(prefix, suffixes):
    trie, inserted = ZFastTrie(len(prefix)), [prefix]
    for text in (prefix + suffix for suffix in suffixes):
        node, depth = trie.exit_of(hash_prefixes(text))
        assert depth == max(len(commonprefix([text, other])) for other in inserted)
        assert node is trie.root or node.parent.depth < depth <= node.depth
        assert trie.insert(hash_prefixes(text)).depth == len(text)
        inserted.append(text)
    assert len(trie.bottom_up()) <= 2 * len(suffixes)


def test_search_probes_few_handles_in_deep_trie():
    class ProbeCountingDict(dict):
        probes = 0

        def get(self, key):
            self.probes += 1
            return super().get(key)

    trie = ZFastTrie()
    for depth in range(300):
        trie.insert(hash_prefixes("a" * depth + "b"))
    trie._by_handle = handles = ProbeCountingDict(trie._by_handle)
    assert trie.exit_of(hash_prefixes("a" * 277 + "c"))[1] == 277
    assert handles.probes <= 10


@pytest.mark.parametrize("options", [{}, {"batch_size": 6, "layer_turns": 5}])
def test_nodes_match_reference_trie_across_rounds_and_layers(spark, options):
    rng = random.Random(3)
    conversations = {0: [("system", "Be brief.")]}
    turns = [
        ("user", "Hi"),
        ("assistant", "Hi"),
        ("user", "Grüße \N{GRINNING FACE}"),
        ("", ""),
        ("userH", "i"),
    ]
    for conv_id in rng.sample(range(-2000, 5000), 250):
        base_turns = rng.choice(list(conversations.values()))
        prefix_length = rng.choice([len(base_turns), rng.randint(0, len(base_turns))])
        conversations[conv_id] = base_turns[:prefix_length] + rng.choices(
            turns, k=rng.choice([0, 0, 1, 2, 5, 9])
        )
    assert max(map(len, conversations.values())) > 15
    assert collect_multiset(
        make_trie(spark, conversations, **options).nodes()
    ) == reference_trie_nodes(conversations)


def test_duplicate_and_long_conversations_compress_to_few_edges(spark):
    long_conversation = [("user", str(n)) for n in range(700)]
    conversations = dict.fromkeys(range(3000), long_conversation[:3]) | {
        -1: long_conversation,
        5000: long_conversation[:512],
        5001: [],
    }
    trie = make_trie(spark, conversations)
    assert trie.edges.count() == 5
    assert collect_multiset(trie.nodes()) == reference_trie_nodes(conversations)


def test_trie_handles_edge_case_turns(spark):
    rows = [
        (1, 0, "user", "x" * 300_000),
        (1, None, None, "first"),
        *[(1, 1, "assistant", None)] * 2,
        (2, -5, "", "first"),
        (2, 7, "user", "tied"),
        (2, 7, "assistant", "tied"),
        (None, 0, "user", "nobody's"),
    ]
    turns_df = with_clashing_columns(make_df(spark, SCHEMA, rows)).selectExpr(
        "*", "1 AS earlier", "2 AS size"
    )
    expected = {
        1: [
            ("", "first"),
            ("user", "x" * 300_000),
            ("assistant", ""),
            ("assistant", ""),
        ],
        2: [("", "first"), ("assistant", "tied"), ("user", "tied")],
    }
    assert collect_multiset(
        build_prefix_trie(turns_df).nodes()
    ) == reference_trie_nodes(expected)


@pytest.mark.parametrize("conversations", [{}, {4: [], 3: []}])
def test_trie_without_turns_has_at_most_a_root_node(spark, conversations):
    assert collect_multiset(
        make_trie(spark, conversations).nodes()
    ) == reference_trie_nodes(conversations)
