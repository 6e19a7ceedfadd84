"""Tests for connected components by sharded edge contraction, against a set-merging reference."""

import random

from quotemill.llm.linking import find_connected_components
from tests.llm.texts import reference_connected_components
from tests.rows import make_df


def test_connects_chains_and_hub_across_shards():
    rng = random.Random(0)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(200)]
    edges += [(-7, spoke) for spoke in range(380, 500)]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = find_connected_components(
        make_df("left long, right long", edges), shard_links=40
    )
    assert dict(actual_df.collect()) == {
        node: root for node, root in components.items() if node != root
    }
