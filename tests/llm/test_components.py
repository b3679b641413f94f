"""Tests comparing distributed connected components with an in-memory graph search."""

import random

from tapefit.functions.literals import create_local_dataframe
from tapefit.llm.components import connected_components
from tests.llm.support import find_connected_components, collect_sorted_tuples


def test_matches_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(100, 200), 100)
    edges = {(node, node + 1) for node in range(70)} | set(zip(shuffled, shuffled[1:]))
    edges |= {(299, node) for node in range(200, 299)}
    edges |= {(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)}
    edges_df = create_local_dataframe(
        spark, [*edges, *edges, (None, 500), (501, 501)], "a int, b int"
    )
    components = find_connected_components(
        range(400), lambda src, dst: edges & {(src, dst), (dst, src)}
    )
    expected = [(node, root) for node, (_, root) in components.items() if node != root]
    assert collect_sorted_tuples(connected_components(edges_df)) == expected
