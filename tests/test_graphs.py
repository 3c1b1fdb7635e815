import random

import pytest

from loadbay.frames import create_local_df
from loadbay.operators.graphs import connected_components, trace_to_roots
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(3)
    chain = rng.sample(range(-200, 200), 120)
    edges = list(zip(chain, chain[1:]))
    edges += [(2**62, n) for n in range(300, 340)] + [(999, 999), (300, 2**62)]
    edges += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]

    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint")),
        expected,
    )


def test_connected_components_returns_no_rows_without_edges(spark):
    assert (
        connected_components(create_local_df(spark, [], "a bigint, b bigint")).count()
        == 0
    )


def test_trace_to_roots_matches_reference_traversal(spark):
    rng = random.Random(4)
    parents = {n: n - 1 for n in range(150)}
    parents |= {n: rng.choice([None, *range(140, 260)]) for n in range(150, 260)}
    parents |= {300: 300, 301: 302, 302: 303, 303: 301, 304: 303}

    def walk_to_root(node):
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return node, None, None, None
            path.append(parents[path[-1]])
        return node, path[-1], len(path) - 1, 3 * sum(path[1:])

    nodes = [(node, parent, 3 * node) for node, parent in parents.items()]
    roots_df = trace_to_roots(
        create_local_df(spark, nodes, "node bigint, parent bigint, weight bigint")
    )
    assert_same_rows(roots_df, [walk_to_root(node) for node in parents])
