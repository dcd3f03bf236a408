"""Test transitive closures against plain Python on graphs too deep for a fixed iteration count."""

from __future__ import annotations

from collections import defaultdict
from random import Random

from musterbook.operators.graphs import connected_components, follow_renames
from tests.builders import make_df
from tests.compare import collect_sorted_rows


def test_follow_renames_resolves_long_chains_and_detects_cycles(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(70)]
    cycle = [(f"r{n}", f"r{(n + 1) % 16}") for n in range(16)] + [("tail", "r3")]
    self_loop = [("self", "self"), ("to_self", "self")]
    closure_df = follow_renames(
        make_df(spark, "old_code new_code", chain + cycle + self_loop)
    )
    expected = [(f"c{n}", "c70", 70 - n, False) for n in range(70)]
    expected += [(code, None, None, True) for code, _ in cycle]
    expected += [("self", "self", 0, False), ("to_self", "self", 1, False)]
    assert collect_sorted_rows(closure_df) == sorted(expected)


def test_connected_components_on_long_path_star_and_sparse_random_graph(spark):
    rng = Random(0)
    edges = [(f"p{n:03}", f"p{n + 1:03}") for n in range(200)] + [
        ("hub", f"s{n}") for n in range(200)
    ]
    edges += [
        (f"x{rng.randrange(300)}", f"x{rng.randrange(300)}") for _ in range(160)
    ] + [("alone", "alone")]

    expected: dict[str, frozenset] = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected.update(dict.fromkeys(merged, merged))

    actual = defaultdict(list)
    for node, component in connected_components(make_df(spark, "a b", edges)).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
    assert all(label in members for label, members in actual.items())
