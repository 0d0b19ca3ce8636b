import random
from itertools import pairwise

import pytest

from ferrybook.operators.components import connected_components
from tests.support import row_multiset, collect_rows


@pytest.mark.parametrize("edges_per_chunk", [1_000, 50])
def test_matches_reference_label_propagation_on_chains_stars_and_cycles(
    frame, monkeypatch, edges_per_chunk
):
    monkeypatch.setattr(
        "ferrybook.operators.components.EDGES_PER_CHUNK", edges_per_chunk
    )
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 500)
    edges = [*pairwise(nodes[:200]), *[(nodes[200], node) for node in nodes[200:300]]]
    edges += [tuple(rng.choices(nodes[300:], k=2)) for _ in range(120)]

    component_ids = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unconverged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )

    components_df = connected_components(
        frame("a bigint, b bigint", *edges, (nodes[0], None))
    )
    assert collect_rows(components_df) == row_multiset(
        *[pair for pair in component_ids.items() if pair[0] != pair[1]]
    )


def test_empty_edge_list_returns_no_components(frame):
    assert connected_components(frame("a bigint, b bigint")).isEmpty()
