import random

import pytest

from msgflow.llm.components import EDGE_SCHEMA, connected_components
from tests.llm.corpora import table


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("links_per_task", [30, 10_000])
def test_labels_long_path_and_star_centered_on_max_node(
    spark, tmp_path, links_per_task
):
    path = random.Random(1).sample(range(-40, 40), 80)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 160)),
        (500, 501),
    ]
    edges_df = table(spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA)

    actual = connected_components(edges_df, str(tmp_path), links_per_task).collect()

    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
