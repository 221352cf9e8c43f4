import random
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from faultsieve.llm.components import connected_components, union_components
from faultsieve.sources.storage import create_local_dataframe
from tests.llm.corpus import compute_reference_components


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=15),
        max_size=4,
    )
)
def test_incremental_union_matches_flood_fill(batches):
    roots = np.arange(30)
    for edges in batches:
        roots = union_components(roots, *np.array(edges, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == compute_reference_components(
        range(30), [edge for edges in batches for edge in edges]
    )


def assert_components_match_reference(spark, edges, **kwargs):
    roots = compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(
        create_local_dataframe(spark, edges, "one long, other long"), **kwargs
    )
    assert sorted(result_df.collect()) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_deduplicates_edges_found_by_multiple_partitions(spark):
    assert_components_match_reference(spark, list(combinations(range(12), 2)))


def test_chains_stars_and_random_edges_match_reference(spark):
    rng = random.Random(1)
    edges = [
        *((node, node + 1) for node in range(-30, 30)),
        *((1000, node) for node in range(1001, 1400)),
        *((node, 2999) for node in range(2600, 2999)),
        *((rng.randrange(5000, 5600), rng.randrange(5000, 5600)) for _ in range(350)),
        *[(2**63 - 1, -(2**63)), (-(2**63), 2**63 - 1), (9000, 9000)],
    ]
    assert_components_match_reference(spark, edges, links_per_part=100)
