"""Tests for connected components computed across multiple Spark tasks."""

import random

from cohortmill.llm.components import LINKS_SCHEMA, connected_components
from tests.llm.corpus import reference_connected_components
from tests.support import LARGE_DATA_SETTINGS, collect_sorted_rows, settings


def test_resolves_chains_stars_and_cycles_across_tasks(spark):
    rng = random.Random(1)
    chain = rng.sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((599, leaf) for leaf in range(200, 599)),
        (600, 600),
        (601, 602),
        (602, 601),
    ]
    edges += [(rng.randrange(700, 1000), rng.randrange(700, 1000)) for _ in range(150)]
    with settings(spark, LARGE_DATA_SETTINGS):
        actual = collect_sorted_rows(
            connected_components(spark.createDataFrame(edges, LINKS_SCHEMA))
        )
    assert actual == [
        (node, root)
        for node, root in enumerate(reference_connected_components(1000, edges))
        if node != root
    ]
