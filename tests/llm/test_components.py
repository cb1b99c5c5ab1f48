"""Connected components of short and long lists of links.  All links are made up."""

import random

import pytest

from casewise.llm import components


def found(spark, links):
    table = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in components.connected_components(table).collect()}


@pytest.mark.parametrize("at_once", [components.LINKS, 20])
def test_every_node_gets_the_smallest_that_it_reaches(spark, monkeypatch, at_once):
    monkeypatch.setattr(components, "LINKS", at_once)
    rng = random.Random(3)
    links = [(rng.randrange(-90, 90), rng.randrange(-90, 90)) for _ in range(80)] + [(2**60 + 1, 2**60), (500, 500)]
    expected = {node: node for link in links if link[0] != link[1] for node in link}
    for _ in links:
        for a, b in links:
            if a != b:
                expected[a] = expected[b] = min(expected[a], expected[b])
    assert found(spark, links) == expected


def test_a_long_path_takes_no_more_jobs_than_one_link(spark):
    def jobs(name, links):
        spark.sparkContext.setJobGroup(name, name)
        try:
            assert set(found(spark, links).values()) == {0}
            return len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)

    assert jobs("path", [(i, i + 1) for i in range(200)]) <= jobs("link", [(0, 1)]) + 2


def test_no_links_give_no_nodes(spark):
    assert found(spark, []) == {}
