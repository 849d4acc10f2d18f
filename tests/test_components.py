"""Connected components against hand-made graphs."""

import random

from pipewatch.operators.components import connected_components


def components(spark, links):
    df = spark.createDataFrame(links, "a long, b long")
    return {r.node: r.component for r in connected_components(df).collect()}


def test_long_chain_in_shuffled_order(spark):
    ids = list(range(400))
    random.Random(3).shuffle(ids)
    got = components(spark, list(zip(ids, ids[1:])))
    assert got == {i: 0 for i in range(400)}


def test_stars_loops_repeats_and_nulls(spark):
    links = [(5, 9), (9, 5), (9, 7), (2, 2), (3, None), (None, None), (11, 10), (10, 11), (5, 5)]
    assert components(spark, links) == {5: 5, 9: 5, 7: 5, 2: 2, 10: 10, 11: 10}


def test_no_links(spark):
    assert components(spark, []) == {}


def test_rounds_do_not_inflate_size_estimates(spark):
    """A chain whose links come with a large size estimate, as joins leave it."""
    links = spark.createDataFrame([(i, i + 1) for i in range(150)], "a long, b long").checkpoint()
    for _ in range(4):
        links = links.join(links.select("a"), "a").checkpoint()
    found = connected_components(links)
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(151)}
    bits = lambda df: int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()).bit_length()
    assert bits(found) < 2 * bits(links)
