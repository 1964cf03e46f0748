import random

from pyspark.sql import functions as F

from sessionflow.operators.components import connected_components
from sessionflow.operators.positions import number_in_groups, with_position


def brute_components(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in list(parent)}


def test_randomly_numbered_chain_is_one_component(spark):
    names = list(range(2000))
    random.Random(7).shuffle(names)
    links = spark.createDataFrame(list(zip(names, names[1:])), "x long, y long")
    rows = connected_components(links).collect()
    assert len(rows) == 2000 and {r.component for r in rows} == {0}


def test_random_graph_with_loops_repeats_and_nulls(spark):
    rng = random.Random(3)
    links = [(f"n{rng.randrange(300):03}", f"n{rng.randrange(300):03}") for _ in range(220)]
    links += [("lonely", "lonely"), links[0], links[0][::-1]]
    rows = connected_components(spark.createDataFrame([*links, (None, "n001")], "a string, b string")).collect()
    assert {r.node: r.component for r in rows} == brute_components(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_positions_are_gapless_over_many_ranges(spark):
    df = spark.range(50_000).select((F.col("id") * 7919 % 50_000).alias("v"))
    rows = with_position(df, [F.col("v").desc()]).collect()
    assert all(r.position == 49_999 - r.v for r in rows) and len(rows) == 50_000


def test_numbers_in_a_hot_group(spark):
    df = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, F.col("id") % 5).otherwise(9).alias("g"))
    rows = number_in_groups(df, "g", ["id"], "n", buckets=7).collect()
    for g in range(10):
        own = sorted(r.n for r in rows if r.g == g)
        assert own == list(range(len(own)))
