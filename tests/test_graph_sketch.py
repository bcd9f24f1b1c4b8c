import random
from collections import Counter

from pyspark.sql import functions as F

from brickyard.operators.graph import connected_components
from brickyard.operators.sketches import heavy_hitter_summary


def test_components_with_one_value_shared_by_a_third_of_items(spark):
    rnd = random.Random(3)
    items = [f"i{n:04d}" for n in range(900)]
    # Made-up edges: a placeholder image on every third item, plus sparse chains and pairs.
    edges = [(it, "placeholder.jpg") for it in items[::3]]
    edges += [(items[n], f"img{n // 2}") for n in range(1, 900, 3)]
    edges += [(items[rnd.randrange(900)], f"extra{rnd.randrange(150)}") for _ in range(300)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for it, v in edges:
        find(it)
        if v in owner:
            a, b = find(owner[v]), find(it)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            owner[v] = it
    want = {it: find(it) for it in parent}
    df = spark.createDataFrame(edges, "item STRING, value STRING")
    got = {r.item: r.component for r in connected_components(df).collect()}
    assert got == want


def test_heavy_hitter_estimates_stay_within_bounds(spark):
    rnd = random.Random(5)
    keys = ["hot"] * 20000 + ["warm"] * 3000 + [f"k{rnd.randrange(5000)}" for _ in range(37000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "link STRING").repartition(16)
    counters = 100
    summary = {r.key: r.estimate for r in heavy_hitter_summary(df, "link", counters).collect()}
    n = summary.pop(None)
    assert n == len(keys)
    exact = Counter(keys)
    for key, est in summary.items():
        assert exact[key] - n / (counters + 1) <= est <= exact[key]
    assert summary["hot"] >= exact["hot"] - n / (counters + 1)
    assert "warm" in summary
