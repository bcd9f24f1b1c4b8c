import random
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from brickyard.operators.keyed import latest_by_key
from brickyard.operators.sequence import in_ranges, sequence_within_key


def skewed_rows(n=6000, seed=7):
    """Made-up versions where one key holds a third of all rows, spread over many hours."""
    rnd = random.Random(seed)
    start = datetime(2024, 6, 1)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else f"k{rnd.randrange(400)}"
        ts = start + timedelta(seconds=rnd.randrange(200 * 3600))
        price = None if rnd.random() < 0.05 else str(rnd.randrange(5))
        rows.append((key, ts, i, price))
    return rows


def test_neighbours_and_positions_match_a_plain_ordering(spark):
    rows = skewed_rows()
    df = spark.createDataFrame(rows, "link STRING, ts TIMESTAMP, seq BIGINT, price STRING")
    out = sequence_within_key(df, ["link"], ["ts", "seq"], previous=["price"], following=["seq"], position="pos", running=["seq"])
    got = {r.seq: (r.prev_price, r.has_prev, r.next_seq, r.pos, r.sum_seq) for r in out.collect()}

    pdf = pd.DataFrame(rows, columns=["link", "ts", "seq", "price"]).sort_values(["link", "ts", "seq"])
    want = {}
    for _, g in pdf.groupby("link"):
        seqs, prices = list(g.seq), list(g.price)
        for i, s in enumerate(seqs):
            want[s] = (prices[i - 1] if i else None, i > 0, seqs[i + 1] if i + 1 < len(seqs) else None, i + 1, sum(seqs[: i + 1]))
    assert got == want


def test_a_hot_key_within_one_moment_is_spread_over_tasks(spark):
    # Made-up versions of one link, all of the same second.
    start = datetime(2024, 6, 1)
    rows = [("hot" if i % 3 else f"k{i % 50}", start, i) for i in range(9000)]
    df = spark.createDataFrame(rows, "link STRING, ts TIMESTAMP, seq BIGINT").repartition(8)
    shares = in_ranges(df, ["link", "ts", "seq"]).where("link = 'hot'").groupBy("_range").count().collect()
    assert len(shares) >= 4 and max(r["count"] for r in shares) < 3000
    out = sequence_within_key(df, ["link"], ["ts", "seq"], previous=["seq"]).where("link = 'hot'").collect()
    assert all(r.prev_seq == (r.seq - 1 if (r.seq - 1) % 3 else r.seq - 2) for r in out if r.has_prev) and sum(not r.has_prev for r in out) == 1


def test_latest_by_key_on_a_hot_key_combines_before_the_shuffle(spark):
    df = spark.createDataFrame(skewed_rows(), "link STRING, ts TIMESTAMP, seq BIGINT, price STRING")
    out = latest_by_key(df, "link", ["ts", "seq"], ["price"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    # A partial aggregate runs before the exchange, so the hot key sends one row per task.
    assert plan.index("partial_max") > plan.index("Exchange")
    hot = out.where(F.col("link") == "hot").first()
    rows = [r for r in skewed_rows() if r[0] == "hot"]
    best = max(rows, key=lambda r: (r[1], r[2]))
    assert (hot.ts, hot.seq, hot.price) == (best[1], best[2], best[3])
