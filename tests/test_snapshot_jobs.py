"""Saved snapshots against plain Python: which records the topic received, and the table repaired from both."""

import json
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from brickyard.operators.snapshots import record_digest, snapshot_records, with_sent
from brickyard.plans import snapshot_jobs
from tests.brute import FIELDS, decode, messages, reason


def frozen(record):
    return tuple(tuple(v) if isinstance(v, list) else v for v in (record[f] for f in FIELDS))


def plain(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in (row[f] for f in FIELDS))


def saved_records(sf_dir):
    """``(crawl_id, pos, started_at, saved_at, is_object, record)`` of each array element."""
    started = pd.read_parquet(f"{sf_dir}/crawls.parquet").set_index("crawl_id").started_at
    for row in pd.read_parquet(f"{sf_dir}/crawl_snapshots.parquet").itertuples():
        try:
            elements = json.loads(row.content or "")
        except ValueError:
            continue
        for pos, element in enumerate(elements if isinstance(elements, list) else [], 1):
            yield row.crawl_id, pos, started.get(row.crawl_id), row.saved_at, *decode(json.dumps(element).encode())


def test_read_back_marks_what_the_topic_received(spark, sf_dir):
    sent = [(r.timestamp, frozen(r._asdict())) for r in messages(f"{sf_dir}/listing_messages.parquet").itertuples() if r.reason != "unparseable"]
    want, seen, counts = {}, Counter(), {}
    for crawl, pos, started, saved, is_object, record in saved_records(sf_dir):
        if crawl not in counts:
            counts[crawl] = Counter(r for t, r in sent if started is not None and started <= t <= saved)
        key = frozen(record)
        seen[crawl, key] += 1
        want[crawl, pos] = (*key, is_object and seen[crawl, key] <= counts[crawl][key])
    got = {(r.crawl_id, r.pos): (*plain(r), r.sent) for r in snapshot_jobs.listing_snapshot_read_back(spark, sf_dir).collect()}
    assert got == want and {v[-1] for v in want.values()} == {True, False}


def test_repair_takes_the_latest_of_both_logs_and_changes_nothing_twice(spark, sf_dir, tmp_path):
    versions = {}
    for r in messages(f"{sf_dir}/listing_messages.parquet").itertuples():
        if r.reason is None:
            versions.setdefault(r.link, []).append(((r.timestamp, 1, r.partition, r.offset), frozen(r._asdict())))
    for crawl, pos, started, _, is_object, record in saved_records(sf_dir):
        if started is not None and reason(is_object, record) is None:
            versions.setdefault(record["link"], []).append(((started, 0, crawl, pos), frozen(record)))
    stored = pd.read_parquet(f"{sf_dir}/stored_listings.parquet")
    want = {r["link"]: frozen(r | {"pictures": None if r["pictures"] is None else list(r["pictures"])}) for r in stored.to_dict("records")}
    want |= {link: max(v, key=lambda x: x[0])[1] for link, v in versions.items()}
    want = {k: tuple(v or None if isinstance(v, tuple) else v for v in record) for k, record in want.items()}

    table = snapshot_jobs.repair_table_from_snapshots(spark, sf_dir, work=str(tmp_path / "first"))
    assert {r.link: plain(r) for r in table.collect()} == want and table.count() == len(want)
    again = snapshot_jobs.repair_table_from_snapshots(spark, sf_dir, table, work=str(tmp_path / "second"))
    assert {r.link: plain(r) for r in again.collect()} == want


def test_equal_records_match_messages_one_to_one(spark):
    # Made-up snapshots: a record saved three times, a string that looks like an object, broken files.
    row = '{"link": "a", "price": 5.0}'
    saved = [(1, f'[{row}, {row}, "x", {row}, {{"link": "b"}}]'), (2, "[{"), (3, None), (4, "[]"), (5, f"[{row}]")]
    times = ["timestamp'2024-06-01 10:00:00' AS started_at", "timestamp'2024-06-01 11:00:00' AS saved_at"]
    snapshots = spark.createDataFrame(saved, "crawl_id long, content string").selectExpr("*", *times)
    snapshots = snapshots.withColumn("started_at", F.when(F.col("crawl_id") != 5, F.col("started_at")))
    records = snapshot_records(snapshots)
    digest = records.where("pos = 1 AND crawl_id = 1").select(record_digest().alias("digest"))
    # On both bounds, and just outside.
    at = spark.createDataFrame([("10:00:00",), ("11:00:00",), ("09:59:59",), ("11:00:01",)], "t string")
    received = digest.crossJoin(at).selectExpr("digest", "to_timestamp(concat('2024-06-01 ', t)) AS timestamp")
    got = {(r.crawl_id, r.pos): r.sent for r in with_sent(records, received).collect()}
    assert got == {(1, 1): True, (1, 2): True, (1, 3): False, (1, 4): False, (1, 5): False, (5, 1): False}
    broken = {(r.crawl_id, r.reason) for r in snapshot_jobs.unreadable_snapshots(snapshots).collect()}
    assert broken == {(2, "not_an_array"), (3, "no_content")}
