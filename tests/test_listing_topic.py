import math

import pandas as pd
import pytest

from brickyard.plans import listing_topic as topic
from tests import brute


@pytest.fixture(scope="module")
def msgs(sf_dir):
    return brute.messages(f"{sf_dir}/listing_messages.parquet")


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        return v.tolist()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(pdf, cols):
    return sorted((tuple(norm(r[c]) for c in cols) for _, r in pdf.iterrows()), key=repr)


def spark_rows(df, cols):
    return sorted((tuple(norm(getattr(r, c)) for c in cols) for r in df.select(*cols).collect()), key=repr)


def test_decode_matches_python_json(spark, sf_dir, msgs):
    cols = ["topic", "partition", "offset", *brute.FIELDS]
    assert spark_rows(topic.decode_listing_messages(spark, sf_dir), cols) == rows(msgs, cols)


def test_rejects_and_accepted_partition_all_messages(spark, sf_dir, msgs):
    got = topic.listing_rejects(spark, sf_dir)
    want = msgs[msgs.reason.notna()].rename(columns={"reason": "reason"})
    assert spark_rows(got, ["partition", "offset", "reason"]) == rows(want, ["partition", "offset", "reason"])
    assert got.count() + len(brute.accepted(msgs)) == len(msgs)


def test_current_listings(spark, sf_dir, msgs):
    cols = [*brute.FIELDS, "partition", "offset"]
    assert spark_rows(topic.current_listings(spark, sf_dir), cols) == rows(brute.current(msgs), cols)


def test_top_republished_links(spark, sf_dir, msgs):
    counts = brute.accepted(msgs).groupby("link").size().reset_index(name="messages")
    counts = counts.sort_values(["messages", "link"], ascending=[False, True]).head(10)
    got = [(r.link, r.messages) for r in topic.top_republished_links(spark, sf_dir).orderBy("rank").collect()]
    assert got == list(zip(counts.link, counts.messages))


def test_version_counts(spark, sf_dir, msgs):
    acc = brute.accepted(msgs)
    want = acc.groupby("link").agg(messages=("offset", "size"), distinct_values=("value", "nunique")).reset_index()
    assert spark_rows(topic.listing_version_counts(spark, sf_dir), ["link", "messages", "distinct_values"]) == rows(
        want, ["link", "messages", "distinct_values"]
    )


def test_late_messages(spark, sf_dir, msgs):
    want = []
    for (_, _), g in msgs.sort_values("offset").groupby(["topic", "partition"]):
        newest = None
        for r in g.itertuples():
            if newest is not None and newest > r.timestamp:
                want.append((r.partition, r.offset, round((newest - r.timestamp).total_seconds(), 6)))
            newest = r.timestamp if newest is None else max(newest, r.timestamp)
    got = [(r.partition, r.offset, round(r.lateness_seconds, 6)) for r in topic.late_messages(spark, sf_dir).collect()]
    assert sorted(got) == sorted(want)


def test_price_history_and_field_changes(spark, sf_dir, msgs):
    price_rows, change_rows, versions = [], [], []
    for link, g in brute.accepted(msgs).groupby("link"):
        prev = None
        n = 0
        for r in g.itertuples():
            cur = {f: getattr(r, f) for f in brute.FIELDS}
            if prev is None or prev["price"] != cur["price"]:
                price_rows.append((link, r.offset, None if prev is None else prev["price"], cur["price"]))
            if prev is not None:
                diff = [f for f in brute.FIELDS if prev[f] != cur[f]]
                if diff:
                    change_rows.append((link, r.offset, tuple(diff)))
            if prev is None or any(prev[f] != cur[f] for f in brute.FIELDS):
                n += 1
                versions.append((link, n, cur["price"]))
            prev = cur
    got = [(r.link, r.offset, r.old_price, r.new_price) for r in topic.listing_price_history(spark, sf_dir).collect()]
    assert sorted(got, key=repr) == sorted(price_rows, key=repr)
    got = [(r.link, r.offset, tuple(r.changed)) for r in topic.listing_field_changes(spark, sf_dir).collect()]
    assert sorted(got, key=repr) == sorted(change_rows, key=repr)
    got = [(r.link, r.version, r.price) for r in topic.listing_history(spark, sf_dir).collect()]
    assert sorted(got, key=repr) == sorted(versions, key=repr)


def test_history_valid_ranges_chain(spark, sf_dir):
    hist = topic.listing_history(spark, sf_dir).toPandas().sort_values(["link", "version"])
    for _, g in hist.groupby("link"):
        assert list(g.version) == list(range(1, len(g) + 1))
        assert list(g.valid_to.iloc[:-1]) == list(g.valid_from.iloc[1:])
        assert pd.isna(g.valid_to.iloc[-1])


def test_repeated_payloads(spark, sf_dir, msgs):
    nonempty = msgs[msgs.value.map(lambda v: bool(v))]
    sizes = nonempty.groupby("value").size()
    want = sorted(int(n) for n in sizes[sizes >= 2])
    got = sorted(r.copies for r in topic.repeated_payloads(spark, sf_dir).collect())
    assert got == want


def test_as_of_after_everything_equals_current(spark, sf_dir):
    from datetime import datetime, timezone

    late = topic.listings_as_of(spark, sf_dir, datetime(2100, 1, 1, tzinfo=timezone.utc))
    assert late.exceptAll(topic.current_listings(spark, sf_dir)).count() == 0
    assert late.count() == topic.current_listings(spark, sf_dir).count()


def test_completeness_counts_sum_to_listings(spark, sf_dir, msgs):
    cur = brute.current(msgs)
    got = {r.field: (r.filled, r.empty, r.missing) for r in topic.attribute_completeness(spark, sf_dir).collect()}
    for f in brute.FIELDS:
        col = cur[f]
        missing = int(col.isna().sum())
        empty = 0 if f == "pictures" else int((col == "").sum())
        assert got[f] == (len(cur) - missing - empty, empty, missing)


def test_days_on_market(spark, sf_dir, msgs):
    import re

    price = re.compile(r"^£([0-9]{1,3}(,[0-9]{3})*|[0-9]+)$")
    value = lambda p: int(p[1:].replace(",", "")) if p is not None and price.match(p) else None
    want = {}
    for link, g in brute.accepted(msgs).groupby("link"):
        first, last = g.iloc[0], g.iloc[-1]
        a, b = value(first.price), value(last.price)
        days = (last.timestamp - first.timestamp).total_seconds() / 86400
        want[link] = (round(days, 6), first.price, last.price, a is not None and b is not None and b < a)
    got = {
        r.link: (round(r.days_listed, 6), r.first_price, r.current_price, r.reduced)
        for r in topic.days_on_market(spark, sf_dir).collect()
    }
    assert got == want


def utc_date(ts):
    return pd.Timestamp(ts).tz_convert("UTC").date() if pd.Timestamp(ts).tzinfo else pd.Timestamp(ts).date()
