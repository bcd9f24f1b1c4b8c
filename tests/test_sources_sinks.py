import json
import os
import tempfile

from brickyard.schemas import LISTING_DDL
from brickyard.sinks.snapshot import read_snapshots
from brickyard.sources.pages import read_profiles, scan_pages


def test_scan_raw_html_files(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    for i, html in enumerate(["<html><p>one</p></html>", "<html>\n<p>two\n</p></html>"]):
        with open(os.path.join(folder, f"page{i}.html"), "w", encoding="utf-8") as f:
            f.write(html)
    rows = sorted((os.path.basename(r.url), r.html) for r in scan_pages(spark, folder, "html").collect())
    assert rows == [("page0.html", "<html><p>one</p></html>"), ("page1.html", "<html>\n<p>two\n</p></html>")]


def test_read_raw_profile_files(spark):
    folder = tempfile.mkdtemp(prefix="responses-")
    # Made-up API response for the test.
    body = json.dumps({"results": [{"name": {"first": "Ada", "last": "Byron"}}], "info": {}}, indent=2)
    with open(os.path.join(folder, "r1.json"), "w", encoding="utf-8") as f:
        f.write(body)
    rows = read_profiles(spark, folder, "json").collect()
    assert len(rows) == 1 and rows[0].status == 200 and json.loads(rows[0].body)["results"][0]["name"]["first"] == "Ada"


def test_empty_array_snapshot_reads_as_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="snap-")
    with open(os.path.join(folder, "run.json"), "w", encoding="utf-8") as f:
        f.write("[]")
    with open(os.path.join(folder, "run2.json"), "w", encoding="utf-8") as f:
        f.write(json.dumps([{"link": "a", "price": "£1"}, {"link": "a", "price": "£1"}], ensure_ascii=False))
    df = read_snapshots(spark, folder, LISTING_DDL, arrays=True)
    assert [(r.link, r.price) for r in df.collect()] == [("a", "£1"), ("a", "£1")]
    assert len(df.columns) == 15
