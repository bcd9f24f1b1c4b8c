import duckdb

from brickyard.plans import crawl_jobs, model_jobs


def run_sql(sf_dir, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return sorted(con.sql(sql).fetchall(), key=repr)


def test_snapshot_names_match_sql(spark, sf_dir):
    want = run_sql(sf_dir, crawl_jobs.SNAPSHOT_NAMES_SQL, ["crawls"])
    got = sorted((tuple(r) for r in crawl_jobs.snapshot_names(spark, sf_dir).collect()), key=repr)
    assert got == want


def test_model_call_daily_stats_match_sql(spark, sf_dir):
    want = run_sql(sf_dir, model_jobs.MODEL_CALL_DAILY_STATS_SQL, ["model_calls"])
    got = sorted((tuple(r) for r in model_jobs.model_call_daily_stats(spark, sf_dir).collect()), key=repr)
    assert got == want


def test_search_page_urls_match_sql(spark, sf_dir):
    want = run_sql(sf_dir, crawl_jobs.SEARCH_PAGE_URLS_SQL, ["crawls"])
    got = sorted((tuple(r) for r in crawl_jobs.search_page_urls(spark, sf_dir).collect()), key=repr)
    assert got == want


def test_latest_detail_pages_match_sql(spark, sf_dir):
    want = [(c, u, f.replace(tzinfo=None), h, n) for c, u, f, h, n in run_sql(sf_dir, crawl_jobs.LATEST_DETAIL_PAGES_SQL, ["detail_pages"])]
    got = sorted((tuple(r) for r in crawl_jobs.latest_detail_pages(spark, sf_dir).collect()), key=repr)
    assert got == sorted(want, key=repr)
