import pandas as pd

from brickyard.plans import crawl_jobs as C


def test_cards_are_numbered_and_linked(spark, sf_dir):
    cards = C.extract_cards(spark, sf_dir).toPandas()
    for _, g in cards.groupby(["crawl_id", "page_num"]):
        assert sorted(g.card_pos) == list(range(1, len(g) + 1))
    with_href = cards[cards.href.notna()]
    assert (with_href.link == "https://www.homes.example" + with_href.href).all()
    assert cards[cards.href.isna()].link.isna().all()


def test_page_cut_keeps_a_prefix_and_coverage_agrees(spark, sf_dir):
    pages = pd.read_parquet(f"{sf_dir}/search_pages.parquet").drop_duplicates(["crawl_id", "page_num"])
    kept = C.cut_at_last_page(spark, sf_dir).toPandas()
    for crawl, g in kept.groupby("crawl_id"):
        stored = sorted(pages[pages.crawl_id == crawl].page_num)
        assert sorted(g.page_num) == stored[: len(g)]
    kept_cards = C.kept_cards(spark, sf_dir).toPandas()
    cov = {r.crawl_id: r for r in C.crawl_coverage(spark, sf_dir).collect()}
    details = pd.read_parquet(f"{sf_dir}/detail_pages.parquet")
    for crawl, r in cov.items():
        assert r.pages == (pages.crawl_id == crawl).sum()
        assert r.kept_pages == (kept.crawl_id == crawl).sum()
        mine = kept_cards[kept_cards.crawl_id == crawl]
        assert r.cards == len(mine)
        assert r.links == mine.link.dropna().nunique()
        assert r.detail_urls == details[details.crawl_id == crawl].url.nunique()


def test_attach_status_matches_current_pages(spark, sf_dir):
    att = C.attach_detail_pages(spark, sf_dir).toPandas()
    latest = C.latest_detail_pages(spark, sf_dir).toPandas()
    current = {(r.crawl_id, r.url): r for r in latest.itertuples()}
    for r in att.itertuples():
        page = current.get((r.crawl_id, r.link)) if r.link is not None else None
        if r.link is None:
            assert r.status == "no_link"
        elif page is None:
            assert r.status == "no_page" and pd.isna(r.fetched_at)
        else:
            assert r.status == ("unreadable" if page.html is None else "ok")
            assert r.fetched_at == page.fetched_at


def test_latest_detail_page_rule(spark, sf_dir):
    raw = pd.read_parquet(f"{sf_dir}/detail_pages.parquet")
    got = {(r.crawl_id, r.url): (r.fetched_at, r.html, r.fetches) for r in C.latest_detail_pages(spark, sf_dir).collect()}
    for (crawl, url), g in raw.groupby(["crawl_id", "url"]):
        distinct = g.drop_duplicates(["fetched_at", "html"])
        top = distinct[distinct.fetched_at == distinct.fetched_at.max()]
        htmls = [h for h in top.html if h is not None]
        want_html = max(htmls, key=lambda h: h.encode("utf-8")) if htmls else None
        fetched, html, fetches = got[(crawl, url)]
        assert html == want_html and fetches == len(distinct)


def test_first_error_cut_keeps_cards_before_the_first_failure(spark, sf_dir):
    failures = C.card_failures(spark, sf_dir).select("crawl_id", "page_num", "card_pos", "failed").toPandas()
    kept = {(r.crawl_id, r.page_num, r.card_pos) for r in C.cut_at_first_error(spark, sf_dir).collect()}
    for (crawl, page), g in failures.groupby(["crawl_id", "page_num"]):
        g = g.sort_values("card_pos")
        first = g[g.failed].card_pos.min() if g.failed.any() else None
        for pos in g.card_pos:
            assert ((crawl, page, pos) in kept) == (first is None or pos < first)
