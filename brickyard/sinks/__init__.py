"""Writers: topics, the keyed listing table, and per-crawl JSON snapshots."""
