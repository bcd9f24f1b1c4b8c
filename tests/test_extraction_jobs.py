import pandas as pd
import pytest

from brickyard.plans import extraction_jobs as jobs
from brickyard.schemas import MODEL_FIELDS


@pytest.mark.parametrize("compat", [False, True])
def test_records_are_published_by_link_and_failed_cards_set_aside(spark, data_dir, tmp_path, compat):
    saved = jobs.extract_listings(spark, f"{data_dir}/sf0.01", work=str(tmp_path), compat=compat).toPandas()
    sent = spark.read.parquet(f"{tmp_path}/topic").selectExpr("string(key) k", "get_json_object(string(value), '$.link') link").toPandas()
    rejects = spark.read.parquet(f"{tmp_path}/rejects").toPandas()
    assert len(saved) and (sent.k == sent.link).all() and sorted(sent.link) == sorted(saved.link)
    assert len(rejects) and rejects.reject_reason.notna().all()
    position = ["crawl_id", "page_num", "card_pos"]
    assert saved.merge(rejects, on=position).empty
    started = pd.read_parquet(f"{data_dir}/sf0.01/crawls.parquet").set_index("crawl_id").started_at
    assert (saved.snapshot == saved.crawl_id.map(started).dt.strftime("%d-%m-%Y_%H-%M-%S")).all()


def test_unanswered_pages_get_attributes(spark, data_dir):
    out = jobs.attribute_extractor(spark, f"{data_dir}/sf0.01").toPandas()
    assert len(out) and not out.duplicated(["crawl_id", "url", "fetched_at"]).any()
    assert out[MODEL_FIELDS].notna().all(axis=None) and (out.holdout_accuracy > 0.8).all()


def test_crawls_without_records_leave_an_empty_snapshot(spark, data_dir, tmp_path):
    records = spark.createDataFrame([], jobs.merged_records(spark, f"{data_dir}/sf0.01").schema)
    assert jobs.save_crawls(spark, f"{data_dir}/sf0.01", records, str(tmp_path)).count() == 0
    started = pd.read_parquet(f"{data_dir}/sf0.01/crawls.parquet").started_at
    folders = {p.name for p in (tmp_path / "snapshots").glob("snapshot=*")}
    assert len(started) and set(started.dropna().dt.strftime("snapshot=%d-%m-%Y_%H-%M-%S")) <= folders
