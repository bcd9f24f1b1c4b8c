from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard.plans import crawl_jobs, listing_topic, model_jobs


def as_rows(df):
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted(map(repr, df.select(*cols).collect()))


def test_days_and_names_do_not_depend_on_the_session_time_zone(spark, sf_dir):
    jobs = [crawl_jobs.snapshot_names, listing_topic.reject_reason_counts, model_jobs.model_call_daily_stats]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = {}
        for tz in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = [as_rows(job(spark, sf_dir)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["America/New_York"] == results["Asia/Kolkata"]
