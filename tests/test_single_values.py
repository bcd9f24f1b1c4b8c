from pyspark.sql import functions as F

from brickyard.functions.text import price_value, snapshot_name


def test_a_price_beyond_64_bits_is_null(spark):
    rows = spark.createDataFrame([("£1,250,000",), ("£" + "9" * 30,), ("POA",), (None,)], "p string")
    assert [r[0] for r in rows.select(price_value(F.col("p"))).collect()] == [1250000, None, None, None]


def test_snapshot_names_ignore_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = spark.sql("SELECT timestamp_seconds(1710037800) AS t UNION ALL SELECT NULL")  # 02:30 UTC on the day that clocks change
        assert [r[0] for r in at.select(snapshot_name(F.col("t"))).collect()] == ["10-03-2024_02-30-00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
