import json

from pyspark.sql import functions as F

from brickyard.operators.messages import accepted, decode_listings


def envelopes(spark, values):
    rows = [(None if v is None else v.encode("utf-8"), "t", 0, i) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value BINARY, topic STRING, partition INT, offset BIGINT")
    return df.withColumn("timestamp", F.current_timestamp())


def test_listing_payload_edge_cases(spark):
    # Made-up payloads for the test, one per rule.
    values = [
        '{"link":"a","bedrooms":2,"x":1}',
        '{"link":"a","pictures":"x","bedrooms":"3"}',
        "nope",
        "",
        "null",
        "{}",
        '[{"link":"a"}]',
        '{"Link":"a"}',
        "{'link':'a'}",
        '{"link":"a"} trailing',
        '{"link":"a","pictures":["x",null]}',
        '{"link":"a","pictures":[]}',
        '{"link":"\\u00a3","price":"£1"}',
        '{"link":""}',
        None,
    ]
    got = decode_listings(envelopes(spark, values)).orderBy("offset").collect()
    reasons = [r.reject_reason for r in got]
    assert reasons == [
        None, None, "unparseable", "unparseable", "unparseable", "missing_link", "unparseable", "missing_link",
        "unparseable", "unparseable", "null_picture", None, None, "missing_link", "unparseable",
    ]
    assert got[0].bedrooms == "2" and got[1].pictures is None and got[1].bedrooms == "3"
    assert got[11].pictures == [] and got[12].link == "£" and got[12].price == "£1"
    kept = {r.offset: r for r in accepted(decode_listings(envelopes(spark, values))).collect()}
    assert kept[11].pictures is None


def profile(**overrides):
    """A made-up random-user profile for the test."""
    p = {
        "name": {"first": "Åsa", "last": "Lind"}, "gender": "female",
        "location": {"street": {"number": 12, "name": "Elm Road"}, "city": "Leeds", "state": "Yorkshire",
                     "country": "United Kingdom", "postcode": 1234},
        "email": "a@mail.example", "login": {"username": "asa1"}, "dob": {"date": "1990-01-01"},
        "phone": "1", "registered": {"date": "2020-01-01"}, "picture": {"medium": "p.jpg"},
    }
    p.update(overrides)
    return p
