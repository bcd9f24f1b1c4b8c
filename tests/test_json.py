import pytest
from pyspark.sql import functions as F

from brickyard.functions.json import array_elements
from brickyard.operators.messages import decode_listings

# Payloads made up for the test: what is wrong with them, and the link, price and pictures they give.
UNPARSEABLE = [
    b'{"link":"a"}] junk', b'{"link":"a"}]', b'{"link":"a"},{"link":"b"}', b'{"link":"a"} x', b"{'link':'a'}", b'{"link":"a","price":NaN}',
    b'{"link":"a","price":-Infinity}', b'{"link":"a","price":01}', b'{1:2,"link":"a"}', b'{"link":"a\xff"}', b"[]", b"null", b"5", b"", None,
]
DECODED = {
    b'{"link":["x"]}': ("missing_link", None, None, None),
    b'{"link":{"a":1,"a":2}}': ("missing_link", None, None, None),
    b'{"link":"a","price":450000.00}': (None, "a", "450000.00", None),
    b'{"link":"a","price":1e3,"pictures":[]} ': (None, "a", "1e3", []),
    b'{"link":7,"price":true,"pictures":["p -1",2,false]}': (None, "7", "true", ["p -1", "2", "false"]),
    b'{"link":"a","price":0.1234567890123456789012345678901234567890123}': (None, "a", "0.1234567890123456789012345678901234567890123", None),
    b'{"link":"a","pictures":[["x"]]}': (None, "a", None, None),
    b'{"link":"a","pictures":["x",null]}': ("null_picture", "a", None, ["x", None]),
    b'{"link":"b","link":"a \\" 5"}': (None, 'a " 5', None, None),
    b'{"link":"' + b"a\\n" * 1_000_000 + b'"}': (None, "a\n" * 1_000_000, None, None),
}


def test_only_one_strict_object_is_a_message(spark):
    payloads = [*UNPARSEABLE, *DECODED]
    df = spark.createDataFrame([(i, p and bytearray(p)) for i, p in enumerate(payloads)], "i int, value binary")
    got = {r.i: tuple(r)[1:] for r in decode_listings(df, ["i"], ["link", "price", "pictures"]).select("i", "reject_reason", "link", "price", "pictures").collect()}
    want = [("unparseable", None, None, None)] * len(UNPARSEABLE) + list(DECODED.values())
    assert got == dict(enumerate(want))


def test_array_elements_keep_positions_and_repeated_keys(spark):
    cases = {
        r'[{"link":"a\"b\\","price":1.50,"x":[1,true,null]}, "x", "{\"link\": \"s\"}", 5, null, [1], {"a":"~q"}, {}]': [
            r'{"link":"a\"b\\","price":"1.50","x":["1","true",null]}', None, None, None, None, None, '{"a":"~q"}', "{}"],
        '[{"link":"a","link":"b"}]': ['{"link":"a","link":"b"}'],
        "[]": [], " [ ] ": [],
        '{"a":1}': None, "[1,2": None, "[1] x": None, '[1],["q"]': None, "": None, "['a']": None, "[1,]": None, "5": None,
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string").select("t", array_elements(F.col("t")).alias("e")).collect()
    assert {r.t: r.e for r in rows} == cases


def profile_body(**changed):
    """A made-up response with one profile."""
    person = {
        "name": '{"first":"Ann","last":"Lee"}', "gender": '"f"', "email": '"a@x.example"', "phone": '"1"',
        "location": '{"street":{"number":5,"name":"Row"},"city":"C","state":"S","country":"K","postcode":12.50}',
        "login": '{"username":"ann"}', "dob": '{"date":"d"}', "registered": '{"date":"r"}', "picture": '{"medium":"~p"}',
    }
    return '{"results":[{' + ",".join(f'"{k}":{v}' for k, v in (person | changed).items()) + "}]}"
