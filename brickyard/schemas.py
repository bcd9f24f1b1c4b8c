"""Record schemas shared by every job.

All listing attributes stay text: prices such as "£450,000" and counts such
as "2" are kept exactly as published.
"""

from pyspark.sql import types as T

# The 15 listing fields, in the column order of the keyed listing table.
LISTING_FIELDS = [
    "price",
    "title",
    "link",
    "pictures",
    "floor_plan",
    "address",
    "bedrooms",
    "bathrooms",
    "receptions",
    "epc_rating",
    "tenure",
    "time_remaining_on_lease",
    "service_charge",
    "council_tax_band",
    "ground_rent",
]

# The 11 attributes the extraction model is asked for, in prompt order.
MODEL_FIELDS = [
    "price",
    "address",
    "bedrooms",
    "bathrooms",
    "receptions",
    "epc_rating",
    "tenure",
    "time_remaining_on_lease",
    "service_charge",
    "council_tax_band",
    "ground_rent",
]

# Labels of the key-details list on a detail page and the attribute each fills.
DETAIL_LABELS = {
    "Price": "price",
    "Address": "address",
    "Bedrooms": "bedrooms",
    "Bathrooms": "bathrooms",
    "Receptions": "receptions",
    "EPC rating": "epc_rating",
    "Tenure": "tenure",
    "Time remaining on lease": "time_remaining_on_lease",
    "Service charge": "service_charge",
    "Council tax band": "council_tax_band",
    "Ground rent": "ground_rent",
}

# The flat profile record, in output order.
PROFILE_FIELDS = [
    "first_name",
    "last_name",
    "gender",
    "address",
    "postcode",
    "email",
    "username",
    "dob",
    "phone",
    "registered_date",
    "picture",
]

LISTING_SCHEMA = T.StructType(
    [
        T.StructField(f, T.ArrayType(T.StringType()) if f == "pictures" else T.StringType())
        for f in LISTING_FIELDS
    ]
)

LISTING_DDL = ", ".join(
    f"{f} {'ARRAY<STRING>' if f == 'pictures' else 'STRING'}" for f in LISTING_FIELDS
)

# Columns of a message topic, as a Kafka source yields them and as exported topic files store them.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Version order of listing messages: producer time, then position in the topic.
MESSAGE_ORDER = ["timestamp", "partition", "offset"]

# Envelope of a model reply, limited to the paths that are read.
MODEL_REPLY_ENVELOPE_DDL = (
    "candidates ARRAY<STRUCT<content: STRUCT<parts: ARRAY<STRUCT<text: STRING>>>>>, "
    "usageMetadata STRUCT<promptTokenCount: STRING, candidatesTokenCount: STRING>"
)

MODEL_REPLY_DDL = ", ".join(f"{f} STRING" for f in MODEL_FIELDS)

TABLE_SCHEMAS = {
    "crawls": "crawl_id BIGINT, location STRING, slug STRING, max_pages INT, "
    "sort_order STRING, started_at TIMESTAMP",
    "search_pages": "crawl_id BIGINT, page_num INT, url STRING, html STRING",
    "detail_pages": "crawl_id BIGINT, url STRING, html STRING, fetched_at TIMESTAMP",
    "model_calls": "call_id BIGINT, crawl_id BIGINT, url STRING, page_fetched_at TIMESTAMP, "
    "attempt INT, status INT, body STRING, called_at TIMESTAMP",
    "listing_messages": "key BINARY, value BINARY, topic STRING, partition INT, "
    "offset BIGINT, timestamp TIMESTAMP, timestampType INT",
    "stored_listings": LISTING_DDL,
    "profile_responses": "response_id BIGINT, fetched_at TIMESTAMP, status INT, body STRING",
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
    "value DOUBLE, props STRING",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, "
    "o_totalprice DOUBLE, o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING",
}
