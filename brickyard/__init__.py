"""brickyard: Spark jobs that turn a property-listing crawl into clean, keyed tables.

The library reads stored search and detail pages, language-model replies, a
listing message topic and raw user-profile responses, and expresses every step
(extraction, decoding, rejection, latest-record-per-key, history, statistics,
streaming upserts) as DataFrame and Structured Streaming operators.
"""

__all__ = ["schemas"]
