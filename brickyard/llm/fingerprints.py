"""Document fingerprints: a bottom-k sketch of word-shingle hashes, in DataFrame functions only.

A sketch keeps the ``k`` smallest distinct hashes of a text's five-word
shingles (a text of fewer words is one shingle, a text without words has an
empty sketch). Sketches of parts merge into the sketch of the whole, and two
sketches estimate resemblance, containment and the number of distinct shingles.

Null texts count as empty. Equal texts always get equal sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 128
SHINGLE_WORDS = 5


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _lowest(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def sketch(text: Column, k: int = K, width: int = SHINGLE_WORDS) -> Column:
    """The ``k`` smallest distinct shingle hashes of a text, ascending."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def shingles(hashed: Column) -> Column:
        last = F.greatest(F.size(hashed) - width, F.lit(0))
        return F.when(F.size(hashed) == 0, F.array().cast("array<bigint>")).when(
            F.size(hashed) < width, F.array(F.xxhash64(F.array_join(F.transform(hashed, lambda h: h.cast("string")), " ")))
        ).otherwise(F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashed, i + j) for j in range(width)])))

    return _lowest(_let(F.transform(words, lambda w: F.xxhash64(w)), shingles), k)


def merged(left: Column, right: Column, k: int = K) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_by_key(sketches: DataFrame, key: str, sketch_col: str, k: int = K) -> DataFrame:
    """One sketch per key over any number of parts; ``(key, sketch)``.

    Hashes are ranked, not gathered: ranks beyond ``k`` are cut before the
    shuffle, so a key with very many parts sends ``k`` rows from each task.
    """
    hashes = sketches.select(F.col(key).alias("key"), F.explode(sketch_col).alias("hash"))
    rank = F.dense_rank().over(Window.partitionBy("key").orderBy("hash"))
    low = hashes.withColumn("rank", rank).where(F.col("rank") <= k)
    return low.groupBy("key").agg(F.sort_array(F.collect_set("hash")).alias("sketch")).withColumnRenamed("key", key)


def resemblance(left: Column, right: Column, k: int = K) -> Column:
    """Estimated share of common shingles in the union, 0 to 1; 1 for two empty sketches."""
    both = _let(merged(left, right, k), lambda low: F.size(F.array_intersect(low, F.array_intersect(left, right))) / F.size(low))
    return F.when((F.size(left) == 0) & (F.size(right) == 0), F.lit(1.0)).otherwise(both)


def distinct_shingles(of: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    share = (F.element_at(of, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(of) < k, F.size(of).cast("double")).otherwise((k - 1) / share)


def containment(part: Column, whole: Column, k: int = K) -> Column:
    """Estimated share of ``part``'s shingles that ``whole`` also has."""
    j = resemblance(part, whole, k)
    common = j / (1 + j) * (distinct_shingles(part, k) + distinct_shingles(whole, k))
    return F.when(F.size(part) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(part, k)))


def as_text(of: Column) -> Column:
    """A sketch as text: 16 hex digits a hash, ascending."""
    return F.array_join(F.transform(of, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def _range_of(value: Column, bounds: list) -> Column:
    """Index of the range between sorted ``bounds`` that holds ``value``, by halving."""

    def halve(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        mid = (low + high) // 2
        return F.when(value <= bounds[mid], halve(low, mid)).otherwise(halve(mid + 1, high))

    return halve(0, len(bounds))


def with_next_document(docs: DataFrame, carried: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row that follows in descending ``doc_id``; the last row is followed by the first.

    Rows are dealt out by ranges of ``doc_id``, one range a shuffle
    partition, so no task sorts the whole table. The few first rows of each
    range join back for the row before them. Equal ids follow each other by text.
    """
    spark = docs.sparkSession
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 20 * ranges)).first()[0] or []
    ranged = docs.withColumn("range", F.coalesce(_range_of(F.col("doc_id"), sorted(set(found))), F.lit(-1)))
    tie = F.xxhash64("text")
    tops = {r[0]: r[1] for r in ranged.groupBy("range").agg(F.max("doc_id")).collect()}

    order = sorted(tops, reverse=True)  # descending ids, nulls last
    follows = spark.createDataFrame([(order[i - 1], r, tops[r]) for i, r in enumerate(order)], "range int, after int, top bigint")
    firsts = (
        ranged.join(F.broadcast(follows.select(F.col("after").alias("of"), "top")), (F.col("range") == F.col("of")) & F.col("doc_id").eqNullSafe(F.col("top")))
        .groupBy("range")
        .agg(F.max_by(F.struct(*carried), tie).alias("edge"))
        .withColumnRenamed("range", "after")
        .join(F.broadcast(follows.select("range", "after")), "after")
        .select("range", "edge")
    )
    ahead = F.lead(F.struct(*carried)).over(Window.partitionBy("range").orderBy(F.desc("doc_id"), tie.desc()))
    joined = ranged.withColumn("ahead", ahead).join(firsts.hint("merge"), "range")
    following = F.coalesce(F.col("ahead"), F.col("edge"))
    return joined.select(*docs.columns, *[following[c].alias(f"next_{c}") for c in carried])


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's sketch, beside that of the same text with its last third replaced by the start of the next document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_document(docs.withColumn("sketch", sketch(F.col("text"))), ["text", "sketch"])
    n = F.char_length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - cut), F.substring(F.col("next_text"), F.lit(1), cut))
    return (
        pairs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "sketch", "next_sketch")
        .withColumn("edited_sketch", sketch(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            as_text(F.col("sketch")).alias("fingerprint"),
            as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
            resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
            distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
        )
    )
