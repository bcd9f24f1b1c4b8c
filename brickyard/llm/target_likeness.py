"""Quality rules: keep documents that read like trusted text, in DataFrame functions only.

Words and pairs of neighbouring words are hashed into :data:`BUCKETS` buckets.
Two multinomials over the buckets are learned: one from trusted texts, one from
the whole raw corpus. A document scores the mean log-likelihood ratio of the two
over its words and pairs, so length does not matter, and is kept from
:data:`LEAST_RATIO` on. The same tables always give the same verdict.

Two plain rules come first: texts of few words, and texts that mostly repeat
their own three-word windows, fail whatever they score.

Null and empty texts have no words, score 0 and fail. Without any trusted text
every score is 0. Repeated rows are counted and judged like any other.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
# Added to a bucket's count in trusted text and to the count expected there, so that rare words say little.
PRIOR = 5.0
LEAST_RATIO = -0.08
# Trusted documents that teach the target multinomial, the lowest by a hash of the id; bounds what is broadcast.
TRUSTED_ROWS = 3000

LEAST_WORDS = 50
# Highest share of words, in percent, that may stand in repeated three-word windows.
REPEATED_PERCENT = 50

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"


def _from(values: Column, start: int) -> Column:
    """``values`` without those before position ``start``, counted from 1."""
    return F.slice(values, start, F.greatest(F.size(values) - (start - 1), F.lit(0)))


def with_words(rows: DataFrame) -> DataFrame:
    """Add ``words`` of the column ``text``, their hashes as ``words_hashed`` and those of neighbouring words as ``pairs``."""
    parts = rows.withColumn("parts", F.split("text", f"{SPACE}+"))
    # Only white space at either end leaves an empty part.
    first, last = (F.get("parts", F.lit(0)) == "").cast("int"), (F.element_at("parts", -1) == "").cast("int")
    words = F.slice("parts", 1 + first, F.greatest(F.size("parts") - first - last, F.lit(0)))
    hashed = parts.withColumn("words", words).drop("parts").withColumn("words_hashed", F.transform("words", lambda w: F.xxhash64(w)))
    return hashed.withColumn("pairs", _neighbours(F.col("words_hashed"), F.col("words_hashed"), 2))


def _neighbours(left: Column, right: Column, start: int) -> Column:
    """Hashes of each value of ``left`` with that of ``right`` from ``start`` on; as many as ``right`` has left."""
    shifted = _from(right, start)
    return F.zip_with(F.slice(left, 1, F.size(shifted)), shifted, lambda a, b: F.xxhash64(a, b))


def _bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(BUCKETS - 1))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many words stand in three-word windows that occur twice or more in the text.

    Takes the hashes in the column ``windows``. Most texts repeat none, which the
    distinct hashes show. For the others each hash gives up its lowest bits to
    the window's position, so that plain numbers sort equal windows together.
    """
    bits = F.ceil(F.log2(F.size("windows") + F.lit(1))).cast("int")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    packed = rows.withColumn("bits", bits).withColumn(
        "packed", F.when(repeats, F.sort_array(F.transform("windows", lambda w, i: _left(_right(w, F.col("bits")), F.col("bits")).bitwiseOR(i.cast("long")))))
    )

    def again(w: Column, i: Column) -> Column:
        same = [_right(w.bitwiseXOR(F.get("packed", i + k)), F.col("bits")) == 0 for k in (-1, 1)]
        return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))

    place = _left(F.lit(1).cast("long"), F.col("bits")) - 1
    starts = F.sort_array(F.transform(F.filter("packed", again), lambda w: w.bitwiseAND(place)))
    # Each window covers its three words, less those the window before it covers.
    covered = packed.withColumn("starts", starts).withColumn("covered", F.zip_with("starts", _from(F.col("starts"), 2), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3))))
    return covered.withColumn("n_repeat_words", F.coalesce(F.aggregate("covered", F.lit(0).cast("long"), lambda s, n: s + n), F.lit(0))).drop("bits", "packed", "starts", "covered")


def _left(value: Column, by: Column) -> Column:
    return F.call_function("shiftleft", value, by)


def _right(value: Column, by: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, by)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.transform(F.array(lines), lambda of: F.size(of) - F.size(F.array_distinct(of)))[0]


def log_ratios(hashed: DataFrame) -> Column:
    """The log-likelihood ratio of every bucket, a constant array of :data:`BUCKETS` numbers.

    ``hashed`` has the columns of :func:`with_words` and ``trusted``, true for the
    rows that also teach the target multinomial.
    """
    counts = (
        hashed.select("trusted", F.explode(F.concat("words_hashed", "pairs")).alias("hash"))
        .groupBy(_bucket(F.col("hash")).alias("bucket"))
        .agg(F.count("*").alias("raw"), F.count_if("trusted").alias("target"))
    )
    found = counts.collect()  # at most BUCKETS rows
    share = sum(r.target for r in found) / max(sum(r.raw for r in found), 1)
    ratios = [0.0] * BUCKETS
    for r in found:
        ratios[r.bucket] = log((r.target + PRIOR) / (r.raw * share + PRIOR))
    # Spark folds this into one constant, which a literal array of so many columns would not become.
    return F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")


def judged(docs: DataFrame, id_col: str, text_col: str, trusted_ids: DataFrame) -> DataFrame:
    """Every row's id, measures, score and verdict.

    ``trusted_ids`` has one column; at most :data:`TRUSTED_ROWS` of its ids that
    ``docs`` holds are used. The raw multinomial covers every document.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ids = trusted_ids.select(F.col(trusted_ids.columns[0]).alias("id")).join(rows.select("id"), "id", "left_semi").distinct()
    ids = F.broadcast(ids.orderBy(F.xxhash64("id"), "id").limit(TRUSTED_ROWS).select("id", F.lit(True).alias("trusted")))

    ratios = log_ratios(with_words(rows.join(ids, "id", "left")))
    measured = with_words(rows).select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        _neighbours(F.col("pairs"), F.col("words_hashed"), 3).alias("windows"),
        F.aggregate(F.concat("words_hashed", "pairs"), F.lit(0.0), lambda s, h: s + F.get(ratios, _bucket(h))).alias("total"),
    )
    n = F.col("n_words")
    scored = with_repeated_words(measured).select(
        F.col("id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.when(n == 0, F.lit(0.0)).otherwise(F.col("total") / (2 * n - 1)).alias("score"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= LEAST_RATIO))


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every document; those labelled as good teach what trusted text looks like."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return judged(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text", labels.where("quality = 1").select("doc_id"))
