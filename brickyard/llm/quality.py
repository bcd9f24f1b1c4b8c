"""A quality classifier on subword embeddings, trained by stochastic gradient descent.

A document is the average of learned vectors: one for each word and for each
run of 3 or 4 bytes within it, hashed into a fixed table. A softmax over the
average gives the class. A word that repeats the one before it adds one more
feature, the only word pair that has a vector.

Once trained, the softmax folds into the table, so each feature has a single
number and each word a sum of them.

Null and empty texts score as the classes' shares in the labelled rows. Rows
with a null label teach nothing. Without labelled rows of both classes every
score is the share of label 1, or 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.runtime import ship_package

BUCKETS = 1 << 18
DIMENSIONS = 16
EPOCHS = 6
RATE = 0.5
SEED = 11
# Labelled documents of each class that train the model; the bound on what one task learns from.
TRAINING_ROWS = 3000
# Words whose sums a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
# The feature of a word that repeats the one before it.
AGAIN = 0


def word_features(word: bytes) -> list[int]:
    """Buckets of a word and of its runs of 3 and 4 bytes, ends marked."""
    marked = b"<" + word + b">"
    grams = [crc32(marked)]
    for n in (3, 4):
        grams.extend(crc32(marked[i : i + n]) for i in range(len(marked) - n + 1))
    return [1 + g % (BUCKETS - 1) for g in grams]


class _Numbers(dict):
    """A number for each word in order of first sight, with a hook to learn about new words."""

    def __init__(self, new):
        self.new = new

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        self.new(word)
        return n


def train(texts: list[str], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """One number a bucket and a bias: the log odds of label 1, once averaged over a document."""
    features: list[np.ndarray] = []
    numbers = _Numbers(lambda word: features.append(np.array(word_features(word), np.int32)))
    documents = []
    for text in texts:
        ids = np.fromiter(map(numbers.__getitem__, text.encode().split()), np.int64)
        words, times = np.unique(ids, return_counts=True)
        found = np.concatenate([*[features[w] for w in words.tolist()], np.zeros(1, np.int32)])
        weight = np.concatenate([np.repeat(times, [len(features[w]) for w in words.tolist()]), [np.sum(ids[1:] == ids[:-1])]])
        buckets, place = np.unique(found, return_inverse=True)
        share = np.bincount(place, weight).astype(np.float32)
        documents.append((buckets, share / max(share.sum(), 1)))
    rng = np.random.default_rng(SEED)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps = EPOCHS * len(documents)
    for epoch in range(EPOCHS):
        for at, doc in enumerate(rng.permutation(len(documents)).tolist()):
            rate = RATE * (1 - (epoch * len(documents) + at) / steps)
            buckets, share = documents[doc]
            mean = share @ vectors[buckets]
            odds = np.exp((z := output @ mean + bias) - z.max())
            error = odds / odds.sum()
            error[labels[doc]] -= 1
            back = error @ output
            output -= rate * np.outer(error, mean)
            bias -= rate * error
            vectors[buckets] -= (rate * len(buckets) ** 0.5) * np.outer(share, back)
    return vectors @ (output[1] - output[0]), float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> tuple[np.ndarray, float]:
    """Train on at most :data:`TRAINING_ROWS` labelled ids of each class, the lowest by a hash of the id.

    Both tables hold ``id_col``. The ids are chosen before any text is read, so
    only the sample's texts move. Labels without a document teach nothing, a
    label given twice counts once, and rows that share an id teach by the least
    of their texts. The bias is corrected for the classes' shares among all labels.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where(F.col("label").isin(0, 1))
    known = known.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi").distinct()
    counts = {r[0]: r[1] for r in known.groupBy("label").count().collect()}
    ones, zeros = counts.get(1, 0), counts.get(0, 0)
    if not ones or not zeros:
        return np.zeros(BUCKETS, np.float32), float(np.log((ones + 0.5) / (zeros + 0.5))) if ones or zeros else 0.0
    parts = [known.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # At most twice TRAINING_ROWS ids are broadcast.
    sample = texts.join(F.broadcast(parts[0].union(parts[1])), "id").groupBy("id", "label").agg(F.min("text").alias("text"))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).sort_values(["label", "id"])
        table, bias = train(rows["text"].tolist(), rows["label"].to_numpy())
        yield pd.DataFrame({"table": [table.tobytes()], "bias": [bias]})

    model = sample.repartition(1).mapInPandas(learn, "table binary, bias double").first()
    taught = min(ones, TRAINING_ROWS) / min(zeros, TRAINING_ROWS)
    return np.frombuffer(model.table, np.float32), model.bias + float(np.log(ones / zeros / taught))


def score(spark: SparkSession, model: tuple[np.ndarray, float], text: Column) -> Column:
    """The chance that a text has label 1."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table, bias = shared.value
        values = table.tolist()
        sums, sizes = [], []

        def learn(word: bytes) -> None:
            found = word_features(word)
            sums.append(sum([values[f] for f in found]))
            sizes.append(len(found))

        numbers = _Numbers(learn)
        for batch in texts:
            odds = []
            for start in range(0, len(batch), 256):
                if len(numbers) > REMEMBERED_WORDS:
                    numbers.clear(), sums.clear(), sizes.clear()
                ids = [np.fromiter(map(numbers.__getitem__, t.encode().split() if t else ()), np.int64) for t in batch.iloc[start : start + 256]]
                total, size = np.array(sums), np.array(sizes)
                for doc in ids:
                    again = np.count_nonzero(doc[1:] == doc[:-1])
                    odds.append((total[doc].sum() + again * table[AGAIN]) / (size[doc].sum() + again) if len(doc) else 0.0)
            yield pd.Series(1 / (1 + np.exp(-(np.array(odds, float) + bias))))

    return scored(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id, that never trains the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, float]:
    """The model taught by ``labels.quality``, held-out documents left aside."""
    return fit(docs, labels.where(~held_out(F.col("doc_id"))), "doc_id", "text", "quality")


THRESHOLD = 0.3


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
