"""A hierarchical Pitman-Yor language model, trained on a corpus and used to score its texts.

Tokens sit as customers in restaurants, one for each context: the word before.
Every new table there is a customer of the restaurant of all words, the parent
that the contexts share, whose own new tables are drawn evenly from the
vocabulary and one more, unknown word. Seating is sampled by Gibbs sweeps, and
the probabilities that the sweeps predict are averaged.

Pairs of words, contexts and words are tables of their own, summed and joined
by Spark, so what the model holds grows with the corpus and no task holds all
of it. A pair seen once has one table whatever the sweep; only the others are
seated anew.

Tokens are runs of characters other than ASCII white space, with A-Z in lower
case, and one end for each text, written as the empty word; the first token
follows an end. A null text is empty and has its end alone. Words are known by
64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.jaccard_join import LOWER, REMEMBERED_WORDS, WORD_HASH
from brickyard.runtime import run_dir, ship_package

# Sweeps whose predictions are averaged, after the first few are left out.
SWEEPS, BURN_IN = 2, 2
STRENGTH = 1.0
SEED = 5
# Tokens that a task counts before it passes the counts on.
COUNTED = 1 << 20
MIX = np.int64(0x1E3779B97F4A7C15)
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def tokens(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The word before each token of a text, and the token, as hashes."""
    words = [b"", *text.encode().translate(LOWER).split(), b""] if text else [b"", b""]
    if len(WORD_HASH) > REMEMBERED_WORDS:
        WORD_HASH.clear()
    hashes = np.fromiter(map(WORD_HASH.__getitem__, words), np.uint64, len(words)).view(np.int64)
    return hashes[:-1], hashes[1:]


def pair_counts(context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs and how often each stands."""
    _, at, n = np.unique((context ^ (context >> 29)) * MIX + word, return_index=True, return_counts=True)
    return context[at], word[at], n


def pair_names(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for each pair, half as long as the pair; :func:`_pair_name` gives the same."""
    bits = context.view(np.uint64)
    return (bits << np.uint64(23) | bits >> np.uint64(41)).view(np.int64) ^ word


def _pair_name(context: Column, word: Column) -> Column:
    return F.shiftleft(context, 23).bitwiseXOR(F.shiftrightunsigned(context, 41)).bitwiseXOR(word)


def discount(once: int, twice: int) -> float:
    """The discount that fits the numbers of dishes with one and with two customers."""
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def seat(customers: np.ndarray, parent: np.ndarray, tables: np.ndarray, d: float, rng: np.random.Generator) -> np.ndarray:
    """Seat each dish's customers anew, given the restaurant's ``tables``; the tables that each dish gets.

    The first customer takes a new table. The others come in runs that double
    in length, with the chance of a new table held within a run.
    """
    taken, run = np.minimum(customers, 1).astype(float), 1
    waiting = np.flatnonzero(customers > 1)
    n, new = customers[waiting], ((STRENGTH + d * tables) * parent)[waiting]
    own, seated = np.ones(len(n)), np.ones(len(n), np.int64)
    while (more := np.minimum(run, n - seated)).any():
        own += rng.binomial(more, new / (new + np.maximum(seated - d * own, 1e-9)))
        seated += more
        run *= 2
    taken[waiting] = own
    return taken


def _seated(d: float, sweep: int):
    """:func:`seat` for columns; store the result before it is used twice, as it is drawn anew each time."""

    def draw(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        rng = np.random.default_rng([SEED, sweep, TaskContext.get().partitionId()])
        for batch in batches:
            customers, parent, tables = (column.to_numpy() for column in batch)
            yield pd.Series(seat(customers, parent, tables, d, rng).astype(np.int64))

    # Spark tells the kind of function by its hints, which must be objects here.
    draw.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series, pd.Series]], "return": Iterator[pd.Series]}
    return F.pandas_udf(draw, "long").asNondeterministic()


def _stored(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` as Parquet; what was shuffled to make it leaves the disk at once."""
    spark = frame.sparkSession
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        frame.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.parquet(path)


def count_pairs(docs: DataFrame, text_col: str) -> DataFrame:
    """``(context, word, n)``: how often each word follows each other."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                held.append(tokens(text))
                size += len(held[-1][0])
                if size > COUNTED:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("context", "word", "n"), pair_counts(*map(np.concatenate, zip(*held))))))

    counts = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "context long, word long, n long")
    return counts.groupBy("context", "word").agg(F.sum("n").alias("n"))


class Model(NamedTuple):
    """What a sum over sweeps needs to predict a word after another.

    ``pairs``: ``(context, word, kept)``, the customers left after discounts;
    ``contexts``: ``(context, customers, open_...)``, the weight of the parent in each sweep;
    ``words``: ``(word, n, chance_...)``, the parent's probability in each sweep, with ``unknown`` for other words.
    """

    pairs: DataFrame
    contexts: DataFrame
    words: DataFrame
    unknown: list[float]
    vocabulary: int
    training_tokens: int


def train(docs: DataFrame, text_col: str, training: Column) -> Model:
    """Learn from the rows where ``training`` holds."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "language-model")
    ship_package(spark)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        return _stored(frame, f"{folder}/{name}")

    pairs = stored(count_pairs(docs.where(training), text_col), "pairs")
    kinds = [F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once"), F.count("*").alias("tables")]
    contexts = stored(pairs.groupBy("context").agg(*kinds), "contexts")
    # Tables of the contexts are the customers of the restaurant of all words.
    words = stored(pairs.groupBy("word").agg(*kinds).withColumnRenamed("tables", "customers").withColumn("tables", F.lit(1).cast("long")), "words")
    seen = pairs.agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    found = words.agg(
        F.count("*").alias("size"), F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
        F.count_if(F.col("customers") == 1).alias("once"), F.count_if(F.col("customers") == 2).alias("twice"),
    ).first()
    d, d_words = discount(seen.once, seen.twice), discount(found.once, found.twice)
    even = 1 / (found.size + 1)

    def new_word(customers: int, tables: int) -> float:
        return (STRENGTH + d_words * tables) * even / (STRENGTH + customers)

    def chance(customers: int, tables: int) -> Column:
        return (F.col("customers") - d_words * F.col("tables")) / (STRENGTH + customers) + new_word(customers, tables)

    all_customers, all_tables, unknown = found.customers, found.size, []
    repeated = pairs.where("n > 1").withColumn("kept", F.lit(0.0))
    for sweep in range(BURN_IN + SWEEPS):
        # A sweep needs the one before it alone, and takes the place of the one before that.
        place = sweep % 2
        parents = words.select("word", chance(all_customers, all_tables).alias("parent"))
        given = repeated.join(contexts.select("context", F.col("tables").alias("all_tables")), "context").join(parents, "word")
        drawn = stored(given.select("context", "word", "n", "kept", _seated(d, sweep)("n", "parent", "all_tables").alias("own")), f"pairs-{place}")

        more = F.col("once") + F.coalesce("own", F.lit(0))
        contexts = stored(contexts.join(drawn.groupBy("context").agg(F.sum("own").alias("own")), "context", "left").withColumn("tables", more).drop("own"), f"contexts-{place}")
        served = words.join(drawn.groupBy("word").agg(F.sum("own").alias("own")), "word", "left").withColumn("customers", more).drop("own")
        seated = _seated(d_words, sweep)("customers", F.lit(even), F.lit(all_tables))
        words = stored(served.withColumn("tables", seated), f"words-{place}")
        all_customers, all_tables = words.agg(F.coalesce(F.sum("customers"), F.lit(0)), F.coalesce(F.sum("tables"), F.lit(0))).first()

        predicts = sweep >= BURN_IN
        repeated = drawn.select("context", "word", "n", (F.col("kept") + (F.col("n") - d * F.col("own") if predicts else 0.0)).alias("kept"))
        if predicts:
            contexts = contexts.withColumn(f"open_{len(unknown)}", STRENGTH + d * F.col("tables"))
            words = words.withColumn(f"chance_{len(unknown)}", chance(all_customers, all_tables))
            unknown.append(new_word(all_customers, all_tables))

    once = pairs.where("n = 1").select("context", "word", F.lit(SWEEPS * (1 - d)).alias("kept"))
    return Model(
        once.union(repeated.select("context", "word", "kept")),
        contexts.drop("once", "tables").withColumnRenamed("n", "customers"),
        words.drop("once", "customers", "tables"),
        unknown, found.size, int(found.tokens),
    )


def score_texts(docs: DataFrame, text_col: str, model: Model) -> DataFrame:
    """``row`` (the input row but for its text), ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row of ``docs``.

    Scores are log10 probabilities. ``base_score`` is that of plain counts,
    with a tenth of a token added for each word and for all unknown ones.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "scores")
    ship_package(spark)

    # Each pair is looked up once, however many texts hold it.
    asked = count_pairs(docs, text_col).select("context", "word")
    known = asked.join(model.pairs, ["context", "word"], "left").join(model.contexts, "context", "left").join(model.words, "word", "left")
    parent = sum(F.coalesce(f"open_{i}", F.lit(STRENGTH)) * F.coalesce(f"chance_{i}", F.lit(p)) for i, p in enumerate(model.unknown))
    chance = (F.coalesce("kept", F.lit(0.0)) + parent) / (SWEEPS * (STRENGTH + F.coalesce("customers", F.lit(0))))
    n = F.coalesce("n", F.lit(0))
    base = F.log10((n + 0.1) / (model.training_tokens + 0.1 * (model.vocabulary + 1)))
    name = _pair_name(F.col("context"), F.col("word")).alias("pair")
    scores = _stored(known.select(name, (n > 0).cast("long").alias("known"), base.alias("base"), F.log10(chance).alias("score")), f"{folder}/pairs")

    def count(texts: pd.Series) -> pd.DataFrame:
        rows = [pair_counts(*tokens(text)) for text in texts]
        return pd.DataFrame([(int(n.sum()), pair_names(context, word), n) for context, word, n in rows], columns=["n_tokens", "pair", "times"])

    count.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    counts = F.pandas_udf(count, "n_tokens long, pair array<long>, times array<long>")
    kept = F.struct(*[c for c in docs.columns if c != text_col]).alias("row")
    counted = docs.select(kept, counts(F.col(text_col)).alias("counts")).select("row", "counts.*", F.monotonically_increasing_id().alias("id"))
    rows = _stored(counted, f"{folder}/counts")
    held = rows.select("id", F.explode(F.arrays_zip("pair", "times")).alias("p")).select("id", "p.*")
    sums = _stored(
        held.join(scores, "pair").groupBy("id").agg(
            F.sum(F.col("times") * F.col("known")).alias("n_known"), F.sum(F.col("times") * F.col("base")).alias("base_score"), F.sum(F.col("times") * F.col("score")).alias("score")
        ),
        f"{folder}/sums",
    )
    return rows.select("id", "row", "n_tokens").join(sums, "id").drop("id")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of nine tenths of the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    model = train(docs, "text", ~held_out)
    scored = score_texts(docs.withColumn("held_out", held_out), "text", model)
    total = F.lit(model.training_tokens).cast("long").alias("train_tokens")
    return scored.select("row.doc_id", "row.held_out", "n_tokens", "n_known", total, "base_score", "score")
