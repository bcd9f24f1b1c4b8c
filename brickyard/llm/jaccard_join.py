"""Similarity join of documents on word shingles, exact, with PartEnum signatures.

Sets whose Jaccard similarity reaches the threshold differ in few shingles. A
hash deals the shingle domain into parts, so few for the size band that two
such sets agree in some part but for one shingle at most. Each part has three
sections, and each choice of two of them gives a signature. Similar sets so
share a signature for certain; the sets behind shared signatures are compared.

Most sets get no signature. A set shows a few of its shingles first, those with
the least hashes. A similar set shows many of the same ones, so a set that shows
too few that others show as well is similar to none, and is left out.

Sets that signatures join form clusters, which are compared whole by matrix
products. A large cluster is dealt into blocks, and pairs of blocks are
compared apart. Only a tree of links leaves a comparison, never all pairs.

Words are runs of characters other than ASCII white space, with A-Z in lower
case. A text with fewer words than a shingle is one shingle; a null text or one
without words has none and links with nothing. Equal rows are linked copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brickyard.operators.graph import linked_components
from brickyard.runtime import run_dir, ship_package

# Sets in one band differ in size by about this factor at most.
BAND = 1.5
SECTIONS = 3
# Shingles in one block of a large cluster, and in one group of small clusters.
BLOCK = 1 << 18
# Sets in one block of a large cluster; a comparison holds a square of twice as many.
MEMBERS = 1024
COLUMNS = 4096
REMEMBERED_WORDS = 300_000
# Bits of the map that tells which texts to fetch: 4 MB at any number of texts.
FETCH_BITS = 1 << 25
LOWER = bytes(b | 32 if 65 <= b <= 90 else b for b in range(256))
MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = h = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return h


WORD_HASH = _WordHashes()


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * MIX
    return (h ^ (h >> np.uint64(29))) * MIX ^ (h >> np.uint64(32))


def shingles(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of a text as 64-bit hashes, ascending."""
    words = text.encode().translate(LOWER).split() if text else []
    if len(WORD_HASH) > REMEMBERED_WORDS:
        WORD_HASH.clear()
    hashes = np.fromiter(map(WORD_HASH.__getitem__, words), np.uint64, len(words))
    if not len(words):
        return hashes
    size = min(width, len(words))
    run = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        run = _mix(run + hashes[i : len(words) - size + 1 + i])
    return np.unique(run)


@lru_cache(maxsize=None)
def bands(size: int, largest: int, factor: float) -> tuple[int, ...]:
    """The largest size in each band from that of ``size`` to that of ``largest``."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(int(tops[-1] * factor) + 1)
    return tuple(top for top in tops if top >= size)


def signatures(items: np.ndarray, percent: int, factor: float = BAND) -> np.ndarray:
    """Signatures for the set's own band, and for all others where a similar larger set may stand."""
    out = [np.zeros(0, np.uint64)]
    for top in bands(len(items), len(items) * 100 // percent, factor):
        differ = 2 * top * (100 - percent) // (100 + percent)
        if not differ or not len(items):
            continue  # only equal sets are similar, and those are found without signatures
        spare = differ // 10 + 2
        parts = differ // 2 + 1 + spare
        place = ((items >> np.uint64(33)) % np.uint64(parts * SECTIONS)).astype(np.int64)
        low = np.bincount(place, (items & np.uint64(0xFFFFFFFF)).astype(float), parts * SECTIONS).astype(np.uint64)
        high = np.bincount(place, (items >> np.uint64(32)).astype(float), parts * SECTIONS).astype(np.uint64)
        sums = _mix(low + (high << np.uint64(32)) + _mix(high)).reshape(parts, SECTIONS)
        label = np.arange(parts * SECTIONS, dtype=np.uint64).reshape(parts, SECTIONS) + np.uint64(top << 32)
        signed = _mix(sums.sum(1, keepdims=True) - sums + _mix(label))
        held = np.bincount(place, minlength=parts * SECTIONS).reshape(parts, SECTIONS)
        full = held.sum(1, keepdims=True) - held > 0
        # Similar sets agree in more parts than are spare, so a signature of no shingle at all is only needed by sets with many such.
        out.append(signed[full] if np.count_nonzero(~full.all(1)) <= spare else signed.ravel())
    return np.concatenate(out)


def _needed(size: int, percent: int) -> int:
    """How many of the shingles that a set of ``size`` shows are also shown by every similar set that is no smaller."""
    return min(size * (100 - percent) // 100 + 1, -(-size * percent // 100))


def shown(items: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles that a set shows, and how many of them any similar set shows too, at least.

    No more shingles than ``spare`` are missing in a similar set. So of the
    first ``spare + k`` shingles in ascending order, ``k`` are shared.
    """
    spare = len(items) * (100 - percent) // 100
    return items[: 2 * spare + 1], _needed(-(-len(items) * percent // 100), percent)


def _name(items: np.ndarray) -> int:
    return int(_mix(np.array([_mix(items).sum() + np.uint64(len(items))], np.uint64)).view(np.int64)[0])


def _describe(width: int, percent: int):
    """Size and identity of each text's set, and what it shows; the latter only for the first of equal sets in a task."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int] = set()
        for batch in batches:
            sizes, names, needed, seen = [], [], [], []
            for text in batch.column("text").to_pylist():
                items = shingles(text, width)
                name = _name(items)
                few, need = shown(items, percent)
                sizes.append(len(items))
                names.append(name)
                needed.append(need)
                seen.append(None if name in known else few.view(np.int64))
                known.add(name)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "text_hash": batch.column("text_hash"),
                "size": pa.array(sizes, pa.int64()),
                "name": pa.array(names, pa.int64()),
                "needed": pa.array(needed, pa.int64()),
                "shown": pa.array(seen, pa.list_(pa.int64())),
            })
        WORD_HASH.clear()  # the worker may go on to other work

    return describe


def _sign(width: int, percent: int, factor: float):
    """``(name, signature)`` for each text's set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                items = shingles(text.as_py(), width)
                signed = signatures(items, percent, factor).view(np.int64)
                yield pa.RecordBatch.from_pydict({"name": np.full(len(signed), _name(items)), "signature": signed})
        WORD_HASH.clear()

    return sign


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of a cluster link, as a square of flags."""
    sizes = np.array([len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    row, keep = np.repeat(np.arange(len(sets)), sizes), shared[column]
    row, column = row[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((len(sets), min(COLUMNS, int(shared.sum()) - first)), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        common += part @ part.T
    links = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(links, False)
    return links


def _trees(links: np.ndarray) -> np.ndarray:
    """The first member of each member's component."""
    root = np.full(len(links), -1)
    for start in range(len(links)):
        if root[start] < 0:
            fresh = np.zeros(len(links), bool)
            fresh[start] = True
            while fresh.any():
                root[fresh] = start
                fresh = links[fresh].any(0) & (root < 0)
    return root


def _compare(width: int, percent: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, members in rows.drop_duplicates(["cluster", "name"]).groupby("cluster"):
            links = similar([shingles(t, width) for t in members["text"]], percent)
            block = members["block"].to_numpy()
            # Where two blocks meet, links within either are counted elsewhere.
            counted = links & (block[:, None] != block) if len(set(block)) > 1 else links
            names = members["name"].to_numpy()
            out.append(pd.DataFrame({"name": names, "root": names[_trees(links)], "links": counted @ members["copies"].to_numpy()}))
        WORD_HASH.clear()
        return pd.concat(out)

    return compare


def _fetched(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose ``key`` is wanted, and few others, found before any text is shuffled.

    The map of wanted keys has a fixed size. With very many wanted keys it lets more rows pass, and never loses one.
    """
    place = F.pmod("key", F.lit(FETCH_BITS))
    bits = wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = texts.withColumn("bucket", F.bitmap_bucket_number(place)).join(F.broadcast(bits), "bucket")
    return marked.where(F.getbit(byte, (at % 8).cast("int")) == 1).drop("bucket", "bits")


def similar_documents(docs: DataFrame, id_col: str, text_col: str, width: int = 5, percent: int = 80, factor: float = BAND) -> DataFrame:
    """``(doc_id, n_shingles, component_id, n_links, text_hash)`` for every row.

    Rows link when their sets' intersection is at least ``percent`` of the
    union. ``component_id`` is the least id that links reach, ``n_links`` the
    number of rows that the row links with. Size bands of a smaller ``factor``
    make more signatures but fewer sets to compare, and the same links.
    """
    return _linked(docs, id_col, text_col, width, percent, factor).drop("component")


def _linked(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int, factor: float) -> DataFrame:
    """:func:`similar_documents` with ``component``, which tells groups apart where ids are null or repeated."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "similar")
    ship_package(spark)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    described = f"doc_id {id_type}, text_hash long, size long, name long, needed long, shown array<long>"
    sets = stored(texts.mapInArrow(_describe(width, percent), described), "sets")
    keyed = texts.select("text", F.xxhash64("doc_id", "text_hash").alias("key"))

    # One row stands for all with the same set.
    named = sets.where(F.col("size") > 0).groupBy("name").agg(
        F.count("*").alias("copies"), F.min("size").alias("size"), F.min(F.struct("doc_id", "text_hash")).alias("at"),
        (F.min("needed") * F.count("shown")).alias("needed"),
    )
    holders = Window.partitionBy("shingle")
    common = sets.select("name", F.explode("shown").alias("shingle")).select("name", (F.min("name").over(holders) != F.max("name").over(holders)).alias("common"))
    met = common.where("common").groupBy("name").agg(F.count("*").alias("met"))
    hopeful = stored(named.join(met, "name").where(F.col("met") >= F.col("needed")).select(F.xxhash64("at.doc_id", "at.text_hash").alias("key")), "hopeful")

    signed = _fetched(keyed, hopeful).select("text").mapInArrow(_sign(width, percent, factor), "name long, signature long")
    first = F.min("name").over(Window.partitionBy("signature"))
    shared = stored(signed.select("name", first.alias("first")).where(F.col("name") != F.col("first")).distinct(), "shared")
    clusters = linked_components(shared, "name", "first").withColumnRenamed("component", "cluster")

    members = stored(named.join(clusters.withColumnRenamed("item", "name"), "name"), "members")
    weights = members.groupBy("cluster").agg(F.greatest(F.sum("size") / BLOCK, F.count("*") / MEMBERS).alias("weight"))
    groups = (members.agg(F.sum("size")).first()[0] or 0) // BLOCK + 1
    blocks = F.floor("weight").cast("int") + 1
    own = F.pmod(F.xxhash64("name"), blocks).cast("int")
    dealt = (
        members.join(weights, "cluster")
        .select("name", "cluster", "copies", F.xxhash64("at.doc_id", "at.text_hash").alias("key"), own.alias("block"), blocks.alias("blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("group", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("cluster"), F.lit(groups))).otherwise(F.col("cluster")))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    fetched = _fetched(keyed, members.select(F.xxhash64("at.doc_id", "at.text_hash").alias("key"))).join(dealt, "key").drop("key")
    compared = stored(
        fetched.groupBy("group", F.col("blocks") == 1, "low", "high").applyInPandas(_compare(width, percent), "name long, root long, links long"), "compared"
    )

    roots = linked_components(compared, "name", "root").withColumnRenamed("item", "name")
    degrees = compared.groupBy("name").agg(F.sum("links").alias("links"))
    ends = named.join(roots, "name", "left").join(degrees, "name", "left").select(
        "name", F.coalesce("component", "name").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.col("at.doc_id").alias("least")
    )
    least = ends.groupBy("component").agg(F.min("least").alias("component_id"))
    found = ends.join(least, "component").select("name", "component", "component_id", "n_links")
    return sets.join(found, "name", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "text_hash",
        "component",
    )


def one_of_each_group(docs: DataFrame, id_col: str, text_col: str, width: int = 5, percent: int = 80, factor: float = BAND) -> DataFrame:
    """``docs`` with one row left of each group of linked rows: the one with the least id, and the least text among equal ids.

    Rows without words link with nothing and stay.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "groups")
    _linked(docs, id_col, text_col, width, percent, factor).where(F.col("n_links") > 0).write.parquet(f"{folder}/linked")
    linked = spark.read.parquet(f"{folder}/linked").withColumn("key", F.xxhash64("doc_id", "text_hash"))
    first = linked.groupBy("component").agg(F.min(F.struct("doc_id", "text_hash", "key")).alias("first"))
    chosen = linked.select("key").distinct().join(first.select(F.col("first.key").alias("key"), F.lit(True).alias("chosen")), "key", "left")

    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, F.xxhash64(text_col)).alias("key"))
    marked = rows.join(chosen.withColumn("linked", F.lit(True)).hint("merge"), "key", "left")
    # Equal rows share a key; one of them is enough.
    number = F.row_number().over(Window.partitionBy("key").orderBy("linked"))
    return marked.withColumn("number", number).where(F.col("linked").isNull() | (F.col("chosen") & (F.col("number") == 1))).select("row.*")


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id", "text", width=3, percent=90)
