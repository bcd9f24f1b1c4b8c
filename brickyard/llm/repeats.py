"""Removal of long strings that repeat anywhere in a corpus, exact to the byte, by prefix-free parsing.

A rolling hash sets triggers in the text, and triggers cut it into overlapping
phrases. Every string of :data:`LENGTH` bytes lies whole in one phrase, and
equal passages give equal phrases, so highly repetitive text comes down to a
dictionary of distinct phrases and a parse that names them:

1. Phrases seen more than once are repeated whole; only the first of them
   stands in the dictionary.
2. Strings of all other phrases are compared with each other and with those of
   the dictionary. First, each string's anchor, its part of :data:`PART` bytes
   with the least hash, must itself occur twice; this rules out most strings.

Grouping equal hashes takes the place of sorting suffixes: only matches of one
fixed length count here, so the order of the groups is never needed.

Documents travel in compressed chunks, and hashes in sorted runs by bucket, one
value a chunk however often it occurs there, so no string makes a hot key.
Strings are told apart by 64-bit hashes.

Null texts count as empty; strings never cross documents; repeated rows repeat
each other's strings. Other columns pass through unread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.runtime import run_dir, ship_package

LENGTH = 200
PART = 100
# Parts in a string.
WINDOW = LENGTH - PART + 1
# Text bytes in a chunk of documents; positions hashed at a time; text bytes for each bucket of hashes.
CHUNK_BYTES = 1 << 20
SPAN = 1 << 17
BUCKET_TEXT = 32 << 20

TOP = np.uint64(2**64 - 1)
BASE = 0x9E3779B97F4A7C15
BYTE_HASH = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)


def _powers(base: int) -> np.ndarray:
    steps = np.full(SPAN + 2 * LENGTH, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


RAISED, LOWERED = _powers(BASE), _powers(pow(BASE, -1, 2**64))
# Mix the hashes of a phrase's first and last string into one.
PHRASE_FIRST, PHRASE_LAST = np.uint64(0xD1B54A32D192ED03), np.uint64(0xA0761D6478BD642F)


def _slide(values: np.ndarray, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each :data:`WINDOW` consecutive values."""
    width = 1
    while 2 * width <= WINDOW:
        values = pick(values[: len(values) - width], values[width:])
        width *= 2
    return pick(values[: len(values) - (WINDOW - width)], values[WINDOW - width :])


class Texts:
    """The texts of one chunk end to end, with the hashes that its strings are compared by."""

    def __init__(self, column: pa.Array):
        filled = pc.fill_null(column.cast(pa.large_string()), "")
        _, offsets, data = filled.buffers()
        self.bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, filled.offset * 8)
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = raw[self.bounds[0] : self.bounds[-1]]
        self.bounds = self.bounds - self.bounds[0]
        self.ends = np.repeat(self.bounds[1:], np.diff(self.bounds))

    def spans(self) -> Iterator[tuple[np.ndarray, ...]]:
        """For each stretch of positions: valid starts, their anchors' and own hashes, triggers, and anchors' hashes by position.

        A string is a trigger if its anchor stands at its very start or end. Of any 102 strings in a row, one is.

        A stretch is hashed with enough bytes on both sides for its strings and for those that reach into it.
        """
        total = len(self.data)
        for first in range(0, total, SPAN):
            size = min(SPAN, total - first)
            low, high = max(0, first - WINDOW + 1), min(total, first + size + LENGTH)
            data = self.data[low:high]
            room = self.ends[low:high] - np.arange(low, high)
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(BYTE_HASH[data] * RAISED[: len(data)], out=sums[1:])

            def hashed(length: int) -> np.ndarray:
                out = np.full(len(data) + WINDOW, TOP)
                if len(data) >= length:
                    out[: len(data) - length + 1] = (sums[length:] - sums[:-length]) * LOWERED[: len(data) - length + 1]
                out[: len(data)][room < length] = TOP
                return out

            parts, strings = hashed(PART), hashed(LENGTH)[: len(data)]
            valid = room >= LENGTH
            least = np.where(valid, _slide(parts, np.minimum)[: len(data)], 0).astype(np.uint64)
            before = np.concatenate([np.zeros(WINDOW - 1, np.uint64), least])
            anchor = (_slide(before, np.maximum) == parts[: len(data)]) & (room >= PART)
            trigger = valid & ((parts[: len(data)] == least) | (parts[WINDOW - 1 : len(data) + WINDOW - 1] == least))
            own = slice(first - low, first - low + size)
            yield valid[own], least[own], strings[own], trigger[own], parts[own][anchor[own]]

    def parse(self) -> "Parse":
        columns = [np.concatenate(c) for c in zip(*self.spans())] or [np.zeros(0, np.uint64)] * 5
        return Parse(self, *columns)


class Parse:
    def __init__(self, texts: Texts, valid, least, strings, trigger, anchors):
        self.valid, self.least, self.strings = valid.astype(bool), least, strings
        trigger = trigger.astype(bool)
        trigger[texts.bounds[:-1][np.diff(texts.bounds) >= LENGTH]] = True
        self.first = np.flatnonzero(trigger)
        self.end = np.minimum(np.append(self.first[1:], len(valid)), texts.ends[self.first] - LENGTH + 1)
        self.phrases = strings[self.first] * PHRASE_FIRST + strings[self.end - 1] * PHRASE_LAST + (self.end - self.first).astype(np.uint64)
        self.asked = np.concatenate([anchors, self.phrases])

    def settle(self, known: "Known") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which starts lie in repeated phrases, which are open, and which stand in the dictionary."""
        again, entered = known.repeated(self.phrases), np.zeros(len(self.phrases), bool)
        entered[np.unique(self.phrases, return_index=True)[1]] = True
        entered &= again & known.first(self.phrases)
        repeated = _covered(self.first[again], self.end[again], len(self.valid))
        runs = np.flatnonzero(np.diff(self.least, prepend=self.least[:1] ^ np.uint64(1)))
        anchored = np.repeat(known.repeated(self.least[runs]), np.diff(runs, append=len(self.least)))
        return repeated, anchored & self.valid & ~repeated, _covered(self.first[entered], self.end[entered], len(self.valid))


def _covered(first: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    depth = np.bincount(first, minlength=size + 1) - np.bincount(end, minlength=size + 1)
    return np.cumsum(depth[:size]) > 0


class Known:
    """Hashes that a chunk asked about, ascending, with the answers."""

    def __init__(self, asked: np.ndarray, answers):
        self.hashes = np.unique(asked)
        ordered = sorted(answers or [], key=lambda a: a["bucket"])
        self.again, self.lead = (
            np.concatenate([*[_bits(a[name], a["size"]) for a in ordered], np.zeros(0, bool)]) for name in ("again", "lead")
        )

    def _at(self, hashes: np.ndarray, flags: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return flags[at] & (self.hashes[at] == hashes)

    def repeated(self, hashes: np.ndarray) -> np.ndarray:
        return self._at(hashes, self.again)

    def first(self, hashes: np.ndarray) -> np.ndarray:
        """Whether this chunk leads those that have the hash."""
        return self._at(hashes, self.lead)


def _bits(packed: bytes, size: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=size).astype(bool)


def _rows(packed: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(packed).read_next_batch()


def _pack(text_col: str):
    """Cut a table into chunks of whole rows, compressed."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes) // CHUNK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
            for first, end in zip(cuts, cuts[1:]):
                if end > first:
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                        out.write_batch(batch.slice(first, end - first))
                    yield pa.RecordBatch.from_pydict({"chunk": pa.array([number], pa.int64()), "packed": pa.array([sink.getvalue().to_pybytes()], pa.binary())})
                    number += 1

    return pack


def _asked(chunk: int, asked: np.ndarray, sure: np.ndarray, buckets: int) -> dict[str, pa.Array]:
    """A chunk's distinct hashes in runs by bucket; ``sure`` marks those that are known to repeat."""
    hashes, place, counts = np.unique(asked, return_inverse=True, return_counts=True)
    again = (counts > 1) | (np.bincount(place, sure, len(hashes)) > 0)
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
    names, starts = np.unique(bucket, return_index=True)
    ranges = list(zip(starts.tolist(), [*starts[1:].tolist(), len(hashes)]))
    return {
        "bucket": pa.array(names, pa.int32()),
        "chunk": pa.array([chunk] * len(names), pa.int64()),
        "hashes": pa.array([hashes[a:b].tobytes() for a, b in ranges], pa.binary()),
        "again": pa.array([np.packbits(again[a:b]).tobytes() for a, b in ranges], pa.binary()),
    }


ASKED = "bucket int, chunk long, hashes binary, again binary"


def _answers(asked: DataFrame) -> DataFrame:
    """``(chunk, answers)``: which hashes of each chunk occur more than once in the corpus, and in which the chunk leads."""

    def answer(table: pa.Table) -> pa.Table:
        runs = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
        sizes = [len(r) for r in runs]
        own = np.concatenate([_bits(f, n) for f, n in zip(table["again"].to_pylist(), sizes)])
        _, lead, place, counts = np.unique(np.concatenate(runs), return_index=True, return_inverse=True, return_counts=True)
        again = (counts > 1) | (np.bincount(place, own) > 0)
        cuts = np.cumsum(sizes)[:-1]
        leads = np.zeros(len(place), bool)
        leads[lead] = True
        return pa.table({
            "bucket": table["bucket"],
            "chunk": table["chunk"],
            "size": pa.array(sizes, pa.int32()),
            "again": pa.array([np.packbits(f).tobytes() for f in np.split(again[place], cuts)], pa.binary()),
            "lead": pa.array([np.packbits(f).tobytes() for f in np.split(leads, cuts)], pa.binary()),
        })

    answered = asked.groupBy("bucket").applyInArrow(answer, "bucket int, chunk long, size int, again binary, lead binary")
    return answered.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "size", "again", "lead")).alias("answers"))


def cut_repeats(docs: DataFrame, text_col: str, whole_characters: bool = False) -> DataFrame:
    """Take every byte out of the texts that a repeated string of :data:`LENGTH` bytes covers.

    Returns ``row`` (the input row), ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (runs of removed bytes). With ``whole_characters``,
    ``kept`` also lacks what is left of characters cut in part.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeats")
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_TEXT + 1)

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                chunk, packed = (c[i].as_py() for c in batch.columns)
                asked = Texts(_rows(packed).column(text_col)).parse().asked
                yield pa.RecordBatch.from_pydict(_asked(chunk, asked, np.zeros(len(asked), bool), buckets))

    def strings(chunk: pa.Table, known: pa.Table) -> pa.Table:
        parse = Texts(_rows(chunk["packed"][0].as_py()).column(text_col)).parse()
        _, still, entered = parse.settle(Known(parse.asked, _of_round(known, 1)))
        return pa.table(_asked(chunk["chunk"][0].as_py(), parse.strings[still | entered], entered[still | entered], buckets))

    def cut(chunk: pa.Table, known: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_cut(_rows(chunk["packed"][0].as_py()), text_col, _of_round(known, 1), _of_round(known, 2), whole_characters)])

    def with_answers(answers: DataFrame):
        """Each chunk by itself with its answers, so that a task holds one chunk at a time."""
        return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk"))

    chunks = stored(docs.mapInArrow(_pack(text_col), "chunk long, packed binary"), "chunks")
    parsed = stored(_answers(chunks.mapInArrow(phrases, ASKED)), "parsed").withColumn("round", F.lit(1))
    compared = stored(_answers(with_answers(parsed).applyInArrow(strings, ASKED)), "compared").withColumn("round", F.lit(2))
    row = docs.select(F.struct("*").alias("row")).schema["row"].dataType.simpleString()
    return with_answers(parsed.union(compared)).applyInArrow(cut, f"row {row}, kept binary, n_bytes long, n_removed long, n_spans long")


def _of_round(known: pa.Table, number: int) -> list[dict] | None:
    return next((row["answers"] for row in known.to_pylist() if row["round"] == number), None)


def _cut(rows: pa.RecordBatch, text_col: str, answers, more, whole_characters: bool) -> pa.RecordBatch:
    texts = Texts(rows.column(text_col))
    parse = texts.parse()
    repeated, still, entered = parse.settle(Known(parse.asked, answers))
    still = np.flatnonzero(still)
    compared = Known(parse.strings[np.union1d(still, np.flatnonzero(entered))], more)
    starts = np.concatenate([np.flatnonzero(repeated), still[compared.repeated(parse.strings[still])]])
    gone = _covered(starts, starts + LENGTH, len(texts.data))
    new = gone & ~np.concatenate([[False], gone[:-1]])[: len(gone)]
    new[texts.bounds[:-1][texts.bounds[:-1] < len(gone)]] |= gone[texts.bounds[:-1][texts.bounds[:-1] < len(gone)]]

    def by_text(flags: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(flags)])[texts.bounds]

    removed, offsets = np.diff(by_text(gone)), by_text(~gone)
    kept = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(texts.data[~gone])])
    if whole_characters:
        kept = pa.array([v.as_py().decode("utf-8", "ignore").encode() for v in kept], pa.binary())
    return pa.RecordBatch.from_pydict({
        "row": pa.StructArray.from_arrays(rows.columns, fields=list(rows.schema)),
        "kept": kept,
        "n_bytes": pa.array(np.diff(texts.bounds), pa.int64()),
        "n_removed": pa.array(removed, pa.int64()),
        "n_spans": pa.array(np.diff(by_text(new)), pa.int64()),
    })


def without_repeats(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with repeated strings cut from the texts; a character cut in part goes whole. Null texts stay null."""
    text = F.when(F.col("row")[text_col].isNotNull(), F.col("kept").cast("string"))
    return cut_repeats(docs, text_col, whole_characters=True).select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once strings of 200 bytes that occur twice are gone."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return cut_repeats(docs, "text").select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
