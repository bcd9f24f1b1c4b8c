"""Benchmark decontamination with a generalised suffix automaton of the test items.

The items' normalised words build one automaton. Each document streams through
it word by word; the automaton always knows how many of the last words stand
together in some item. Where that reaches the window length, the words are hit.
An item shorter than the window must occur whole.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z in lower case. Null and empty texts have none. Repeated items count
once by id; items without words match nothing; a null item id hits words but
is not listed. An empty benchmark leaves every document clean.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.runtime import ship_package

# Consecutive words that count as a match.
WINDOW = 10
# Bytes of item text in one automaton; a larger benchmark is matched in several passes.
BLOCK_BYTES = 8 << 20

# Each byte's normalised form: lower-case letters, digits and bytes beyond ASCII stay, the rest parts words.
NORMAL = bytes(b | 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
WORD = re.compile(rb"[^ ]+")


def normalised(text: str | None) -> bytes:
    return text.encode().translate(NORMAL) if text else b""


class ItemAutomaton:
    """All runs of words that occur in the items, with the items that each window of words occurs in."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = tuple(self.ids.setdefault(w, len(self.ids)) for w in normalised(text).split())
            if words:
                texts.setdefault(words, set()).update([item] if item is not None else [])
        for words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.shortest = min((min(len(t), window) for t in texts), default=window)
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, set[str]]]] = {}
        for words, named in texts.items():
            state = size = 0
            for at, word in enumerate(words, 1):
                state, size = self.step(state, size, word)
                if size >= window:
                    self.items.setdefault(self.holding(state, window), set()).update(named)
                elif at == len(words) < window:
                    self.short.setdefault(self.holding(state, at), []).append((at, named))

    def _extend(self, last: int, word: int) -> int:
        """Add ``word`` after the text that ends in state ``last``."""
        if (there := self.next[last].get(word)) is not None:
            return there if self.length[there] == self.length[last] + 1 else self._split(last, word, there)
        state = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            there = self.next[last][word]
            self.link[state] = there if self.length[there] == self.length[last] + 1 else self._split(last, word, there)
        return state

    def _split(self, last: int, word: int, there: int) -> int:
        copy = self._state(self.length[last] + 1, dict(self.next[there]), self.link[there])
        self.link[there] = copy
        while last >= 0 and self.next[last].get(word) == there:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, length: int, after: dict[int, int], link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def step(self, state: int, size: int, word: int) -> tuple[int, int]:
        """State and length of the longest match that ends with ``word``."""
        while (after := self.next[state].get(word)) is None:
            if state == 0:
                return 0, 0
            state = self.link[state]
            size = self.length[state]
        return after, size + 1

    def holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match in ``state``."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def match(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Words of the text, hit runs as ``(first, end)`` word numbers, and the items found."""
        words = normalised(text).split()
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(ids >= 0, prepend=False, append=False))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for first, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self.shortest].tolist():
            state = size = 0
            for at, word in enumerate(ids[first:end].tolist(), first + 1):
                state, size = self.step(state, size, word)
                if size >= self.window:
                    spans.append((at - size, at))
                    found |= self.items.get(self.holding(state, self.window), set())
                if self.short and size >= self.shortest:
                    self._match_short(state, size, at, spans, found)
        return len(words), joined(spans), found

    def _match_short(self, state: int, size: int, at: int, spans: list, found: set[str]) -> None:
        while state > 0:
            for length, named in self.short.get(state, ()):
                if length <= size:
                    spans.append((at - length, at))
                    found |= named
            state = self.link[state]


def joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _automata(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> list[Broadcast[ItemAutomaton]]:
    """One automaton for each block of :data:`BLOCK_BYTES` of the benchmark, so that its size is bounded whatever the benchmark's."""
    spark = benchmark.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text"))
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    shared = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        shared.append(spark.sparkContext.broadcast(ItemAutomaton(((r.item, r.text) for r in part.collect()), window)))
    return shared


def _match_all(automata: list[ItemAutomaton], text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
    """What all automata find in a text, as one result."""
    passes = [automaton.match(text) for automaton in automata]
    return passes[0][0], joined(s for _, spans, _ in passes for s in spans), {i for *_, found in passes for i in found}


MATCHES = "n_words long, spans array<struct<first: int, end: int>>, items array<string>"


def with_matches(docs: DataFrame, text_col: str, benchmark: DataFrame, item_col: str, item_text_col: str, window: int = WINDOW) -> DataFrame:
    """``docs`` with a struct column ``matches``: ``n_words``, hit runs of words ``spans``, and ``items`` found, in order."""
    shared = _automata(benchmark, item_col, item_text_col, window)

    @F.pandas_udf(MATCHES)
    def matches(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automata = [s.value for s in shared]
        for batch in texts:
            yield _frame(_match_all(automata, text) for text in batch)

    return docs.withColumn("matches", matches(F.col(text_col)))


def _frame(rows: Iterable[tuple[int, list, set[str]]]) -> pd.DataFrame:
    out = [(n, [{"first": a, "end": b} for a, b in spans], sorted(items)) for n, spans, items in rows]
    return pd.DataFrame(out, columns=["n_words", "spans", "items"])


def cut_words(text: str | None, runs: list[tuple[int, int]]) -> str | None:
    """A text without the given runs of words; what stands between two runs stays."""
    if text is None or not runs:
        return text
    raw, kept, start = text.encode(), [], 0
    words = [m.span() for m in WORD.finditer(normalised(text))]
    for first, end in runs:
        kept.append(raw[start : words[first][0]])
        start = words[end - 1][1]
    return b"".join([*kept, raw[start:]]).decode()


def n_hit(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def decontaminated(docs: DataFrame, text_col: str, benchmark: DataFrame, item_col: str, item_text_col: str, window: int = WINDOW, most_covered: float = 0.5) -> DataFrame:
    """``docs`` with matched spans cut from their texts, without the documents that matches cover beyond ``most_covered``.

    Each text is matched and cut in one step, so a task needs a single Python worker.
    """
    shared, at = _automata(benchmark, item_col, item_text_col, window), docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [s.value for s in shared]
        for batch in batches:
            texts, stays = [], []
            for text in batch.column(at):
                n_words, spans, _ = _match_all(automata, text.as_py())
                stays.append(sum(end - first for first, end in spans) <= most_covered * n_words)
                texts.append(cut_words(text.as_py(), spans) if stays[-1] else None)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).filter(pa.array(stays, pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, how many of their words, and of which items."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = with_matches(docs, "text", spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "item_id", "text")
    hit = n_hit(F.col("matches.spans"))
    return found.select(
        "doc_id",
        "matches.n_words",
        hit.alias("n_hit"),
        F.size("matches.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
