"""Word-piece counts by a longest-match automaton, without building the pieces.

Each word, led by a space, splits greedily into the longest vocabulary tokens.
The vocabulary is a trie whose nodes carry a failure link (the node for what
is left once the tokens found so far are popped) and the number of tokens
popped on the way. A word is read once, byte by byte, and its count falls out.

Null and empty texts have no words. Repeated rows are counted each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brickyard.llm.vocabulary import read_vocabulary
from brickyard.runtime import ship_package

# Counts that a Python worker remembers, by word, before it starts afresh.
REMEMBERED_WORDS = 500_000


class PieceCounter:
    """The automaton over ``tokens``; every single byte must be a token."""

    def __init__(self, tokens: frozenset[bytes]):
        self.next: list[dict[int, int]] = [{}]
        self.fail, self.popped = [0], [0]
        level = {b"": 0}
        longest = max(map(len, tokens))
        stems = {t[:n] for t in tokens for n in range(1, len(t) + 1)}
        by_length: list[list[bytes]] = [[] for _ in range(longest + 1)]
        for stem in stems:
            by_length[len(stem)].append(stem)
        for stems_now in by_length[1:]:
            below = {}
            for stem in stems_now:
                node, parent = len(self.next), level[stem[:-1]]
                self.next.append({})
                self.next[parent][stem[-1]] = node
                if stem in tokens:
                    link, popped = 0, 1
                else:
                    link, popped = self._step(self.fail[parent], stem[-1])
                    popped += self.popped[parent]
                self.fail.append(link)
                self.popped.append(popped)
                below[stem] = node
            level = below

    def _step(self, node: int, byte: int) -> tuple[int, int]:
        """The node after ``byte``, and the tokens popped to get there."""
        popped = 0
        while (after := self.next[node].get(byte)) is None:
            popped += self.popped[node]
            node = self.fail[node]
        return after, popped

    def count(self, word: bytes) -> int:
        total = node = 0
        for byte in word:
            node, popped = self._step(node, byte)
            total += popped
        while node:
            total += self.popped[node]
            node = self.fail[node]
        return total


class _Counts(dict):
    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = n = self.counter.count(b" " + word)
        return n


@lru_cache(maxsize=1)
def _counts(tokens: frozenset[bytes]) -> _Counts:
    return _Counts(PieceCounter(tokens))


def with_token_counts(docs: DataFrame, text_col: str, tokens: frozenset[bytes]) -> DataFrame:
    """``docs`` with a struct column ``token_counts`` of ``n_words`` and ``n_tokens``."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    @F.pandas_udf("n_words long, n_tokens long")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts = _counts(shared.value)
        for batch in texts:
            rows = []
            for text in batch:
                words = text.encode().split() if text else []
                rows.append((len(words), sum(map(counts.__getitem__, words))))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    return docs.withColumn("token_counts", counted(F.col(text_col)))


def document_token_counts(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word pieces of every document, for sizing a training run."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(docs, "text", frozenset(read_vocabulary(path).tokens))
    return counted.select("doc_id", "token_counts.n_words", "token_counts.n_tokens")
