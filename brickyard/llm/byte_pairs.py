"""Byte-pair encoding and decoding with forced boundaries.

A text splits into pieces by the tokenizer's pattern. Two neighbouring bytes
that stand together inside no vocabulary token can never merge, so a piece is
cut there for certain; the fragments are encoded on their own and their ids
joined. The ids of pieces already seen are kept.

Null and empty texts have no ids; no ids decode to the empty text. An id that
is null or in no vocabulary decodes to nothing.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain, groupby, repeat

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from brickyard.llm.vocabulary import Vocabulary, read_vocabulary
from brickyard.runtime import ship_package

# Pieces whose ids a Python worker remembers before it starts afresh.
REMEMBERED_PIECES = 300_000
SLICE_ROWS = 128
# Longer fragments are merged from a heap instead of by repeated search.
SHORT_FRAGMENT = 48
# A merge is one number: its rank, then the id that it makes.
ID_BITS = (1 << 32) - 1
NEVER = 1 << 62


# White space as the Unicode standard has it, among the characters below U+0100.
LATIN_SPACE = r"\t-\r \x85\xa0"


@lru_cache(maxsize=1)
def split_patterns() -> tuple[str, str]:
    """The split pattern of byte-level tokenizers: for texts in Latin-1, and for all texts.

    Letters and digits are those of the Unicode version that the tokenizers
    library knows; the regex library may know later ones, which are left out.
    The first pattern says the same in plain character ranges, which match faster.
    """
    known, split = regex.compile(r"[\p{L}\p{N}]"), ByteLevel(add_prefix_space=False)
    doubtful = [c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn" and known.match(c)]
    later = _ranges(c for c in doubtful if len(split.pre_tokenize_str(f"a{c}")) > 1 and len(split.pre_tokenize_str(f"1{c}")) > 1)
    letter, digit = (rf"[\p{{{kind}}}--[{later}]]" if later else rf"\p{{{kind}}}" for kind in "LN")
    other = rf"(?:[^\s\p{{L}}\p{{N}}]|[{later}])" if later else r"[^\s\p{L}\p{N}]"
    latin = [_ranges(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind) for kind in "LN"]
    return (
        _pattern(f"[{latin[0]}]", f"[{latin[1]}]", f"[^{LATIN_SPACE}{''.join(latin)}]", f"[{LATIN_SPACE}]", f"[^{LATIN_SPACE}]"),
        "(?V1)" + _pattern(letter, digit, other, r"\s", r"\S"),
    )


def _pattern(letter: str, digit: str, other: str, space: str, solid: str) -> str:
    return rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?{other}+|{space}+(?!{solid})|{space}+"


def _ranges(chars: Iterable[str]) -> str:
    """Characters in ascending order as the inside of a character class."""
    runs = [[c for _, c in run] for _, run in groupby(enumerate(map(ord, chars)), lambda x: x[1] - x[0])]
    return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)


class _Pieces(dict):
    """Ids by piece, encoded when first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        self[piece] = ids = self.encode(piece)
        return ids


class BytePairs:
    def __init__(self, vocabulary: Vocabulary, patterns: tuple[str, str]):
        self.tokens = vocabulary.tokens
        self.byte_ids = [vocabulary.tokens[bytes([b])] for b in range(256)]
        self.bytes_of = {i: t for t, i in vocabulary.tokens.items()} | {i: t.encode() for t, i in vocabulary.added.items()}
        self.merged = {
            (left, right): rank << 32 | vocabulary.tokens[self.bytes_of[left] + self.bytes_of[right]]
            for rank, (left, right) in enumerate(vocabulary.merges, 1)
        }
        self.together = {t[i : i + 2] for t in vocabulary.tokens for i in range(len(t) - 1)}
        self.split_latin, self.split = re.compile(patterns[0]), regex.compile(patterns[1])
        self.added = vocabulary.added
        self.find_added = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        self.known = _Pieces(self._piece)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        start = 0
        for found in self.find_added.finditer(text) if self.find_added else ():
            ids.extend(self._plain(text[start : found.start()]))
            ids.append(self.added[found.group()])
            start = found.end()
        ids.extend(self._plain(text[start:] if start else text))
        return ids

    def decode(self, ids) -> str:
        return b"".join(map(self.bytes_of.get, ids, repeat(b""))).decode("utf-8", "replace")

    def _plain(self, text: str) -> Iterator[int]:
        try:
            text.encode("latin-1")
            pieces = self.split_latin.findall(text)
        except UnicodeEncodeError:
            pieces = self.split.findall(text)
        return chain.from_iterable(map(self.known.__getitem__, pieces))

    def _piece(self, text: str) -> tuple[int, ...]:
        piece = text.encode()
        cuts = [i for i in range(1, len(piece)) if piece[i - 1 : i + 1] not in self.together]
        return tuple(chain.from_iterable(self._fragment(piece[a:b]) for a, b in zip([0, *cuts], [*cuts, len(piece)])))

    def _fragment(self, fragment: bytes) -> list[int]:
        ids = [self.byte_ids[b] for b in fragment]
        return self._merge_short(ids) if len(ids) <= SHORT_FRAGMENT else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        find = self.merged.get
        found = [find(pair, NEVER) for pair in zip(ids, ids[1:])]
        while found and (best := min(found)) != NEVER:
            i = found.index(best)
            ids[i] = best & ID_BITS
            del ids[i + 1], found[i]
            if i:
                found[i - 1] = find((ids[i - 1], ids[i]), NEVER)
            if i < len(found):
                found[i] = find((ids[i], ids[i + 1]), NEVER)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges in the same order, from a heap over a linked list."""
        find, end = self.merged.get, len(ids)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(m, i) for i, pair in enumerate(zip(ids, ids[1:])) if (m := find(pair))]
        heapify(heap)
        while heap:
            m, i = heappop(heap)
            j = after[i]
            if ids[i] < 0 or j >= end or find((ids[i], ids[j])) != m:
                continue
            ids[i], ids[j] = m & ID_BITS, -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if m := find((ids[i], ids[k])):
                    heappush(heap, (m, i))
            if (h := before[i]) >= 0 and (m := find((ids[h], ids[i]))):
                heappush(heap, (m, h))
        return [i for i in ids if i >= 0]


class Codec:
    """Encoding and decoding columns with one vocabulary file, read on Spark's driver and sent to the tasks."""

    def __init__(self, spark: SparkSession, path: str):
        ship_package(spark)
        self._shared = spark.sparkContext.broadcast((path, read_vocabulary(path), split_patterns()))

    def encode(self, text: Column) -> Column:
        """The ids of a text, ``array<int>``."""
        shared = self._shared

        @F.arrow_udf("array<int>")
        def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pairs = _byte_pairs(shared)
            for batch in texts:
                yield _in_slices(batch, pa.list_(pa.int32()), lambda text: pairs.encode(text) if text else [])

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """The text of ids; bytes that are no UTF-8 become U+FFFD."""
        shared = self._shared

        @F.arrow_udf("string")
        def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pairs = _byte_pairs(shared)
            for batch in batches:
                yield _in_slices(batch, pa.string(), lambda ids: pairs.decode(ids or ()))

        return decoded(ids)

    def digests(self, text: Column) -> Column:
        """How many ids a text has, and SHA-256 of the ids, joined by commas, and of the text they decode to.

        All in one pass, so that neither ids nor texts leave the Python worker.
        """
        shared = self._shared

        @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
        def digested(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pairs = _byte_pairs(shared)
            for batch in texts:
                yield _in_slices(batch, DIGESTS, lambda text: _digested(pairs, text))

        return digested(text)


DIGESTS = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])


def _digested(pairs: BytePairs, text: str | None) -> dict[str, int | str]:
    ids = pairs.encode(text) if text else []
    return {
        "n_tokens": len(ids),
        "ids_sha256": sha256(",".join(map(str, ids)).encode()).hexdigest(),
        "decoded_sha256": sha256(pairs.decode(ids).encode()).hexdigest(),
    }


def _in_slices(batch: pa.Array, to: pa.DataType, convert) -> pa.Array:
    """Convert a batch a few rows at a time, since ids as Python objects take many times their size."""
    parts = [pa.array([convert(v) for v in batch.slice(i, SLICE_ROWS).to_pylist()], to) for i in range(0, len(batch), SLICE_ROWS)]
    return pa.concat_arrays(parts) if parts else pa.array([], to)


_built: dict[str, BytePairs] = {}


def _byte_pairs(shared) -> BytePairs:
    """One encoder a Python worker, kept from task to task."""
    path, vocabulary, patterns = shared.value
    if path not in _built:
        _built.clear()
        _built[path] = BytePairs(vocabulary, patterns)
    return _built[path]


def round_trip(docs: DataFrame, id_col: str, text_col: str, vocabulary: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` for every row."""
    codec = Codec(docs.sparkSession, vocabulary)
    ids = docs.select(F.col(id_col).alias("doc_id"), codec.encode(F.col(text_col)).alias("ids"))
    return ids.withColumn("decoded", codec.decode(F.col("ids")))


def encoded_documents(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    codec = Codec(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", codec.digests(F.col("text")).alias("of")).select("doc_id", "of.*")
