"""Repair of conversations: the cheapest edits that give turns of a user and an assistant in turn, by block tables.

A sound conversation is empty, or an optional system turn followed by one or
more pairs of a user and an assistant turn, none of them blank or a repetition.
Turns can be kept (free), given the role that is due (2), deleted (3) or
inserted empty (2). Blank and repeated turns must go; a turn that stays though it
ends without a full stop, question or exclamation mark adds 1.

What a suffix of the conversation costs depends only on the role due at its
start, so four costs describe it. Less the least of them, few such vectors exist.
A table gives, for each vector and each block of :data:`BLOCK` turns, the vector
before the block, so costs take one lookup a block (the method of the Four
Russians). Edits are then traced from the start: each block is expanded backward,
and of equally cheap edits the first by name is taken, which makes the list of
edits the least of all cheapest ones.

Turns are told apart by :data:`KINDS` symbols. A task holds one byte a turn of a
conversation, never its texts, which stream past in order.

Turns without a number come first. Turns with equal numbers go by role, then by a
digest of role and text. A null text is blank, a null role is no role. Rows
without a conversation's id form one conversation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from brickyard.runtime import run_dir, ship_package

DELETE, INSERT, RELABEL, CUT_SHORT = 3, 2, 2, 1
BLOCK = 4
# Symbols: initial of the role, s u a or another, 0 to 3; 4 more if cut short; 8 must go; 9 pads the last block.
KINDS = 10
MUST_GO, PAD = 8, 9

# What may come next: nothing said yet, after the system's turn, after the user's, after the assistant's.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# The state after the only turn that can be inserted or relabelled there, a user's or an assistant's.
DUE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
# Costs when no turn is left: an open question lacks its answer, a system turn lacks both.
END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, ...]


def _kept(state: int, role: int) -> int | None:
    """The state after keeping a turn of the role with this symbol, if it may stand there."""
    if role == 0:
        return AFTER_SYSTEM if state == START else None
    return DUE[state] if role == (2 if state == AFTER_USER else 1) else None


def _options(after: Costs, symbol: int, state: int) -> Iterator[tuple[int, str, int]]:
    """``(cost, edit, next state)`` of each way to deal with a turn, given what the rest costs after it."""
    yield DELETE + after[state], "D", state
    if symbol != MUST_GO:
        stays = CUT_SHORT * (symbol // 4)
        if (kept := _kept(state, symbol % 4)) is not None:
            yield stays + after[kept], "K", kept
        yield RELABEL + stays + after[DUE[state]], "R", DUE[state]


def before(after: Costs, symbol: int) -> Costs:
    """Costs of a turn and all that follows, given those of what follows."""
    if symbol == PAD:
        return after
    costs = [min(_options(after, symbol, state))[0] for state in range(4)]
    for _ in range(3):
        costs = [min(c, INSERT + costs[DUE[state]]) for state, c in enumerate(costs)]
    return tuple(costs)


@cache
def block_table() -> tuple[list[Costs], np.ndarray, np.ndarray]:
    """All cost vectors, and for each of them and each block of turns the number of the vector before it and what it adds."""
    vectors, number = [END], {END: 0}
    steps: list[list[tuple[int, int]]] = []
    for vector in vectors:  # grows on the way
        row = []
        for symbol in range(KINDS):
            costs = before(vector, symbol)
            least = min(costs)
            level = tuple(c - least for c in costs)
            if level not in number:
                number[level] = len(vectors)
                vectors.append(level)
            row.append((number[level], least))
        steps.append(row)
    to, added = np.array(steps).transpose(2, 0, 1)
    there, cost = to, added
    for _ in range(BLOCK - 1):  # one more turn before those of the table so far
        there, cost = (np.moveaxis(x, -1, 1).reshape(len(vectors), -1) for x in (to[there], cost[..., None] + added[there]))
    return vectors, there, cost


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The least cost of a repair, and its edits: ``D``\\ elete, ``I``\\ nsert, ``K``\\ eep, ``R``\\ elabel."""
    vectors, there, cost = block_table()
    padded = np.frombuffer(turns + bytes([PAD]) * (-len(turns) % BLOCK), np.uint8).reshape(-1, BLOCK)
    codes = padded @ (KINDS ** np.arange(BLOCK - 1, -1, -1))
    at, total, ends = 0, 0, np.zeros(len(codes), np.int16)
    for k in range(len(codes) - 1, -1, -1):
        ends[k] = at
        total += int(cost[at, codes[k]])
        at = int(there[at, codes[k]])
    total += vectors[at][START]
    edits, state = [], START
    for block, end in zip(padded, ends):
        costs = [vectors[end]]
        for symbol in block[::-1].tolist():
            costs.append(before(costs[-1], symbol))
        for symbol, here, after in zip(block.tolist(), costs[:0:-1], costs[-2::-1]):
            done = symbol == PAD
            while not done:
                ways = [*_options(after, symbol, state), (INSERT + here[DUE[state]], "I", DUE[state])]
                edit, state = min(way[1:] for way in ways if way[0] == here[state])
                edits.append(edit)
                done = edit != "I"
    while END[state]:
        edits.append("I")
        state = DUE[state]
    return total, "".join(edits)


def _prepared(turns: DataFrame, id_col: str, number_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = F.coalesce(F.col(role_col), F.lit(" ")), F.coalesce(F.col(text_col), F.lit(" "))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    return turns.select(F.col(id_col).alias("id"), F.col(number_col).alias("number"), role.alias("role"), text.alias("text"), digest.alias("digest"))


def _in_order() -> list:
    return [F.asc_nulls_first("number"), F.asc("role"), F.asc("digest")]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            yield from batch.slice(start, 1000).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, most: int = 1000, most_text: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of at most so many rows, or of little more text than the bound."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text") or "")
        if len(held) == most or size > most_text:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _mapped(df: DataFrame, fn: Callable[[Iterator[dict]], Iterator[dict]], columns: str) -> DataFrame:
    """Map ordered rows to rows with the ``id`` of ``df`` and the named columns."""
    schema = StructType([StructField("id", df.schema["id"].dataType), *StructType.fromDDL(columns).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        yield from _batches(fn(_rows(batches)), to_arrow_schema(schema))

    return df.mapInArrow(run, schema)


def _audited(rows: Iterator[dict]) -> Iterator[dict]:
    """Faults, cost and edits of each conversation, from its turns in order."""
    for key, turns in groupby(rows, lambda r: r["id"]):
        faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        symbols, initial, numbers, first, last = bytearray(), None, 0, None, None
        for turn in turns:
            if turn["number"] is not None and (last is None or turn["number"] != last):
                numbers, last = numbers + 1, turn["number"]
                first = last if first is None else first
            if initial is not None and initial + turn["initial"] not in ("su", "ua", "au"):
                faults["illegal"] += 1
            initial = turn["initial"]
            if turn["fault"]:
                faults[turn["fault"]] += 1
            role = "sua".find(initial) % 4 if initial else 3
            symbols.append(role + 4 * (turn["fault"] == "truncated") if turn["fault"] in (None, "truncated") else MUST_GO)
        cost, edits = cheapest_edits(bytes(symbols))
        yield {"id": key, "gaps": last - first + 1 - numbers if numbers else 0, **faults, "cost": cost, "edits": edits}


AUDIT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, edits string"


def audits(turns: DataFrame, id_col: str, number_col: str, role_col: str, text_col: str) -> DataFrame:
    """One row a conversation: missing turn numbers, turns by their first fault, wrongly neighbouring roles, cost and edits.

    Texts stay where they are read; the shuffles carry digests.
    """
    ship_package(turns.sparkSession)
    rows = _prepared(turns, id_col, number_col, role_col, text_col)
    said = F.regexp_replace("text", r"[\x20\x09-\x0D]+$", "")
    plain = F.when(said == "", "blank").when(~F.substring(said, -1, 1).isin(".", "?", "!"), "truncated")
    narrow = rows.select("id", "number", F.substring("role", 1, 1).alias("initial"), "role", "digest", plain.alias("fault"))
    again = F.row_number().over(Window.partitionBy("id", "digest").orderBy(F.asc_nulls_first("number"))) > 1
    marked = narrow.withColumn("again", again)
    fault = F.when((F.col("fault") == "blank").eqNullSafe(True), "blank").when(F.col("again"), "duplicate").otherwise(F.col("fault"))
    # Of equal turns with equal numbers the one that stays comes first.
    ordered = marked.repartition("id").sortWithinPartitions("id", *_in_order(), "again").select("id", "number", "initial", fault.alias("fault"))
    return _mapped(ordered, _audited, AUDIT).withColumnRenamed("id", id_col)


def _repaired(rows: Iterator[dict]) -> Iterator[dict]:
    """Turns of the repaired conversations. Each conversation's edits come before its turns."""
    for key, turns in groupby(rows, lambda r: r["id"]):
        place, state = 0, START
        for edit in next(turns)["edits"]:
            turn = {"role": None, "text": ""} if edit == "I" else next(turns)
            if edit == "D":
                continue
            role = turn["role"] if edit == "K" else ("assistant" if state == AFTER_USER else "user")
            state = AFTER_SYSTEM if role[0] == "s" else DUE[state]
            place += 1
            yield {"id": key, "place": place, "role": role, "text": turn["text"]}


def repaired(turns: DataFrame, found: DataFrame, id_col: str, number_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns after repair: the conversation's id, ``place`` from 1, ``role`` and ``text``.

    ``found`` holds the result of :func:`audits`. Each conversation lies whole and in order in one partition.
    """
    ship_package(turns.sparkSession)
    rows = _prepared(turns, id_col, number_col, role_col, text_col).withColumn("edits", F.lit(None).cast("string"))
    both = rows.unionByName(found.select(F.col(id_col).alias("id"), "edits"), allowMissingColumns=True)
    ordered = both.repartition("id").sortWithinPartitions("id", F.desc_nulls_last("edits"), *_in_order()).select("id", "edits", "role", "text")
    return _mapped(ordered, _repaired, "place bigint, role string, text string").withColumnRenamed("id", id_col)


def _digested(rows: Iterator[dict]) -> Iterator[dict]:
    for key, turns in groupby(rows, lambda r: r["id"]):
        digest = sha256()
        for turn in turns:
            digest.update(f"{chr(10) if turn['place'] > 1 else ''}{turn['role']}:{turn['text']}".encode())
        yield {"id": key, "sha256": digest.hexdigest()}


def transcript_digests(repaired_turns: DataFrame, id_col: str) -> DataFrame:
    """SHA-256 of each conversation's transcript, a line ``role:text`` a turn, to tell changed conversations.

    Takes the result of :func:`repaired` as it is, in order. A conversation that lost all turns has no row.
    """
    return _mapped(repaired_turns.withColumnRenamed(id_col, "id"), _digested, "sha256 string").withColumnRenamed("id", id_col)


def repaired_with_digests(turns: DataFrame, id_col: str, number_col: str, role_col: str, text_col: str) -> DataFrame:
    """:func:`audits` with the digest of each repaired transcript, that of no text for conversations without turns."""
    spark = turns.sparkSession
    folder = run_dir(spark, "conversation_repair")
    audits(turns, id_col, number_col, role_col, text_col).write.parquet(folder)
    found = spark.read.parquet(folder)
    digests = transcript_digests(repaired(turns, found, id_col, number_col, role_col, text_col), id_col).withColumnRenamed(id_col, "of")
    joined = found.join(digests, F.col(id_col).eqNullSafe(F.col("of")), "left").drop("of")
    return joined.withColumn("sha256", F.coalesce("sha256", F.lit(sha256().hexdigest())))
