"""The trusted-text rules against plain Python on small made-up texts, odd rows included."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from brickyard.llm import target_likeness

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    good = [" ".join(rng.choices(["river", "stone", "walks", "under", "light", "early", "green"], k=80)) for _ in range(30)]
    bad = [" ".join(rng.choices(["win##", "cash$$", "now!!", "click|", "river"], k=80)) for _ in range(30)]
    odd = [None, "", " \t\n", "one", "one two three", "a b c a b c d", "line one\nline one\n \n \nlast", " x y z \x0b#", "same " * 120, good[0], good[0]]
    return good + bad + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns whose names the operator uses itself.
    return spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(texts)], "doc_id long, text string, words string, id int").repartition(4)


def measures(text):
    words, seen, repeated = WORD.findall(text or ""), set(), 0
    windows, covered = Counter(zip(words, words[1:], words[2:])), set()
    for i in range(len(words) - 2):
        if windows[tuple(words[i : i + 3])] > 1:
            covered |= {i, i + 1, i + 2}
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_measures_and_verdicts(spark, docs, texts):
    trusted = spark.createDataFrame([(i,) for i in [*range(20), 0, None, 9999]], "trusted_id long")
    rows = {r.doc_id: r for r in target_likeness.judged(docs, "doc_id", "text", trusted).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(text), text
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    unlike = {i: r.score for i, r in rows.items() if i < 60}
    assert min(unlike[i] for i in range(30)) > 0 > target_likeness.LEAST_RATIO > max(unlike[i] for i in range(30, 60))
    assert all(r.kept == (not r.base_failed and r.score >= target_likeness.LEAST_RATIO) for r in rows.values())


def test_scores_are_mean_log_ratios_over_words_and_pairs(spark, docs, texts):
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    hashed = target_likeness.with_words(rows).select("doc_id", F.concat("words_hashed", "pairs").alias("all")).collect()
    buckets = {r.doc_id: [h % target_likeness.BUCKETS for h in r.all] for r in hashed}
    raw = Counter(b for of in buckets.values() for b in of)
    target = Counter(b for i in range(20) for b in buckets[i])
    share = target.total() / raw.total()
    ratio = {b: math.log((target[b] + target_likeness.PRIOR) / (n * share + target_likeness.PRIOR)) for b, n in raw.items()}
    trusted = spark.createDataFrame([(i,) for i in range(20)], "id long")
    for r in target_likeness.judged(docs, "doc_id", "text", trusted).collect():
        of = buckets[r.doc_id]
        assert len(of) == max(2 * r.n_words - 1, 0)
        assert r.score == pytest.approx(sum(ratio[b] for b in of) / len(of) if of else 0.0)


def test_empty_table_and_no_trusted_text(spark, docs):
    nobody = spark.createDataFrame([], "id long")
    assert target_likeness.judged(docs.limit(0), "doc_id", "text", nobody).count() == 0
    assert {r.score for r in target_likeness.judged(docs, "doc_id", "text", nobody).collect()} == {0.0}
