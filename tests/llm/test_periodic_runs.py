"""Periodic runs against a search of every period, on made-up texts of few words."""

import random

import pytest

from brickyard.llm import periodic_runs


def runs_by_search(words):
    found = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            run = words[start : start + length]
            smallest = not any(run[p:] == run[: length - p] for p in range(1, period))
            if at > start and smallest and length >= max(6, 4 * period):
                found.add((start, length, period))
            at += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    kinds, words = rng.choice([1, 2, 2, 3, 5]), []
    for _ in range(rng.randint(0, 8)):
        stretch = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(1, 13))]
        words += (stretch * rng.randint(1, 9))[: rng.randint(1, 90)]
    return words


@pytest.mark.parametrize("chunk_words", [40, 1 << 17])
def test_runs_equal_a_search_of_every_period(monkeypatch, chunk_words):
    monkeypatch.setattr(periodic_runs, "CHUNK_WORDS", chunk_words)
    rng = random.Random(1)
    texts = [made_up_words(rng) for _ in range(1500)]
    runs, collapsed = periodic_runs.runs_of_texts([" ".join(w) for w in texts])
    for words, found, left in zip(texts, runs, collapsed):
        want = runs_by_search(words)
        assert [(r["start"], r["length"], r["period"]) for r in found] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert left == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_odd_texts_and_other_columns(spark):
    texts = [None, "", " \n", "a a a a a", " a\ta a a\na a ", "x " + "b c " * 4 + "d " * 7, "é " * 9, "long " * 50_000, "e f"]
    docs = spark.createDataFrame([(i % 3, t, "kept") for i, t in enumerate([*texts, texts[4]])], "doc_id int, text string, runs string")
    rows = periodic_runs.with_runs(docs, "text", "found").select("runs", "text", "found", periodic_runs.strongest("found.runs").alias("best")).collect()
    assert {r.runs for r in rows} == {"kept"} and len(rows) == 10
    by_text = {r.text: r for r in rows}
    found = {t: [tuple(run) for run in r.found.runs] for t, r in by_text.items()}
    assert found == {None: [], "": [], " \n": [], texts[3]: [], texts[4]: [(0, 6, 1)], texts[5]: [(1, 8, 2), (9, 7, 1)], texts[6]: [(0, 9, 1)], texts[7]: [(0, 50_000, 1)], "e f": []}
    assert by_text[texts[5]].found.collapsed == "x b c d" and tuple(by_text[texts[5]].best) == (9, 7, 1)
    assert by_text[None].best is None and by_text[None].found.collapsed == ""
    assert periodic_runs.with_runs(docs.limit(0), "text", "found").count() == 0
    with pytest.raises(ValueError):
        periodic_runs.with_runs(docs, "text", "runs")
