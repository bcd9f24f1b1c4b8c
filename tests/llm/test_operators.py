"""The text operators against plain Python on small made-up texts, odd rows included."""

import os
import random
import re
import zlib
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brickyard.llm import byte_pairs, contamination, fingerprints, jaccard_join, language_model, page_text, quality, repeats, sharding, token_counts
from brickyard.llm.vocabulary import read_vocabulary
from brickyard.runtime import shared_dir

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_up_texts() -> list[str | None]:
    """Invented words, with copies, near copies, shared passages, one long text and odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abdeiklmnorstué", k=rng.randint(2, 9))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 160))) for _ in range(60)]
    near = texts[0].split()
    texts += [texts[0], texts[1], texts[1], " ".join([*near[:-1], "other"]), texts[2] + "\n" + texts[3], "x " + texts[4][40:] + " tail"]
    texts += [None, "", " \n\t", "one", "one two", "ONE Two", "a" * 900, "ab " * 300, "<|endoftext|> Ünïcode　漢字 <|endoftext|>", " ".join(rng.choices(words, k=6000))]
    return texts


def python_steps(frame, capsys) -> list[str]:
    """The steps of a plan that each need a Python worker; where they follow one another, a task holds several at once."""
    capsys.readouterr()
    frame.explain()
    return re.findall(r"\w*(?:EvalPython|InArrow|InPandas)\b", capsys.readouterr().out)


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i if i != 7 else None, t, "row", i) for i, t in enumerate(texts)]
    # Columns whose names the operators use themselves.
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, row string, chunk int").repartition(3)


@pytest.fixture(scope="module")
def empty(docs, spark):
    return spark.createDataFrame([], docs.schema)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_byte_pairs_equal_the_tokenizer_library(docs, texts, empty):
    library = Tokenizer.from_file(VOCABULARY)
    for row in byte_pairs.round_trip(docs, "chunk", "text", VOCABULARY).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids and row.decoded == library.decode(ids, skip_special_tokens=False)
    assert byte_pairs.round_trip(empty, "doc_id", "text", VOCABULARY).count() == 0


def test_byte_pair_digests_are_those_of_ids_and_decoded_text(spark, docs, texts, tmp_path):
    library = Tokenizer.from_file(VOCABULARY)
    docs.select(F.col("chunk").alias("doc_id"), "text").write.parquet(f"{tmp_path}/documents.parquet")
    rows = byte_pairs.encoded_documents(spark, str(tmp_path), VOCABULARY).collect()
    for row in rows:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(row)[1:] == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(decoded.encode()).hexdigest())
    assert len(rows) == len(texts) + 1


def test_token_counts_equal_greedy_longest_match(docs, texts, empty):
    tokens = frozenset(read_vocabulary(VOCABULARY).tokens)

    def pieces(word: bytes) -> int:
        n = 0
        while word:
            word = word[max(k for k in range(1, len(word) + 1) if word[:k] in tokens) :]
            n += 1
        return n

    for row in token_counts.with_token_counts(docs, "text", tokens).where("chunk < 75").collect():
        words = (texts[row.chunk] or "").encode().split()
        assert tuple(row.token_counts) == (len(words), sum(pieces(b" " + w) for w in words))
    assert token_counts.with_token_counts(empty, "text", tokens).count() == 0


def test_repeats_equal_a_count_of_all_strings(docs, texts, empty, capsys):
    rows = [(t or "").encode() for t in [*texts, texts[0]]]
    seen = Counter(b[i : i + 200] for b in rows for i in range(len(b) - 199))
    want = {}
    for number, b in enumerate(rows[:-1]):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            gone[i : i + 200] |= seen[b[i : i + 200]] > 1
        want[number] = bytes(x for x, cut in zip(b, gone) if not cut)
    got = repeats.cut_repeats(docs, "text").collect()
    assert len(got) == len(rows) and all(bytes(r.kept) == want[r.row.chunk] and r.n_removed == r.n_bytes - len(r.kept) for r in got)
    cut = repeats.without_repeats(docs, "text")
    assert cut.columns == docs.columns and cut.where("text is null").count() == 1
    assert repeats.without_repeats(empty, "text").count() == 0
    assert python_steps(cut, capsys) == ["FlatMapCoGroupsInArrow"]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (2, 50)])
def test_similar_documents_equal_all_pairs(docs, texts, width, percent):
    rows = [*enumerate(texts), (0, texts[0])]
    sets = [{tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if (w := words_of(t)) else set() for _, t in rows]
    links = [[j for j, b in enumerate(sets) if i != j and a and 100 * len(a & b) >= percent * len(a | b)] for i, a in enumerate(sets)]
    least = [i for i, _ in rows]
    for _ in rows:
        least = [min([least[i], *(least[j] for j in links[i])]) for i in range(len(rows))]
    got = jaccard_join.similar_documents(docs, "chunk", "text", width, percent)
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in got.collect()) == sorted(
        (i, len(s), c, len(k)) for (i, _), s, c, k in zip(rows, sets, least, links)
    )


def test_one_of_each_group_stays(docs, texts, empty):
    kept = [r.chunk for r in jaccard_join.one_of_each_group(docs, "chunk", "text", 3, 90).collect()]
    assert len(kept) == len(set(kept)) and 0 in kept and not {60, 61, 62} & set(kept)
    assert {i for i, t in enumerate(texts) if not words_of(t)} <= set(kept)
    assert jaccard_join.one_of_each_group(empty, "doc_id", "text").count() == 0


@pytest.mark.parametrize(("small", "large", "percent"), [(11, 18, 60), (11, 12, 60), (4, 5, 50), (40, 50, 80)])
def test_similar_sets_share_a_signature_whatever_their_sizes(small, large, percent):
    rng = np.random.default_rng(1)
    for _ in range(50):
        items = rng.integers(0, 1 << 63, large, np.uint64)
        for factor in (1.1, 1.5):
            assert np.intersect1d(*[jaccard_join.signatures(np.sort(s), percent, factor) for s in (items[:small], items)]).size


@pytest.mark.parametrize(("small", "large", "percent"), [(9, 10, 90), (41, 45, 90), (80, 100, 80), (11, 18, 60), (2, 5, 40)])
def test_similar_sets_show_enough_of_the_same_shingles(small, large, percent):
    rng = np.random.default_rng(3)
    for _ in range(200):
        items = rng.integers(0, 1 << 63, large).astype(np.uint64)
        (few, needs), (many, asks) = (jaccard_join.shown(np.sort(s), percent) for s in (items[:small], items))
        assert len(np.intersect1d(few, many)) >= max(needs, asks) > 0


def test_only_texts_that_may_have_a_similar_one_are_signed(spark, monkeypatch):
    fetched, wanted = jaccard_join._fetched, []
    monkeypatch.setattr(jaccard_join, "_fetched", lambda texts, keys: wanted.append(keys.count()) or fetched(texts, keys))
    rows = [(i, " ".join(f"w{i}-{j}" for j in range(60))) for i in range(50)]
    rows.append((50, rows[0][1] + " end"))
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "id long, text string"), "id", "text", 3, 90).collect()
    assert wanted == [2, 2] and sorted(r.doc_id for r in got if r.n_links) == [0, 50]


def test_many_short_sets_are_compared_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MEMBERS", 20)
    rows = [(i, " ".join(f"w{j}" for j in range(40)) + f" end{i}") for i in range(60)]
    groups, compare = [], jaccard_join.linked_components

    def components(links, left, right):
        groups.append(links.count())
        return compare(links, left, right)

    monkeypatch.setattr(jaccard_join, "linked_components", components)
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "id long, text string"), "id", "text", 3, 90).collect()
    assert {r.component_id for r in got} == {0} and {r.n_links for r in got} == {59}
    assert groups[1] > 60  # each set is compared once for each block


def test_groups_with_null_or_repeated_ids_stay_apart(spark):
    rows = [(1, "a a b"), (2, "a a b"), (1, "c d e"), (3, "c d e"), *[(None, t) for t in ("f g h", "f g h", "i j k", "i j k")]]
    kept = jaccard_join.one_of_each_group(spark.createDataFrame(rows, "id long, text string"), "id", "text").collect()
    assert sorted(r.text for r in kept) == ["a a b", "c d e", "f g h", "i j k"]


def test_a_large_cluster_is_compared_in_blocks(spark, monkeypatch):
    base = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*base, f"end{i}"])) for i in range(40)]
    monkeypatch.setattr(jaccard_join, "BLOCK", 500)
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "id long, text string"), "id", "text", 3, 90).collect()
    assert {r.component_id for r in got} == {0} and {r.n_links for r in got} == {39}


def test_shards_are_even_and_positions_have_no_gaps(docs, texts, empty):
    rows = sharding.assign_shards(docs, "doc_id", "text", 5).collect()
    loads = Counter()
    for shard in {r.shard for r in rows}:
        held = [r for r in rows if r.shard == shard]
        assert sorted(r.position for r in held) == list(range(len(held)))
        loads[shard] = sum(r.size for r in held)
    assert sum(loads.values()) == sum(len((t or "").encode()) + 16 for t in [*texts, texts[0]])
    assert {r.text_crc32 for r in rows} == {zlib.crc32((t or "").encode()) for t in texts}
    assert sharding.assign_shards(empty, "doc_id", "text", 5).count() == 0


def test_rebalancing_moves_few_slots():
    rng = random.Random(2)
    sizes = {slot: rng.randint(1, 1000) for slot in range(sharding.SLOTS)}
    before = sharding.rebalance(sharding.first_map(), sizes, 10)
    after = sharding.rebalance(before, sizes, 11)
    load = Counter()
    for slot, shard in after.items():
        load[shard] += sizes[slot]
    assert max(load.values()) - min(load.values()) <= 1000
    assert sum(before[s] != after[s] for s in sizes) < sharding.SLOTS / 8


def test_fingerprints_estimate_and_merge(spark):
    a, b = [f"a{i}" for i in range(3000)], [f"b{i}" for i in range(1500)]
    texts = spark.createDataFrame([(" ".join(a), " ".join([*a[:1500], *b]), "")], "x string, y string, z string")
    s = texts.select(*[fingerprints.sketch(F.col(c)).alias(c) for c in "xyz"])
    near, same, count, inside, none = s.select(
        fingerprints.resemblance(F.col("x"), F.col("y")), fingerprints.resemblance(F.col("x"), F.col("x")),
        fingerprints.distinct_shingles(F.col("x")), fingerprints.containment(F.col("x"), F.col("y")), F.size("z"),
    ).first()
    assert abs(near - 1 / 3) < 0.13 and same == 1 and abs(count / 2996 - 1) < 0.3 and abs(inside - 0.5) < 0.2 and none == 0
    parts = s.select(F.explode(F.array("x", "y", "z")).alias("s")).withColumn("k", F.lit(1))
    assert fingerprints.merge_by_key(parts, "k", "s").first().sketch == s.select(fingerprints.merged(F.col("x"), F.col("y"))).first()[0]


def test_next_document_wraps_around(spark, texts):
    rows = [(i, t or "") for i, t in enumerate(texts)]
    got = fingerprints.with_next_document(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), ["text"]).collect()
    assert {r.doc_id: r.next_text for r in got} == {i: rows[i - 1][1] for i, _ in rows}


@pytest.mark.parametrize("block", [8 << 20, 300])
def test_contamination_equals_a_search_for_every_window(spark, docs, texts, empty, monkeypatch, capsys, block):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
    items = [(1, texts[3][:200]), *[(2, re.sub("[a-z]", lambda m: m[0].upper(), texts[5]))] * 2, (3, "one two"), (4, None), (None, "!?"), (5, " ".join(texts[75].split()[50:75]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def plain(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = [(str(i), w[a : a + 10]) for i, t in items if (w := plain(t)) for a in range(max(1, len(w) - 9))]
    for row in contamination.with_matches(docs, "text", benchmark, "item_id", "text").collect():
        words = plain(texts[row.chunk])
        hits = {(i, a + k) for i, w in windows for a in range(len(words) - len(w) + 1) if words[a : a + len(w)] == w for k in range(len(w))}
        assert row.matches.n_words == len(words)
        assert {k for s in row.matches.spans for k in range(s["first"], s["end"])} == {k for _, k in hits}
        assert row.matches.items == sorted({i for i, _ in hits})
    clean = contamination.decontaminated(docs, "text", benchmark, "item_id", "text")
    assert python_steps(clean, capsys) == ["MapInArrow"]
    assert clean.columns == docs.columns and clean.where("chunk = 5").count() == 0
    assert contamination.with_matches(docs, "text", benchmark.limit(0), "item_id", "text").where("size(matches.spans) > 0").count() == 0


def test_quality_is_learnt_and_holds_on_other_texts(spark, docs, empty):
    rng = random.Random(1)
    good = [" ".join(rng.choices(["river", "stone", "green", "house", "walks"], k=30)) for _ in range(80)]
    bad = [" ".join(rng.choices(["WIN!!", "CASH!!", "click", "click"], k=30)) for _ in range(80)]
    rows = [(i, t, int(i < 80)) for i, t in enumerate(good + bad)]
    known = spark.createDataFrame([r for r in rows if r[0] % 4], "id long, text string, label int")
    # Labels of unknown ids and repeated or null labels change nothing.
    labels = known.select("id", "label").union(spark.createDataFrame([(-1, 1), (1, 1), (2, None), (None, 0)], "id long, label int"))
    model = quality.fit(known, labels, "id", "text", "label")
    assert model[1] == quality.fit(known, known, "id", "text", "label")[1]
    others = spark.createDataFrame([r for r in rows if not r[0] % 4], "id long, text string, label int")
    assert all((r.s > 0.5) == r.label for r in others.withColumn("s", quality.score(spark, model, F.col("text"))).collect())
    assert docs.select(quality.score(spark, model, F.col("text")).alias("s")).where("s between 0 and 1").count() == docs.count()
    assert quality.fit(known, known.limit(0), "id", "text", "label")[1] == 0


def test_language_model_counts_and_beats_plain_counts(docs, texts, empty):
    held = F.coalesce(F.col("chunk") % 5 == 0, F.lit(False))
    model = language_model.train(docs, "text", ~held)
    tokens = [[*words_of(t), ""] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    assert model.training_tokens == counts.total()
    rows = language_model.score_texts(docs, "text", model).collect()
    for r in rows:
        words = tokens[r.row.chunk]
        base = sum(np.log10((counts[w] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words)) and r.base_score == pytest.approx(base)
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)
    nothing = language_model.train(empty, "text", F.lit(True))
    assert language_model.score_texts(docs, "text", nothing).count() == docs.count()


def test_language_model_keeps_only_the_last_sweeps_on_disk(spark):
    runs = Path(shared_dir(spark).removeprefix("file:")) / "brickyard/language-model"
    before = set(runs.glob("*"))
    language_model.train(spark.createDataFrame([("a b a b",), (None,)], "text string"), "text", F.lit(True))
    (run,) = set(runs.glob("*")) - before
    assert len(list(run.glob("pairs-*"))) == 2 < language_model.BURN_IN + language_model.SWEEPS


def test_pairs_have_one_name_in_python_and_in_spark(spark):
    pairs = np.random.default_rng(1).integers(-(2**63), 2**63, (2, 500))
    named = spark.createDataFrame(pd.DataFrame({"context": pairs[0], "word": pairs[1]})).select(language_model._pair_name(F.col("context"), F.col("word")).alias("pair"))
    assert [r.pair for r in named.collect()] == language_model.pair_names(*pairs).tolist()


def test_language_model_learns_what_follows_each_word(spark):
    rng = random.Random(3)
    # Made-up words that end alike; each decides the next.
    rows = [(i, " ".join(f"word{k}ing next{k}" for k in rng.choices(range(60), k=50))) for i in range(60)]
    docs = spark.createDataFrame(rows, "id int, text string")
    held = F.col("id") % 5 == 0
    model = language_model.train(docs, "text", ~held)
    scored = language_model.score_texts(docs.where(held), "text", model).collect()
    assert len(scored) == 12 and sum(r.score for r in scored) > 0.65 * sum(r.base_score for r in scored)


def test_pages_lose_what_their_host_repeats(spark):
    # Made-up pages; the box has no telling name and never changes.
    page = '<nav>Menu {0}</nav><div class="x1">Always &amp; the same</div><div class="x2"><p>Story <b>n</b>o {0}<p>goes on</div><aside>more</aside><script>"</p>"</script>'
    rows = [(i, "http://a.example/p", page.format(i)) for i in range(6)] + [(6, None, None), (7, "?", "<article><h1>T</h1>a<br>b</article><footer>f</footer>"), (8, "", "plain &lt; text")]
    got = {r.row.id: r.text for r in page_text.extract(spark.createDataFrame(rows, "id int, url string, html string"), "url", "html").collect()}
    assert got == {i: f"Story no {i} goes on" for i in range(6)} | {6: "", 7: "T a b", 8: "plain < text"}


def test_templates_leave_articles_whole(spark):
    # Made-up pages: on one host a story and a notice look alike; on the other, copies of one article share a section.
    rows = [(i, "http://a.example/p", f"<body><div>Story {i}</div><div>fixed words</div></body>") for i in range(6)]
    rows += [(i, "http://b.example/p", f"<div>Page {i}</div><article><section>Text {i}</section></article>") for i in range(6, 12)]
    rows += [(i, "http://b.example/p", f"<div>Page {i}</div><article><section>One text</section><section>Its end</section></article>") for i in range(12, 17)]
    got = {r.row.id: r.text for r in page_text.extract(spark.createDataFrame(rows, "id int, url string, html string"), "url", "html").collect()}
    assert got == {i: f"Story {i}" for i in range(6)} | {i: f"Text {i}" for i in range(6, 12)} | {i: "One text Its end" for i in range(12, 17)}


def test_names_made_from_titles_stay_in_articles():
    # A made-up page.
    parts = '<div class="post-header">Title</div><h2 id="related-work">Work</h2><section id="social-impact">Impact</section><div class="box share">Share</div>'
    assert page_text.main_text(f"<article>{parts}</article>") == "Title Work Impact"
    assert page_text.main_text('<h2 id="related-work">Work</h2><div id="site-footer">Foot</div>') == "Work"


def test_reader_comments_go_and_articles_stay():
    # Made-up pages.
    comments = '<section id="comments">x</section><ol class="comment-list"><li>x</li></ol><div class="userComments">x</div><article class="comment">x</article>'
    assert page_text.main_text(f"<article>Story{comments}</article>{comments}") == "Story"
    assert page_text.main_text(f"<div>Story{comments}</div>") == "Story"
    kept = '<div class="header-image-caption">Caption</div><div id="ad-lib-notes">Notes</div><div class="has-sidebar">Text</div>'
    assert page_text.main_text(f'{kept}<div class="ad-728x90">x</div><div class="sidebar-left">x</div>') == "Caption Notes Text"
    assert page_text.main_text('<article class="post category-comments">Story</article>') == "Story"


@pytest.mark.parametrize("depth", [3, 13, 3000])
def test_fixed_notices_go_at_any_depth(spark, depth):
    # Made-up pages whose class names say nothing.
    page = "<div>" * depth + "<div>Story {0}</div><div class='x1'>The same on all pages</div>" + "</div>" * depth
    rows = [(i, "http://a.example/p", page.format(i)) for i in range(6)]
    docs = spark.createDataFrame(rows, "id int, url string, html string")
    assert {r.row.id: r.text for r in page_text.extract(docs, "url", "html").collect()} == {i: f"Story {i}" for i in range(6)}
    assert page_text.main_text(rows[0][2]) == "Story 0 The same on all pages"


def test_page_columns_may_clash_and_tables_may_be_empty(spark):
    rows = [("h", 1, 2, "t", "http://a.example", "<p>One</p>")] * 2
    docs = spark.createDataFrame(rows, "host string, part int, size int, template string, url string, html string")
    assert [(r.row.host, r.row.template, r.text) for r in page_text.extract(docs, "url", "html").collect()] == [("h", "t", "One")] * 2
    assert page_text.extract(docs.limit(0), "url", "html").count() == 0
