"""The corpus operators that work on single texts, on small made-up rows."""

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from legwise.llm import id_planes, letter_profiles, line_dedup, near_duplicates, outliers, source_mix, tree_search, weak_labels
from legwise.llm.jobs import vocabulary
from legwise.llm.merge_automaton import automaton, decoded, encoded
from legwise.llm.page_text import main_text

DOCS = "doc_id bigint, text string, lang string, source string"
# Made-up texts: null, empty, blank, repeated, very long, and unusual signs.
ODD = [None, "", "  \n ", "a b c", "a b c", "x" * 50_000, "é 日本 \x1c ² <|endoftext|> ''s", "one two\n\none two\n"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "s") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aeth sin'\n\t  é日²_-.!0😀\x1c\x85"), max_size=40))
def test_automaton_encodes_like_the_library(text):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    model = automaton(vocabulary())
    assert model.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert model.decode(model.encode(text).tolist()) == text


def test_encoding_round_trip_of_odd_texts(odd_docs):
    coded = odd_docs.select("text", encoded(F.col("text"), vocabulary()).alias("ids"))
    assert all(r.back == (r.text or "") for r in coded.select("text", decoded(F.col("ids"), vocabulary()).alias("back")).collect())


@given(st.lists(st.integers(0, 2**32 - 1), max_size=300))
def test_planes_round_trip(ids):
    assert id_planes.from_planes(id_planes.to_planes(np.array(ids, "<u4"))).tolist() == ids


def test_token_files_keep_order_and_offsets(spark, odd_docs, no_docs, tmp_path):
    id_planes.write_ids(odd_docs, str(tmp_path / "ids"), vocabulary())
    rows = sorted(id_planes.read_ids(spark, str(tmp_path / "ids")).collect())
    library, start = Tokenizer.from_str(vocabulary()), 0
    for row, text in zip(rows, ODD, strict=True):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    id_planes.write_ids(no_docs, str(tmp_path / "none"), vocabulary())
    assert id_planes.read_ids(spark, str(tmp_path / "none")).count() == 0


def test_languages_are_told_apart(spark, odd_docs, no_docs):
    # Made-up training texts.
    rows = [(1, "the house and the garden with the tree", "en", "s"), (2, "das haus und der garten mit dem baum", "de", "s")]
    profiles = letter_profiles.learn_profiles(spark.createDataFrame(rows, DOCS))
    found = spark.createDataFrame([("the tree and the house",), ("der baum und das haus",), ("12 !",), (None,)], "text string")
    assert [r[0].lang for r in found.select(letter_profiles.language_of(F.col("text"), profiles)).collect()] == ["en", "de", "und", "und"]
    assert letter_profiles.learn_profiles(no_docs) == {}
    assert odd_docs.select(letter_profiles.language_of(F.col("text"), {})["lang"]).distinct().collect() == [("und",)]


def test_page_text_leaves_out_what_is_no_article():
    # A made-up page.
    page = (
        "<nav><a href=/>Home</a></nav><div class='cookie notice'>We use <div>cookies</div></div><article><h1>Title</h1>"
        "<p>This is the first part of the text, and it is long enough to be judged by itself.</p><p>Short &amp;  sweet.</p></article>"
        "<div id=comments><p>This is what a reader of the page had to say about it, and it is long.</p></div><script>if (a<b) {}</script>"
    )
    assert main_text(page).split("\n") == ["Title", "This is the first part of the text, and it is long enough to be judged by itself.", "Short & sweet."]
    assert main_text(None) == main_text("") == main_text("<p><b>") == ""


def test_page_text_keeps_articles_in_wrappers_named_like_asides():
    # Made-up pages.
    one = "This is the first part of the text, and it is long enough to be judged by itself."
    two = "And here is what the second part has to say, which is of the same length as the first."
    aside = f"<div class=sidebar><p>{two}</div>"
    assert main_text(f"<div class='content with-sidebar'><p>{one}</p>{aside}</div>") == one
    assert main_text(f"<form action=/><div class=menu><a href=/>Home</a></div><p>{one}<p>{two}</form>") == f"{one}\n{two}"
    assert main_text(f"<p>{two}</p><div class='page has-banner'><article><p>{one}<p>{one}</article></div>") == f"{two}\n{one}\n{one}"
    assert main_text(f"<p>{one}</p><div class=comments><p>{two}<p>{two}<p>{two}</div>") == one


def test_skipped_elements_without_end_tag_end_at_the_next():
    # Made-up pages.
    text = "This is the first part of the text, and it is long enough to be judged by itself."
    assert main_text(f"<p class=ad>Buy this<p>{text}") == text
    assert main_text(f"<ul><li class=share>Share this<li>{text}</ul>") == text
    assert main_text(f"<ul><li class=ad>Buy this</ul><p>{text}") == text


def test_text_statistics_count_repeated_windows(spark):
    text = "a b c d e f g h i a b c d e f g h\nx $\nx $\n"
    row = spark.createDataFrame([(text,), (None,)], "text string").select(*[c.alias(n) for n, c in outliers.text_statistics(F.col("text")).items()]).collect()
    assert row[0].asDict() == {"n_words": 21, "word_chars": 21, "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 16}
    assert set(row[1]) == {0}


def test_an_outlier_is_rejected_and_small_groups_are_kept(spark, no_docs):
    words = [f"word{k}" for k in range(90)]
    rows = [(i, " ".join(words[: 40 + i % 50]), "en", "s") for i in range(60)] + [(99, " ".join(w + "$$$$$$" for w in words), "en", "s")]
    kept = {r.doc_id: r.kept for r in outliers.quality(spark.createDataFrame(rows, DOCS)).collect()}
    assert not kept.pop(99) and all(kept.values())
    assert all(r.kept for r in outliers.quality(spark.createDataFrame(rows[-3:], DOCS)).collect())
    assert outliers.quality(no_docs).count() == 0


def test_text_cut_up_by_symbols_is_rejected(spark):
    # Made-up texts: clean ones, one with two symbols, and one with a symbol after each word.
    words = [f"word{k}" for k in range(90)]
    rows = [(i, " ".join(words[: 40 + i % 50]), "en", "s") for i in range(60)]
    rows += [(98, " ".join(words[:60]) + " $5 & more", "en", "s"), (99, " | ".join(words[:60]), "en", "s")]
    assert [r.doc_id for r in outliers.quality(spark.createDataFrame(rows, DOCS)).where("not kept").collect()] == [99]


def test_odd_rows_pass_every_operator(odd_docs, no_docs):
    for docs, n in ((odd_docs.withColumn("removed", F.lit("own")), len(ODD)), (no_docs, 0)):
        assert near_duplicates.near_duplicates(docs).count() == n
        assert line_dedup.without_repeated_lines(docs).count() == n
        assert weak_labels.scored(docs).count() == n
        assert outliers.quality(docs).count() == n
        assert source_mix.mixed(docs.select("doc_id", F.array("source").alias("sources"), "text")).count() == n


def test_lines_repeated_with_small_changes_go(spark):
    long = " ".join(f"number{k}" for k in range(60))
    rows = [(1, f"keep this\n{long}"), (2, f"keep this\n{long} more\nnew line"), (3, "keep this")]
    left = {r.doc_id: (r.text, r.removed) for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert left == {1: (rows[0][1], 0), 2: ("new line", 2), 3: ("", 1)}


@pytest.mark.parametrize("hubs, tile", [(8, 2000), (1, 5)])
def test_line_groups_are_those_of_all_pairs(monkeypatch, spark, hubs, tile):
    monkeypatch.setattr(line_dedup, "HUBS", hubs)
    monkeypatch.setattr(line_dedup, "TILE", tile)
    # Made-up lines: a large group of copies with up to nine words changed, and small groups.
    pick = random.Random(2)
    lines = []
    for copies in (150, 4, 4, 4, 1):
        base = [f"{pick.choice('river stone light window'.split())}{pick.randrange(999)}" for _ in range(50)]
        for _ in range(copies):
            changed = pick.sample(range(50), pick.randrange(10))
            lines.append(" ".join(f"new{pick.randrange(9999)}" if k in changed else w for k, w in enumerate(base)))
    pick.shuffle(lines)

    sets = [{line[m.start() : m.start() + 12] for m in re.finditer(r"\S+", line)} for line in lines]
    label = list(range(len(lines)))
    for i, j in combinations(range(len(lines)), 2):
        if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    assert 10 < len(set(label)) < 150

    found = line_dedup.without_repeated_lines(spark.createDataFrame(enumerate(lines), "doc_id bigint, text string"))
    assert sorted(r.doc_id for r in found.where("removed = 0").collect()) == sorted(set(label))


def test_lines_that_only_start_alike_stay(spark):
    # Made-up addresses and sentences.
    lines = [
        "https://www.example.org/harbour/opening-hours",
        "https://www.example.org/museum/tickets-and-tours",
        "See https://www.alpha.example/weather",
        "See https://www.beta.example/trains",
        "今天下午我们一起去公园散步然后回家吃晚饭",
        "今天下午我们一起去公园看书直到天黑才离开",
    ]
    docs = [*enumerate(lines), (10, lines[0]), (11, "https://www.example.org/museum/tickets-and-tour"), (12, "昨" + lines[4])]
    left = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert left == dict(enumerate(lines)) | {10: "", 11: "", 12: ""}


def test_near_copies_form_chains(spark):
    base = [f"w{k}" for k in range(100)]
    rows = [(i, " ".join(base[2 * i : 2 * i + 60])) for i in range(4)] + [(9, "something else"), (10, None)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), words=2)
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 0, 3: 0, 9: 9, 10: 10}


def test_one_of_each_group_stays_with_repeated_or_missing_ids(spark):
    # Made-up texts.
    one, two, three = (" ".join(f"{w}{k}" for k in range(60)) for w in "abc")
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (None, two + " more"), (3, three), (3, "another text"), (4, None)]
    left = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    texts = [(r.doc_id, (r.text or "-")[:2]) for r in left]
    assert sorted(texts, key=str) == [(1, "a0"), (3, "an"), (3, "c0"), (4, "-"), (None, "b0")]


def test_pipeline_with_clashing_column_names_and_without_rows(spark, tmp_path):
    # Made-up documents with columns named like those that the stages use inside.
    clash = {c: F.lit(f"own {c}") for c in ("dropped", "times", "again", "removed", "row_key", "of", "label")}
    one, two, three = (" ".join(f"{w}{k}" for k in range(80)) for w in ("stone", "river", "light"))
    rows = [(1, one, "en", "s"), (2, f"{two}\n{one}", "en", "s"), (3, two.replace("river7 ", ""), "en", "t"), (4, three, None, None), (5, None, "en", "s"), (6, "12", "en", "s")]
    for name, some in (("some", rows), ("none", [])):
        docs = spark.createDataFrame(some, DOCS).withColumn("n_chars", F.length("text").cast("bigint")).withColumns(clash)
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        for label, stage in corpus_pipeline.STAGES[:-1]:
            docs = corpus_pipeline.stored(stage(spark, docs, ""), "stage")
            assert docs.columns == [*DOCS.replace(" bigint", "").replace(" string", "").split(", "), "n_chars", *clash]
            if label == "near duplicates":
                left = {(i, t, "own times", "own removed") for i, t in ((1, one), (2, two), (4, three))}
                assert {(r.doc_id, r.text, r.times, r.removed) for r in docs.collect()} == (left if some else set())
        # Of 240 words, source "s" gets one third and the unnamed source, whose weight is double, two.
        mixed = docs.collect()
        assert sorted(str(r.source) for r in mixed) == (["None", "None", "s"] if some else [])
        coded = corpus_pipeline.run(spark, str(tmp_path / name)).collect()
        library = Tokenizer.from_str(vocabulary())
        assert sorted((r.doc_id, r.ids) for r in coded) == sorted((r.doc_id, library.encode(r.text, add_special_tokens=False).ids) for r in mixed)


def test_targets_stop_at_the_repeat_limit():
    targets = source_mix.source_targets({"a": 100, "b": 10, None: 50}, 160)
    assert targets["b"] == 30 and sum(targets.values()) == pytest.approx(160) and targets[None] == pytest.approx(3 * targets["a"])


def test_flow_repeats_as_little_as_possible():
    taken = source_mix.min_cost_flow({"a": (["a"], 10), "ab": (["a", "b"], 10), "b": (["b"], 5)}, {"a": 15, "b": 15})
    assert sum(taken.values()) == 30 and sorted(taken.values()) in ([5, 10, 15], [10, 10, 10], [5, 5, 20]) and taken["a"] >= 10


def test_vector_search_against_brute_force(spark):
    rng = np.random.default_rng(0)
    rows = [(i, [float(x) for x in rng.normal(size=8).astype(np.float32)]) for i in range(300)]
    rows += [(500 + i, rows[7][1]) for i in range(40)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    ids, vectors = np.array([r[0] for r in rows[:340]]), np.array([r[1] for r in rows[:340]])
    found = tree_search.search(table, F.col("vec_id") % 20 == 0, k=5).toPandas()
    right = total = 0
    for query, own in found.groupby("query_id"):
        scores = vectors @ vectors[ids == query][0]
        scores[ids == query] = -np.inf
        right += len(set(own["vec_id"]) & set(ids[np.lexsort((ids, -np.round(scores, 12)))[:5]]))
        total += 5
    assert total == 5 * sum(ids % 20 == 0) and right >= 0.9 * total
    assert tree_search.search(table.where("vec_id > 899 and vec_id < 903"), F.lit(True)).count() == 0
