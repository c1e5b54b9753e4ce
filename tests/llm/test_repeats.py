"""Near duplicates, repeated passages and benchmark leaks, against all pairs in plain Python."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import decontamination, line_dedup, near_duplicates
from roadlens.llm.components import components

WORDS = [f"w{i}" for i in range(3000)]


def sentence(rng, n=9):
    return " ".join(rng.choice(WORDS, n)) + "."


def table(spark, rows):
    return spark.createDataFrame([(i, t, len(t or ""), "extra") for i, t in rows],
                                 "doc_id long, text string, n_chars long, _id string")


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def corpus():
    """Made up: texts, copies with one to twenty words changed, exact copies, and odd rows."""
    rng = np.random.default_rng(8)
    rows = []
    for group in range(25):
        words = " ".join(sentence(rng) for _ in range(20)).split()
        for changes in (0, 1, 2, 5, 20):
            own = list(words)
            for at in rng.integers(0, len(own), changes):
                own[at] = "changed"
            rows.append((len(rows), " ".join(own)))
        rows.append((len(rows), " ".join(words)))
    return rows + [(900, None), (901, ""), (902, "two words"), (903, "two words"), (None, "no id"), (902, "two words")]


def test_similar_texts_share_a_class(spark, corpus):
    found = near_duplicates.near_classes(table(spark, corpus)).collect()
    assert len(found) == len(corpus)
    classes = {r.doc_id: r.class_id for r in found}
    sets = {i: shingles(t) for i, t in corpus if i is not None and i < 900}
    for i, one in sets.items():
        for j, other in sets.items():
            if i < j and len(one & other) / len(one | other) >= 0.8:
                assert classes[i] == classes[j]
    assert all(classes[i] // 6 == i // 6 for i in sets)
    assert classes[902] == classes[903] == 902 and classes[900] == classes[901] == 900


def test_separate_edits_of_one_text_share_a_class(spark):
    """Each edit is like the original, but no two edits are like each other."""
    rng = np.random.default_rng(11)
    words = list(rng.choice(WORDS, 200))
    rows = [(0, " ".join(words))]
    for i in range(1, 1001):
        own = list(words)
        for third in range(3):
            own[int(rng.integers(5, 60)) + 65 * third] = f"edit{i}"
        rows.append((i, " ".join(own)))
    found = near_duplicates.near_classes(table(spark, rows)).collect()
    assert {r.class_id for r in found} == {0}
    sets = [shingles(t) for _, t in rows]
    for i in (0, 1, 500):
        similar = sum(len(sets[i] & s) / len(sets[i] | s) >= 0.8 for s in sets) - 1
        assert [r.n_links for r in found if r.doc_id == i] == [similar]


def _signed(spark, rows):
    texts = table(spark, rows).select("doc_id", F.lit(0).cast("long").alias("text_hash"), "text")
    return texts.mapInArrow(near_duplicates._signed, "doc_id long, text_hash long, content long, prefixes array<long>, signature binary")


def test_pages_of_one_template_are_not_a_family(spark):
    """Two thirds of each page's words are the template's; their similarity is about a half."""
    rng = np.random.default_rng(15)
    template = [list(rng.choice(WORDS, 40)) for _ in range(5)]
    rows = [(i, " ".join(" ".join([*part, *rng.choice(WORDS, 20)]) for part in template)) for i in range(1500)]
    assert near_duplicates.families(_signed(spark, rows)).isEmpty()


def test_pairs_are_found_down_to_the_threshold(spark):
    """Recall by similarity, over pairs of a text and its edit."""
    rng = np.random.default_rng(16)
    rows = []
    for i in range(2000):
        words = list(rng.choice(WORDS, 150))
        own = list(words)
        for at in rng.integers(0, 150, i % 8):
            own[at] = "changed"
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(own))]
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_classes(table(spark, rows)).collect()}
    found = {}
    for i in range(0, 4000, 2):
        one, other = (shingles(rows[k][1]) for k in (i, i + 1))
        found.setdefault(int(10 * len(one & other) / len(one | other)), []).append(classes[i] == classes[i + 1])
    assert len(found[8]) > 200 and all(np.mean(found[k]) > 0.995 for k in found if k >= 8)
    assert not any(any(found[k]) for k in found if k < 8)


def test_one_document_of_each_class_stays(spark, corpus):
    docs = table(spark, corpus)
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    classes = {r.class_id for r in near_duplicates.near_classes(docs).collect()}
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(map(str, classes))


def test_texts_without_an_id_of_their_own_stay(spark):
    rng = np.random.default_rng(12)
    different = [" ".join(sentence(rng) for _ in range(5)) for _ in range(8)]
    rows = [(None, t) for t in different[:4]] + [(5, t) for t in different[4:7]] + [(6, different[7])]
    copies = [(None, different[0]), (5, different[1]), (5, different[4]), (7, different[7] + " more")]
    kept = near_duplicates.keep_one_of_each(table(spark, rows + copies)).collect()
    assert sorted(r.text for r in kept) == sorted(different)
    assert [r.doc_id for r in kept if r.text == different[1]] == [5]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 20 for i in range(20, 61)} | {i: 100 for i in range(100, 140)}


def test_later_passages_are_removed(spark):
    rng = np.random.default_rng(9)
    passage, own = " ".join(sentence(rng) for _ in range(7)), [sentence(rng, 40) for _ in range(6)]
    one_line = sentence(rng, 60)
    rows = [(1, f"{own[0]}\n{passage}\n{own[1]}"), (2, f"{own[2]}\n{passage}\n{own[3]}"), (3, passage), (4, None), (5, ""),
            (6, f"{one_line}\n{own[4]}\n{one_line}"), (7, f"{own[5]} {sentence(rng)}"), (None, passage), (7, "short. short.")]
    docs = table(spark, rows)
    cleaned = line_dedup.remove_repeats(docs)
    assert cleaned.columns == docs.columns and cleaned.count() == len(rows)
    got = {(r.doc_id, r.text): r.n_chars for r in cleaned.collect()}
    assert (1, rows[0][1]) in got and (2, f"{own[2]}\n{own[3]}") in got
    assert (3, "") in got and got[3, ""] == 0 and (4, None) in got and (None, "") in got
    assert (6, f"{one_line}\n{own[4]}\n") in got and (7, rows[6][1]) in got and (7, "short. short.") in got


def test_passages_inside_sentences_are_removed(spark):
    rng = np.random.default_rng(14)
    passage = " ".join(rng.choice(WORDS, 60))
    own = [" ".join(f"{c}{i}" for i in range(80)) for c in "abcdef"]
    rows = [(1, f"{own[0]} {passage} {own[1]}"), (2, f"{own[2]} {passage} {own[3]}"),
            (3, f"{own[4]} {passage}\n{passage} {own[5]}"), (4, "again " * 3000)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeats(table(spark, rows)).collect()}
    assert got == {1: rows[0][1], 2: f"{own[2]} {own[3]}", 3: f"{own[4]} {own[5]}", 4: "again "}


def test_a_footer_stays_on_the_first_page(spark):
    rng = np.random.default_rng(17)
    footer, short = "All rights reserved by the makers of this page.", "Read more"
    pages = [f"{sentence(rng, 30)}\n{short}\n{footer}\n{sentence(rng, 12)}" for _ in range(50)]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeats(table(spark, list(enumerate(pages)))).collect()}
    assert got == {i: p if i == 0 else p.replace(footer + "\n", "") for i, p in enumerate(pages)}


def test_no_long_passage_is_left_twice_and_nothing_else_is_lost(spark):
    """Against a search through all runs of words in plain Python, on texts made of shared pieces."""
    rng = np.random.default_rng(18)
    pieces = [" ".join(rng.choice(WORDS, int(n))) for n in rng.integers(3, 130, 40)]
    rows = [(i, " ".join(f"{rng.choice(pieces)}{rng.choice([chr(10), ' '])}{sentence(rng, int(rng.integers(1, 25)))}"
                         for _ in range(4))) for i in range(60)] + [(99, "over and over " * 400)]
    before = {i: t.lower().split() for i, t in rows}
    after = {r.doc_id: r.text.lower().split() for r in line_dedup.remove_repeats(table(spark, rows)).collect()}
    seen, kept = set(), set()
    for i in sorted(before):
        runs = [tuple(before[i][k:k + 50]) for k in range(len(before[i]) - 49)]
        left = [tuple(after[i][k:k + 50]) for k in range(len(after[i]) - 49)]
        assert not seen & set(left) and len(left) == len(set(left))
        seen |= set(runs)
    # Every run of eight words is still somewhere, but for those over the edge of a removed passage.
    kept = {tuple(t[k:k + 8]) for t in after.values() for k in range(len(t) - 7)}
    for piece in pieces:
        words = piece.lower().split()
        if any(piece in t for _, t in rows):
            assert all(tuple(words[k:k + 8]) in kept for k in range(len(words) - 7))


def test_items_inside_long_documents_are_found(spark):
    rng = np.random.default_rng(10)
    items = [(i, " ".join(rng.choice(WORDS, n))) for i, n in enumerate((6, 14, 20, 33, 59, 150))] + [(None, "x"), (8, None)]
    rows = [(i, " ".join([*rng.choice(WORDS, 700), *(items[i][1].split() if i < 6 else []), *rng.choice(WORDS, 900)]))
            for i in range(9)] + [(20, None), (21, ""), (22, " ".join(items[4][1].split()[:30])), (None, items[2][1])]
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contained_items(table(spark, rows), tests)
    assert sorted(((r.doc_id or 99, r.item_id, r.containment) for r in found.where("doc_id is null or doc_id > 0").collect())) == [
        *((i, i, 1.0) for i in range(1, 6)), (99, 2, 1.0)]
    kept = decontamination.remove_leaks(table(spark, rows), tests)
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["6", "7", "8", "20", "21", "22"])


def test_items_of_a_few_words_are_found(spark):
    rng = np.random.default_rng(13)
    items = [(i, " ".join(rng.choice(WORDS, 5 + i % 3))) for i in range(90)]
    rows = [(i, " ".join([*rng.choice(WORDS, 100), item, *rng.choice(WORDS, 100)])) for i, item in items]
    found = decontamination.contained_items(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(i, i) for i in range(90)]


def test_items_of_fewer_than_five_words_are_found_inside_documents(spark):
    items = [(1, "alpha"), (2, "beta Gamma"), (3, "one two  three four"), (4, "two three four five"), (5, ""), (6, "w1 w2 w3 w4 w5")]
    rows = [(1, "x Alpha y"), (2, "gamma beta gamma\nbeta gamma"), (3, "zero one two three four six"), (4, "alphabet gamma"), (None, "so alpha")]
    found = decontamination.contained_items(table(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(((r.doc_id or 99, r.item_id) for r in found.collect())) == [(1, 1), (2, 2), (3, 3), (99, 1)]


@pytest.mark.parametrize("work", [near_duplicates.near_classes, near_duplicates.keep_one_of_each,
                                  line_dedup.remove_repeats])
def test_empty_tables_stay_empty(spark, work):
    assert work(table(spark, [(1, "x")]).limit(0)).count() == 0
