"""Text operators on small rows, against plain Python or the library that sets the format."""

import glob
import json
import os
import re
import tempfile
import time
from collections import Counter

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from roadlens.llm import (boosted_trees, bpe, chat, fingerprints, language_id, language_model, licenses, quality)

# Made up for the tests: nulls, nothing, white space, one word, one long word, control strings, repeated rows.
ODD = [None, "", " \n ", "word", "a" * 3000, "x  y\t\n z <|endoftext|> 's ½ 日本 🤦🏽 \u0000", "word", "### a: </turn>\n\\"]


def texts(spark, values):
    rows = [(i, v, "extra") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(bpe.vocabulary_path())


def test_bpe_equals_the_tokenizers_library(spark, vocabulary):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(bpe.vocabulary_path())
    library.no_padding()
    library.no_truncation()
    got = {r.doc_id: r for r in bpe.encode_documents(texts(spark, ODD), vocabulary).collect()}
    for i, text in enumerate(ODD):
        wanted = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == wanted
        assert got[i].decoded == library.decode(wanted, skip_special_tokens=False) == (text or "")


def test_bpe_cuts_words_as_its_pattern_says():
    pattern = regex.compile(
        r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
    draw = np.random.default_rng(7)
    parts = [*"   \n\t''stmdrevlS½7.🤦𝒳é　", "'ll", "'ve"]
    many = ["".join(draw.choice(parts, size)) for size in draw.integers(0, 12, 20_000)]     # made up for the test
    codes = np.frombuffer(bpe.END.join([*many, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    wanted = [len(word) for text in many for word in [*pattern.findall(text), bpe.END]]
    assert np.diff(np.flatnonzero(bpe.word_starts(codes)), append=len(codes)).tolist() == wanted


def test_bpe_gives_the_same_ids_when_it_forgets_words(vocabulary):
    # Made up for the test.
    batches = [["one two <|endoftext|>three", "", "two four"], ["five one"], ["six seven eight nine", "two"]]
    small, large = bpe.Encoder(vocabulary, most=3), bpe.Encoder(vocabulary)
    for batch in batches:
        for got, wanted in zip(small.encode(batch), large.encode(batch)):
            assert got.tolist() == wanted.tolist()


def test_bpe_decodes_broken_utf8_with_a_replacement(spark, vocabulary):
    one_byte = int(vocabulary.byte_ids[0xC3])
    row = spark.createDataFrame([([one_byte],)], "ids array<int>").select(bpe.decode(F.col("ids"), vocabulary))
    assert row.first()[0] == "\ufffd"


def test_fingerprints_plan_their_table_of_numbers_once(spark):
    marks = fingerprints.fingerprints(texts(spark, ODD), ["doc_id"])
    plan = marks._jdf.queryExecution().analyzed().toString()
    assert len(set(re.findall(r"scalar-subquery#\d+", plan))) == 2      # the numbers and their logarithms


@pytest.mark.parametrize("record, layout", [
    ({"messages": [{"role": "user", "content": ODD[7]}, {"role": "assistant", "content": ODD[7]}]}, "messages"),
    ({"conversations": [{"from": "human", "value": ODD[7]}, {"from": "gpt", "value": ODD[7]}]}, "from_value"),
    ({"prompt": ODD[7], "response": ODD[7], "more": {"id": 3}}, "prompt_response"),
    ({"instruction": ODD[7], "output": ODD[7]}, "instruction"),
    ({"instruction": ODD[7], "input": "", "output": ODD[7]}, "instruction_input"),
])
def test_chat_layouts_read_back_unchanged(spark, record, layout):
    found = (spark.createDataFrame([(json.dumps(record),)], "record string")
             .select(chat.format_records(F.col("record")).alias("f")).select("f.*"))
    row = found.select("layout", chat.read_turns(F.col("text")).alias("turns"),
                       chat.learned_text(F.col("text"), F.col("loss")).alias("learned")).first()
    assert row.layout == layout
    assert [tuple(t) for t in row.turns] == [("user", ODD[7]), ("assistant", ODD[7])]
    assert row.learned == ODD[7]


def test_an_instruction_and_its_input_are_one_turn():
    layout = next(x for x in chat.LAYOUTS if x.name == "instruction_input")
    record = {"instruction": "Translate.", "input": "Guten Tag", "output": "Good day"}      # made up
    assert layout.read(record) == [("user", "Translate.\n\nGuten Tag"), ("assistant", "Good day")]


def test_chat_records_without_a_layout_are_null(spark):
    rows = spark.createDataFrame([(None,), ("",), ("[1]",), ("{",), ('{"a": 1}',)], "record string")
    assert {r[0] for r in rows.select(chat.format_records(F.col("record")).getField("text")).collect()} == {None}


@pytest.mark.parametrize("text", ["####", "#" * 7 + "</turn>", "\\</turn>", "<</turn>\n", "\\\\###\\"])
def test_escaped_texts_hold_no_control_string(text):
    escaped = chat.escaped(text)
    assert "###" not in escaped and "</turn>" not in escaped and chat.unescaped(escaped) == text


def test_fingerprints_estimate_generalised_jaccard(spark):
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    pairs = []
    for share in (0.0, 0.3, 0.6, 0.9, 1.0):
        for _ in range(12):
            one = rng.choice(words, 300).tolist()
            pairs.append((one, one[:int(300 * share)] + rng.choice(words, 300 - int(300 * share)).tolist()))
    marks = fingerprints.fingerprints(texts(spark, [" ".join(x) for p in pairs for x in p] + ODD), ["doc_id"])
    got = {r.doc_id: r.samples for r in marks.collect()}
    assert len(got) == 2 * len(pairs) + len(ODD)
    errors = []
    for i, (a, b) in enumerate(pairs):
        a, b = Counter(a), Counter(b)
        near = np.mean(np.array(got[2 * i]) == np.array(got[2 * i + 1]))
        errors.append(near - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.04 and np.std(errors) < 0.12
    first = 2 * len(pairs)
    assert got[first] == got[first + 1] and got[first + 3] == got[first + 6]


def test_language_model_is_a_probability_and_beats_the_baseline(spark, scratch):
    rng = np.random.default_rng(4)
    chain = {w: rng.choice(list("abcdefgh"), 2).tolist() for w in "abcdefgh"}

    def text():
        words = ["a"]
        while len(words) < 40:
            words.append(str(rng.choice(chain[words[-1]])))
        return " ".join(words)

    model = language_model.fit(texts(spark, [text() for _ in range(60)]), f"{scratch}/model")
    # The chances of all words, of an unknown one and of the end add up to one after any word.
    follow = model.score([f"a {w}".encode() for w in "abcdefgh"] + [b"a zzz", b"a"])["score"]
    assert (follow < 0).all()
    held_out = model.score([text().encode() for _ in range(20)])
    assert held_out["score"].sum() > held_out["base_score"].sum()
    rows = texts(spark, ODD).select("doc_id", language_model.scored(F.col("text"), model).alias("s")).collect()
    assert [r.s.n_tokens for r in rows] == [len((t or "").encode().split()) + 1 for t in ODD]
    assert all(np.isfinite(r.s.score) for r in rows)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_plain_counting(spark, scratch, order):
    rng = np.random.default_rng(order)
    corpus = [" ".join(rng.choice(list("aabbcdefghijk"), rng.integers(0, 30))) for _ in range(80)] + ["a b c"] * 5
    grams = {order: Counter()}
    for text in corpus:
        line = ["."] * (order - 1) + text.split() + ["."]
        grams[order].update(tuple(line[i:i + order]) for i in range(len(line) - order + 1))
    for length in range(order - 1, 0, -1):
        grams[length] = Counter(gram[1:] for gram in grams[length + 1])
    cuts = {length: language_model.discounts(np.array([list(found.values()).count(n) for n in (1, 2, 3, 4)], float))
            for length, found in grams.items()}

    def chance(gram):
        if not gram:
            return 1 / (len(grams[1]) + 1)
        found, cut = grams[len(gram)], cuts[len(gram)]
        beside = [n for other, n in found.items() if other[:-1] == gram[:-1]]
        if not beside:
            return chance(gram[1:])
        freed = sum(cut[min(n, 3)] for n in beside)
        return (found[gram] - cut[min(found[gram], 3)] + freed * chance(gram[1:])) / sum(beside)

    model = language_model.fit(texts(spark, corpus).repartition(5), f"{scratch}/model", order)
    asked = ["", "a", "a b c", "k unseen a b", *corpus[:5]]
    wanted = []
    for text in asked:
        line = ["."] * (order - 1) + text.split() + ["."]
        wanted.append(sum(np.log10(chance(tuple(line[i:i + order]))) for i in range(len(line) - order + 1)))
    np.testing.assert_allclose(model.score([t.encode() for t in asked])["score"], wanted, rtol=1e-9)
    assert model.n_tokens == sum(len(t.split()) + 1 for t in corpus)
    assert sum(chance(("a",) * (order - 1) + (w,)) for w in [*(g[0] for g in grams[1]), "unseen"]) == pytest.approx(1)


def test_language_model_takes_little_disk(spark, scratch):
    def shuffled():
        root = spark.conf.get("spark.local.dir", tempfile.gettempdir())
        return set(glob.glob(f"{root}/blockmgr-*/*/shuffle_*.data"))

    words = np.random.default_rng(8).integers(0, 3000, (400, 1000))
    corpus, before = texts(spark, [" ".join(map(str, line)) for line in words]), shuffled()
    language_model.fit(corpus.repartition(4), f"{scratch}/model")
    size = sum(os.path.getsize(path) for path in glob.glob(f"{scratch}/model/**", recursive=True))
    grams = sum(len(np.unique(sum(words[:, i:i - length or None] * 3000**i for i in range(length + 1))))
                for length in (1, 2))
    assert size < 10 * grams
    until = time.time() + 20        # executors remove their files soon after a query ends
    while shuffled() - before and time.time() < until:
        time.sleep(0.2)
    assert not shuffled() - before


@pytest.mark.parametrize("values", [[], [0], [0, 255, 256], [2**40, 3, 2**64 - 1]])
def test_packed_numbers_come_back(values):
    assert language_model.unpacked(language_model.packed(np.array(values, np.uint64))).tolist() == values


def test_language_model_without_texts(spark, scratch):
    model = language_model.fit(texts(spark, ODD).limit(0), f"{scratch}/model")
    found = model.score([b"", b"a b"])
    assert found["n_known"].tolist() == [0, 0] and np.isfinite(found["score"]).all()


def test_language_is_the_shortest_code(spark):
    rows = [("ein haus und der hund", "de"), ("the house and the dog", "en"), (None, "de"), ("x", None)]
    trees = language_id.fit(spark.createDataFrame(rows, "text string, lang string"))
    found = texts(spark, ["der hund", "the dog", *ODD]).select(language_id.predicted(F.col("text"), trees).alias("p"))
    langs = [r.p.lang for r in found.collect()]
    assert langs[:5] == ["de", "en", "und", "und", "und"] and set(langs) <= {"de", "en", "und"}


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(6)
    rows = rng.random((4000, 5))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    forest = boosted_trees.fit(rows[:3000], labels[:3000])
    assert ((forest.probability(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.95


def test_quality_scores_every_text(spark):
    labels = spark.createDataFrame([(0, 1), (3, 0), (3, 0), (None, 1), (9, 1)], "doc_id long, quality int")
    forest = quality.fit(texts(spark, ODD), labels)
    scores = [r[0] for r in texts(spark, ODD).select(quality.scored(F.col("text"), forest)).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores) and scores[0] == scores[1]
    empty = quality.fit(texts(spark, ODD), labels.limit(0))
    assert texts(spark, ODD).where(quality.scored(F.col("text"), empty) > 0).count() == len(ODD)


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [("LICENSE", "Apache License, Version 2.0"), ("a/b/COPYING", "Released under the MIT License"),
             ("a/x.py", "x = 1"), ("a/b/c/y.py", ""), ("a/b/z.py", "# Licensed under CC BY-NC 4.0.\ny = 2"),
             (None, None), ("a/x.py", "x = 1")]
    found = licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()
    got = {r.path: (r.license, r.inherited_from) for r in found if r.path}
    assert len(found) == len(files)
    assert got["a/x.py"] == ("Apache-2.0", "") and got["a/b/c/y.py"] == ("MIT", "a/b")
    assert got["a/b/z.py"] == ("CC-BY-NC-4.0", None)


def test_full_licence_texts_count_for_their_folders(spark):
    folder = "/usr/share/common-licenses"
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0",
             "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0", "BSD": "BSD-3-Clause"}
    if not os.path.isdir(folder):
        pytest.skip("no licence texts on this machine")
    files = [(f"{n}/x.py", "x = 1") for n in names]
    for name in names:
        with open(f"{folder}/{name}", encoding="utf-8") as file:
            files.append((f"{name}/LICENSE", file.read()))
    found = licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.license for r in found if r.path.endswith(".py")} == {f"{n}/x.py": l for n, l in names.items()}


@pytest.mark.parametrize("rows", [100, 20_000])
def test_notices_are_found_in_tables_of_any_size(spark, rows):
    """The header is made up; one row in fifty has it."""
    header = "Copyright 2021 Jane Doe. Released under the MIT License"
    files = spark.range(rows).select(F.col("id").cast("string").alias("path"),
                                     F.when(F.col("id") % 50 == 0, header).otherwise("the sum of two").alias("text"))
    found = licenses.scan(files).groupBy("license").count().collect()
    assert {r.license: r["count"] for r in found} == {"MIT": rows // 50, None: rows - rows // 50}


GNU = """// This {0} is free software; you can redistribute it and/or
// modify it under the terms of the GNU {1}General Public
// License as published by the Free Software Foundation; either
// version {2} of the License, or (at your option) any later version.
"""
BSD = """Copyright (c) 2020, Jane Doe
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""


def test_usual_headers_tags_and_denials(spark):
    """The names and projects in these files are made up."""
    cases = [(GNU.format("program", "", "3"), "GPL-3.0"), (GNU.format("program", "", "2"), "GPL-2.0"),
             (GNU.format("library", "Lesser ", "2.1"), "LGPL-2.1"), (GNU.format("library", "Lesser ", "3"), "LGPL-3.0"),
             ("/* SPDX-License-Identifier: MIT */ int x;", "MIT"),
             ("# SPDX-License-Identifier: Apache-2.0 OR MIT\n", "Apache-2.0 OR MIT"), (BSD, "BSD-2-Clause"),
             (BSD + "3. Neither the name of the holder may be used to endorse or\npromote products.", "BSD-3-Clause"),
             ("This is not released under the MIT License", None), ("It isn't licensed under the Apache License, Version 2.0.", None),
             ("It is not for sale.\nReleased under the MIT License", "MIT"), ("Permission was denied by the library.", None)]
    files = [(f"src{i}/a.c", f"int before;\n{text}\nint after;", "x") for i, (text, _) in enumerate(cases)]
    files += [(f"lib{i}/LICENSE", text, "x") for i, (text, _) in enumerate(cases)]
    found = {r.path: r.license for r in licenses.scan(spark.createDataFrame(files, "path string, text string, _m string")).collect()}
    for i, (_, license) in enumerate(cases):
        assert (found[f"src{i}/a.c"], found[f"lib{i}/LICENSE"]) == (license, license), i
