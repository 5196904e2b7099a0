"""Document operators against plain Python, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import zlib
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from souk.llm import (bpe, exact_copies, fingerprints, licences, mixing, near_lines, quality, shingle_join, token_files,
                      toxicity)
from souk.llm.jobs import tokenizer_file

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, copies int, first long"


def rows():
    """Made-up texts: near and exact copies, nulls, blanks, one long text, a repeated row."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    texts = [None, "", " \t ", "it's <|endoftext|> odd\n\n  ünïcode 12 'll", "x " * 30_000]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 12, 60]))]
        for _ in range(rng.randint(1, 4)):
            changed = list(base)
            if rng.random() < .6:
                changed[rng.randrange(len(changed))] = word()
            texts.append(" ".join(changed[:9]) + "\n" + rng.choice(["  ", " "]).join(changed[9:]))
    found = [(i, t, rng.choice(["a", "b", None]), None, 1, 2) for i, t in enumerate(texts)]
    return [*found, found[-1]]


@pytest.fixture(scope="module")
def made(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_ids_and_decoded_text_equal_the_tokenizers_library(made, none):
    library = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc_id, text, *_ in rows():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    assert by_id(bpe.encode_documents(made, tokenizer_file())) == sorted(expected, key=repr)
    assert bpe.encode_documents(none, tokenizer_file()).count() == 0


def test_random_signs_are_split_as_the_library_splits_them():
    rng, encoder, library = random.Random(1), bpe.WordEncoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    signs = ["a", "S", " ", "  ", "\n", "'", "'s", "'re", "1", "٣", "é", "　", "中", "!", "😀", "\x00", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 20))) for _ in range(3000)]
    ids, ends = encoder.encode(pa.array(texts))
    assert [i.tolist() for i in np.split(ids, ends[:-1])] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_files_give_back_every_document(made, none):
    library, start, expected = Tokenizer.from_file(tokenizer_file()), 0, []
    for doc_id, text, *_ in sorted(rows(), key=lambda r: r[0]):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert by_id(token_files.token_file_index(made, tokenizer_file())) == sorted(expected, key=repr)
    assert token_files.token_file_index(none, tokenizer_file()).count() == 0


def test_copies_are_grouped_up_to_white_space(made, none):
    normal = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in rows()}
    every = [normal[r[0]] for r in rows()]
    for doc_id, keep_id, size, kept, digest in exact_copies.group_copies(made).collect():
        text = normal[doc_id]
        assert keep_id == min(i for i, t in normal.items() if t == text) and kept == (doc_id == keep_id)
        assert size == every.count(text) and digest == hashlib.sha256(text.encode()).hexdigest()
    assert exact_copies.group_copies(none).count() == 0


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(made, none, size, percent):
    sets = {}
    for doc_id, text, *_ in rows():
        words = WORDS.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    component = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = shingle_join.similar_documents(made, size, percent).collect()
    assert len(found) == len(rows())
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(d, len(s), component[d]) for d, s in sets.items()}
    assert shingle_join.similar_documents(none, size, percent).count() == 0


def test_lines_within_a_word_of_an_earlier_one_go(spark, none):
    rng = random.Random(3)
    line = lambda: " ".join(rng.choices("abcd", k=rng.randint(3, 8)))
    docs = [(i, "\n".join(line() for _ in range(rng.randint(0, 4)))) for i in range(80)] + [(80, None), (None, "a b c d e f")]

    def near(a, b):
        short, long = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        return any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    seen, expected = [], {80: None, None: "a b c d e f"}
    for doc_id, text in docs[:80]:
        kept = []
        for one in text.split("\n"):
            words = one.split()
            if not (words in seen or len(words) >= 5 and any(near(words, s) for s in seen if len(s) >= 5)):
                kept.append(one)
            seen.append(words)
        expected[doc_id] = "\n".join(kept)
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as pos", "2 as dropped", "3 as parts", "4 as doc")
    assert {r.doc_id: r.text for r in near_lines.drop_repeated_lines(frame).collect()} == expected
    assert near_lines.drop_repeated_lines(none).count() == 0


def test_short_lines_go_when_they_repeat_exactly(spark):
    docs = [(1, "All rights reserved.\n\n这是一个很长的重复的句子\nthree other words"), (2, "All  rights reserved.\n\n这是一个很长的重复的句子\nthree more words\n ")]
    found = near_lines.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert by_id(found) == [docs[0], (2, "\nthree more words\n ")]


def test_sources_meet_their_targets(spark, none):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('w ', int(1 + id % 97)) as text",
                                        "element_at(array('a', 'a', 'a', 'b', null), int(id % 5 + 1)) as source")
    found = mixing.mix_sources(docs)
    assert by_id(found) == by_id(mixing.mix_sources(docs.repartition(7)))
    for row in found.groupBy("source_size", "target").agg({"taken": "sum", "copies": "max"}).collect():
        assert abs(row["sum(taken)"] - row.target) < 20 and row["max(copies)"] <= 3
    assert mixing.mix_sources(none).count() == 0


def test_rows_without_ids_all_stay_in_the_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 4)
    docs = spark.range(9000).selectExpr("cast(null as long) as doc_id", "if(id < 4500, 'same words here', concat('text ', id)) as text", "if(id < 4500, 'a', 'b') as source")
    found = mixing.mix_sources(docs)
    assert found.count() == 9000
    for row in found.groupBy("source_size", "target").agg({"taken": "sum"}).collect():
        assert abs(row["sum(taken)"] - row.target) < 20


def test_licences_are_found_in_any_setting(spark, none):
    mit = next(t for t in licences.NOTICES["MIT"] if len(t) > 200)
    docs = [(1, "Copyright (c) 2020 Some One\n\n" + mit.upper(), True), (2, "Intro.\n\nCopyright 2019 X\n" + " ".join(mit.split()) + "\n\nmore", False),
            (3, "licensed under the mit licence", True), (4, None, None), (5, "not licensed under the MIT license", None)]
    found = licences.scan_licences(spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string"), licences.known_licences(spark))
    assert by_id(found) == [(i, ["MIT"] if whole is not None else [], bool(whole)) for i, _, whole in docs]
    assert licences.scan_licences(none, licences.known_licences(spark)).count() == 0


def test_licences_of_several_paragraphs_are_found(spark):
    mit = next(t for t in licences.NOTICES["MIT"] if len(t) > 200)
    for start in ("The above copyright", "THE SOFTWARE IS"):
        mit = mit.replace(start, "\n\n" + start)
    file = "MIT License\n\nCopyright (c) 2020 Some One\n\n" + mit  # made up for the test, as are the texts around it
    docs = [(1, file), (2, "A tool.\n\nHow to use it.\n\n" + file + "\n\nThanks to all."), (3, "Copyright 2020 X. " + " ".join(mit.split())),
            (4, "A tool.\nReleased under\nthe MIT License.\nThanks."), (5, file[:900])]
    found = licences.scan_licences(spark.createDataFrame(docs, "doc_id long, text string"), licences.known_licences(spark))
    assert by_id(found) == [(1, ["MIT"], True), (2, ["MIT"], False), (3, ["MIT"], False), (4, ["MIT"], False), (5, [], False)]


def test_full_texts_and_file_headers_are_known(spark):
    """The headers and the holder's name are made up for the test, after the usual wording."""
    folder = resources.files("souk.llm").joinpath("licence_texts")
    text = lambda name: folder.joinpath(f"{name}.txt").read_text()
    gpl = ("# This file is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
           "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\nimport os")
    apache = ('// Copyright 2020 Some One\n//\n// Licensed under the Apache License, Version 2.0 (the "License");\n'
              "// you may not use this file except in compliance with the License.\nint x;")
    bsd = "BSD 3-Clause License\n\nCopyright (c) 2020, Some One\nAll rights reserved.\n\n" + text("BSD-3-Clause").replace("the copyright holder nor", "Some One, Inc. nor")
    cases = [(gpl, ["GPL-3.0-or-later"], False), (apache, ["Apache-2.0"], False), (bsd, ["BSD-3-Clause"], True),
             (text("GPL-2.0"), ["GPL-2.0-only", "GPL-2.0-or-later"], True), (text("Apache-2.0").split("APPENDIX")[0], ["Apache-2.0"], False),
             *((text(name), [name], True) for name in ("Apache-2.0", "MPL-2.0", "CC0-1.0", "BSD-2-Clause", "Zlib", "BSL-1.0")),
             *(("Notes.\n\n" + " ".join(text(name).split()), [name], False) for name in ("Apache-2.0", "MPL-2.0", "CC0-1.0"))]
    docs = spark.createDataFrame([(i, case[0]) for i, case in enumerate(cases)], "doc_id long, text string")
    assert by_id(licences.scan_licences(docs, licences.known_licences(spark))) == sorted(((i, *case[1:]) for i, case in enumerate(cases)), key=repr)


def test_fingerprints_compare_texts_and_edits(made, none):
    ordered = sorted(rows(), key=lambda r: -r[0])
    texts = [t or "" for _, t, *_ in ordered]
    edits = [t[:len(t) - len(t) // 2] + n[:len(t) // 2] for t, n in zip(texts, texts[1:] + texts[:1])]
    found = sorted(fingerprints.fingerprint_documents(made).collect(), key=lambda r: -r.doc_id)
    assert [r.n_chars for r in found] == [len(t) for t in texts]
    assert sorted(r.edited_sha256 for r in found) == sorted(hashlib.sha256(e.encode()).hexdigest() for e in edits)
    assert len({r.fingerprint for r in found}) == len(set(texts))
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert fingerprints.fingerprint_documents(none).count() == 0


def test_prefix_hashes_find_common_extensions():
    one, other = fingerprints.PrefixHashes("xxabcdefgh"), fingerprints.PrefixHashes("abcdefzz")
    assert one.span(2, 8) == other.span(0, 6) != other.span(1, 7)
    assert one.common_extension(2, other, 0) == 6


def test_classifiers_hold_on_unseen_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.score_quality(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored.predicted == scored.quality).mean() > .85
    toxic = toxicity.score_toxicity(docs, labels).join(labels, "doc_id").selectExpr("toxicity.flagged = (toxic = 1) as right", "crc32(string(doc_id)) % 5 = 0 as unseen")
    assert toxic.where("unseen").selectExpr("avg(int(right))").first()[0] > .9


def test_classifiers_learn_from_the_ends_of_long_texts(spark):
    """Made-up texts that differ only in their last words, far beyond what fits a sample whole."""
    rng = random.Random(5)
    filler = lambda: " ".join(rng.choices(["plain", "common", "words", "of", "any", "text"], k=13_000))
    docs = [(i, filler() + (" gruntle snarfle blorg" if i % 2 else " meadow harvest candle") * 60, i % 2) for i in range(80)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    labels = frame.selectExpr("doc_id", "1 - toxic as quality", "toxic")
    toxic = toxicity.score_toxicity(frame, labels).where("toxicity.flagged").select("doc_id").collect()
    assert {r.doc_id for r in toxic} == {i for i, *_ in docs if i % 2}


def test_classifiers_score_odd_rows_and_learn_without_labels(spark, made, none):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality.score_quality(made, labels).collect()} == {0.5}
    assert toxicity.score_toxicity(made, labels).where("toxicity.flagged").count() in (0, len(rows()))
    assert quality.score_quality(none, labels).count() == toxicity.score_toxicity(none, labels).count() == 0
