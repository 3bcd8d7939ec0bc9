"""Every corpus job against a plain Python version of what it promises, over a table with
nulls and over small rows made up for the test."""

import hashlib
import os
import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobsift.llm import (compression_quality, jobs, language, licences, merge_automaton, merkle, near_dedup, packing,
                         quality_rules, substring_dedup, token_store)
from jobsift.operators.components import connected_components
from jobsift.llm.licence_texts import KNOWN
from jobsift.llm.tokens import PieceEncoder, vocabulary_file
from jobsift.session import run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile("[^\x20\x09-\x0D]+")

#: Made up for the test: nulls, emptiness, odd white space, special tokens, other scripts.
ODD_TEXTS = [None, "", " \n\t ", "a", "one two  three\n\nfour", "It's  a 'll test\n x", "<|endoftext|> ends <b>",
             "İstanbul ΣΑΣ é é", "don'tx I'M 12ab34 €5 ½ 日本語", "x\x1cy a 　 b", "aaaaaaa aaaa !!!??",
             " lead", "trail ", "See <|ENDOFTEXT|> here", "<|EndOfText|>", "word\r\nword", "\x00 zero"]


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}


def docs_of(spark, texts, **columns):
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text, fold=False):
    text = text or ""
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text) if fold else text)


@lru_cache
def library(name):
    return Tokenizer.from_file(vocabulary_file(name))


def ids_of(name, text):
    return np.array(library(name).encode(text or "", add_special_tokens=False).ids, dtype="<u4")


@pytest.mark.parametrize("name", [jobs.WORD_VOCABULARY, jobs.BYTE_VOCABULARY])
def test_encoder_equals_library(name, odd):
    texts = ODD_TEXTS + list(odd.values())[:150]
    encoder = PieceEncoder(vocabulary_file(name), memory=500)
    for text, got in zip(texts, encoder.encode(texts)):
        assert got == ids_of(name, text).tobytes(), text


def test_packing_covers_every_id_once(spark):
    texts = [*ODD_TEXTS, "word " * 9000]
    path = vocabulary_file(jobs.WORD_VOCABULARY)
    rows = packing.document_pieces(docs_of(spark, texts), path).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        pieces = sorted((r.start, r.length, bytes(r.ids), r.doc_tokens) for r in rows if r.doc_id == i)
        whole = np.append(ids_of(jobs.WORD_VOCABULARY, text), np.uint32(2)).tobytes()
        assert b"".join(p[2] for p in pieces) == whole
        assert all(n & (n - 1) == 0 and n <= 4096 and n * 4 == len(ids) for _, n, ids, _ in pieces)
        assert {p[3] for p in pieces} == {len(whole) // 4}
    assert packing.document_pieces(docs_of(spark, []), path).count() == 0


def test_automaton_round_trip(spark):
    lib = library(jobs.WORD_VOCABULARY)
    texts = [*ODD_TEXTS, "mississippi llllll hahahaha eeeeee", "Ouwhea thstor-ndoublé"]
    got = merge_automaton.round_trip(docs_of(spark, texts), vocabulary_file(jobs.WORD_VOCABULARY)).collect()
    for r in got:
        ids = lib.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(lib.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_automaton_accepts_only_the_encoding():
    merges = [("a", "a"), ("a", "b"), ("aa", "ab"), ("b", "a")]
    vocabulary = {t: i for i, t in enumerate(["a", "b", "aa", "ab", "aaab", "ba"])}
    automaton = merge_automaton.MergeAutomaton(vocabulary, merges)

    def by_merging(word):
        parts = list(word)
        for a, b in merges:
            i = 0
            while i < len(parts) - 1:
                if (parts[i], parts[i + 1]) == (a, b):
                    parts[i:i + 2] = [a + b]
                i += 1
        return parts

    for n in range(1, 1 << 9):
        word = bin(n)[3:].replace("0", "a").replace("1", "b")
        assert automaton.encode(word) == by_merging(word)


def expected_rules(text):
    w = words(text)
    lines = [x for x in (text or "").split("\n") if words(x)]
    windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    inside = {i + k for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for k in range(5)}
    return (len(w), sum(map(len, w)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(inside), len(w) < 10 or 100 * len(inside) > 20 * len(w))


def test_quality_rules(spark, odd_dir, odd):
    made = [*ODD_TEXTS, "a b c d e f a b c d e", "x " * 30, "l one\nl one\n\n \nl one"]
    for r in quality_rules.measure(docs_of(spark, made)).collect():
        assert tuple(r[c] for c in [*quality_rules.COUNTS, "base_failed"]) == expected_rules(made[r.doc_id])
    rows = jobs.rule_verdicts(spark, odd_dir).collect()
    assert sorted(r.doc_id for r in rows) == sorted(odd)
    for r in rows:
        assert tuple(r[c] for c in [*quality_rules.COUNTS, "base_failed"]) == expected_rules(odd[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_quality_fences_follow_the_source(spark):
    plain = [(i, "words of an ordinary sentence that says little number " + "abcdefghij"[i % 10] * 5) for i in range(250)]
    rows = [(i, t, "en", "prose", 0) for i, t in plain] + [(1000, "| # " * 3 + " ".join("|a%d" % i for i in range(40)), "en", "prose", 0)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(quality_rules.stored_measures(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert not kept.pop(1000) and all(kept.values())


def expected_removal(texts):
    first = {}
    for d in sorted(texts):
        w = words(texts[d])
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i:i + 50]), d)
    out = {}
    for d, text in texts.items():
        w = words(text)
        gone = {i + k for i in range(len(w) - 49) if first[tuple(w[i:i + 50])] < d for k in range(50)}
        rest = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[d] = (len(w), len(gone), hashlib.sha256(rest.encode()).hexdigest())
    return out


def test_repeated_passages(spark, odd_dir, odd):
    rows = jobs.repeated_passages(spark, odd_dir).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected_removal(odd)
    assert any(r.n_removed for r in rows)


def test_passage_removal_keeps_other_characters(spark):
    shared = " ".join(f"w{i}" for i in range(50))
    texts = [f"start {shared} end", f"My  own\n{shared}\nwords  stay", None, shared + " " + shared, "short"]
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs_of(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[1].text == "My  own\nwords  stay" and got[1].lang == "en"
    assert got[2].text is None and got[3].text == "" and got[3].n_removed == 100 and got[4].text == "short"
    assert substring_dedup.remove_repeated_passages(docs_of(spark, [])).count() == 0


def expected_groups(texts):
    sets = {}
    for d, text in texts.items():
        w = words(text, fold=True)
        sets[d] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    root = {d: d for d in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    holders = {}
    for d in sorted(sets):
        near = Counter(o for s in sets[d] for o in holders.get(s, ()))
        for o, common in near.items():
            if 100 * common >= 75 * (len(sets[d]) + len(sets[o]) - common):
                a, b = sorted((find(d), find(o)))
                root[b] = a
        for s in sets[d]:
            holders.setdefault(s, []).append(d)
    return {d: (len(sets[d]), find(d), find(d) == d) for d in texts}


def test_near_duplicates(spark, odd_dir, odd):
    rows = jobs.near_duplicate_groups(spark, odd_dir).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected_groups(odd)


def test_near_duplicate_chains_and_short_texts(spark):
    base = [f"w{i}" for i in range(120)]
    # Each copy changes one more stretch, so only neighbours in the chain are near.
    chain = [" ".join(base[:0] + [f"v{k}" if i < 9 * k else w for i, w in enumerate(base)]) for k in range(6)]
    texts = dict(enumerate(["Two words", "two  WORDS", "", None, *chain, chain[3].upper()]))
    rows = near_dedup.near_duplicates(docs_of(spark, texts.values())).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected_groups(texts)
    assert near_dedup.near_duplicates(docs_of(spark, [])).count() == 0


def test_near_duplicates_among_texts_with_a_common_passage(spark):
    """Texts of a made-up notice and some words of their own are alike, but few are near copies."""
    notice = " ".join(f"notice{i}" for i in range(60))
    texts = [f"{notice} " + " ".join(f"own{n}x{i}" for i in range(14 + n % 5)) for n in range(60)]
    texts += [texts[7] + " and more", texts[30] + " end", "Again " + texts[30]]
    rows = near_dedup.near_duplicates(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == expected_groups(dict(enumerate(texts)))
    assert sum(r.kept for r in rows) == 60


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_token_store(spark, odd_dir, odd):
    rows = {r.doc_id: r for r in jobs.token_files(spark, odd_dir).collect()}
    start = 0
    for d in sorted(odd):
        ids = np.append(ids_of(jobs.BYTE_VOCABULARY, odd[d]), np.uint32(2)).astype("<u4")
        assert (rows[d].start, rows[d].n_tokens, rows[d].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_store_answers_only_for_its_keys(spark):
    path = run_folder(spark, "test", "store")
    rows = [(5, "b"), (5, "a"), (None, "x"), (-3, "c"), (1 << 50, None)]
    token_store.write_store(spark.createDataFrame(rows, "doc_id long, text string"), path, vocabulary_file(jobs.BYTE_VOCABULARY))
    keys = spark.createDataFrame([(k,) for k in [5, 6, None, -3, 1 << 50, -99, 7, 8, 9]], "doc_id long")
    got = {r.doc_id: r.n_tokens for r in token_store.read_ids(keys, path).collect()}
    assert got == {-3: 2, 5: 2, 1 << 50: 1}


def test_perfect_hash_is_minimal():
    keys = np.arange(0, 70_000, 7, dtype=np.int64) - 1000
    index = token_store.build_index(keys, keys, keys)
    assert sorted(token_store.slots(index, keys)) == list(range(len(keys)))
    assert (token_store.find(index, keys + 1) >= 0).mean() < 0.001


def test_fingerprints():
    a = "First line here. It goes on.\nSecond line.\n\nAnother section."
    b = a.replace("Second", "Changed")
    fa, fb = merkle.fingerprint(a), merkle.fingerprint(b)
    assert merkle.fingerprint(None) == merkle.fingerprint("") != merkle.fingerprint("\n")
    assert merkle.likeness(fa, fa) == 1 and 0.5 < merkle.likeness(fa, fb) == merkle.likeness(fb, fa) < 1
    assert merkle.likeness(fa, merkle.fingerprint("Nothing shared")) == 0
    assert merkle.edited_paragraphs(fa, fb) == [1]


def test_licences(spark):
    mit = next(t for n, t in KNOWN if n == "MIT")
    texts = ["Copyright (c) 2020 Somebody\n\n" + mit.upper().replace(",", " ;"), "Hello.\nreleased under the MIT licence!\nBye",
             "This mentions the MIT License.", None, ""]
    got = {r.doc_id: (r.licence, r.notices) for r in licences.scan(docs_of(spark, texts)).collect()}
    assert got == {0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, []), 4: (None, [])}


def test_licences_in_their_usual_form(spark):
    """Titles and holders don't count, and a wrapped sentence may begin with "copyright"."""
    text = {n: t for n, t in reversed(KNOWN)}
    isc = text["ISC"].replace("the above copyright notice", "the above\ncopyright notice")
    shouted = text["MIT"].upper().replace("COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS")
    # The holders are made up for the test.
    texts = ["ISC License\n\nCopyright (c) 2020, Some Body\n\n" + isc, isc, "Copyright Some Body, Inc.\n" + shouted,
             "BSD 3-Clause License\n\nCopyright (c) 2019, Some Body\nAll rights reserved.\n\n" + text["BSD-3-Clause"],
             "BSD 2-Clause License\n\n(c) 2019 Some Body\n\n" + text["BSD-2-Clause"]]
    got = {r.doc_id: r.licence for r in licences.scan(docs_of(spark, texts)).collect()}
    assert got == {0: "ISC", 1: "ISC", 2: "MIT", 3: "BSD-3-Clause", 4: "BSD-2-Clause"}


def test_whole_licences_and_notices(spark):
    wanted = ["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "EPL-1.0", "Unlicense", "CC0-1.0", "CC-BY-SA-4.0"]
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_data", "texts")
    whole = [open(os.path.join(folder, f"{n}.txt"), encoding="utf-8").read() for n in wanted]
    lines = {"// SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"], "# SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
             "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */": ["Apache-2.0", "MIT"],
             "SPDX-License-Identifier: GPL-2.0 WITH Classpath-exception-2.0": ["GPL-2.0-only"],
             "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
             "Licensed under the GNU LGPL v2.1 or later.": ["LGPL-2.1-or-later"], "Released under the MPL 2.0": ["MPL-2.0"],
             "This is not SPDX-License-Identifier: MIT": []}
    rows = licences.scan(docs_of(spark, whole + [f"Text.\n{x}\nMore." for x in lines])).orderBy("doc_id").collect()
    assert [r.licence for r in rows[:len(whole)]] == wanted
    assert [r.notices for r in rows[len(whole):]] == list(lines.values())


def test_known_licences_are_told_apart(spark):
    rows = spark.createDataFrame(KNOWN, "licence string, text string")
    same = rows.groupBy(licences.canonical(rows.text).alias("words")).agg(F.collect_set("licence").alias("names"))
    assert [r for r in same.collect() if len(r.names) > 1] == []


def test_languages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = jobs.document_languages(spark, data_dir).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == docs.count() and sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    model = language.LanguageModel(("en",), np.zeros((1, language.BUCKETS)))
    got = [r.lang_pred for r in language.identify(docs_of(spark, [None, "", "12 !", "é"]), model).orderBy("doc_id").collect()]
    assert got == ["und", "und", "und", "en"]


def test_quality_scores(spark, data_dir):
    data_dir = os.path.join(os.path.dirname(data_dir), "sf0.1")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = jobs.quality_scores(spark, data_dir).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
    flat = compression_quality.fit(["a", "b"], [True, True])
    got = compression_quality.score(docs_of(spark, [None, "", "text"]), flat).collect()
    assert len({r.score for r in got}) == 1 and all(0 < r.score < 1 for r in got)
