"""Token counts, aligned vocabularies and phrases against plain Python versions of each."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from jobsift.llm import alignment, collocations, jobs, rank_merging
from jobsift.llm.tokens import byte_symbols, vocabulary_file

#: Made up for the test: nulls, emptiness, odd white space, special tokens, other scripts.
ODD_TEXTS = [None, "", " ", " \n\t ", "a", "one two  three\n\nfour", "See <|ENDOFTEXT|> here<|endoftext|>s", "<s> hi </s>",
             "▁x", "a▁", "\x00 zero", "x\n\n  y", "x ", "İstanbul ΣΑΣ é é", "x\x1cy a 　 b", "aaaaaaa aaaa !!!??", "日本語 テスト 🙂"]
PARTS = ["a", "b", "th", "in", "'s", " ", "  ", "\n", "é", "İ", "<|endoftext|>", "<|ENDOFTEXT|>", "<s>", "123", "…", "\x1d",
         "́", "日", "!!", "tion", "\x85", " the", " of", "\t", "\r\n"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return ODD_TEXTS + ["".join(rng.choices(PARTS, k=rng.randint(1, 15))) for _ in range(600)] + ["the word " * 20_000]


def clashing(spark, texts):
    """Documents with columns named like results and like the operators' own."""
    rows = [(i, t, "en", -1, "x", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens int, label string, row int")


def test_counts_equal_the_library(spark, texts):
    path = vocabulary_file(jobs.WORD_VOCABULARY)
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in rank_merging.count_tokens(clashing(spark, texts), path, limit=5).collect()}
    for i, text in enumerate(texts):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 5), text


def test_merging_equals_the_library_on_its_own_tokens():
    path = vocabulary_file(jobs.BYTE_VOCABULARY)
    merger, library = rank_merging.RankMerger(path), Tokenizer.from_file(path)
    names = [n for n in merger.names if n.isascii() and n.isalpha()][:20_000]
    ids, counts = merger.merge(names)
    ids = iter(ids.tolist())
    for name, n in zip(names, counts.tolist()):
        assert [next(ids) for _ in range(n)] == library.encode(name, add_special_tokens=False).ids


def aligned(texts, first, second):
    """Rows of the alignment, found by walking through the bytes of one text after another."""
    library, pieces = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
    library.encode_special_tokens = True
    byte_of = {c: b for b, c in byte_symbols().items()}
    a_bytes = {i: bytes(byte_of[c] for c in t) for t, i in library.get_vocab(with_added_tokens=False).items()}

    def b_bytes(i):
        name = pieces.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()

    found = []
    for text in texts:
        groups = []
        if text:
            a, b = library.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
            if b"".join(map(b_bytes, b)) == (" " + text).encode():
                while a:
                    i = j = 1
                    x, y = len(a_bytes[a[0]]), len(b_bytes(b[0]))
                    while x != y:
                        if x < y:
                            x, i = x + len(a_bytes[a[i]]), i + 1
                        else:
                            y, j = y + len(b_bytes(b[j])), j + 1
                    groups.append((a[:i], b[:j]))
                    a, b = a[i:], b[j:]
        found.append(groups)
    links = Counter((b[-1], a[-1]) for groups in found for a, b in groups)
    best = defaultdict(int)
    for (b, _), n in links.items():
        best[b] = max(best[b], n)
    for groups in found:
        counts = [(links[b[-1], a[-1]], best[b[-1]]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(groups),
               sum(n == m for n, m in counts), sum(n for n, _ in counts),
               hashlib.sha256(text.encode()).hexdigest() if text else "")


@pytest.mark.parametrize("run_links, merged", [(alignment.RUN_LINKS, alignment.MERGED_RUNS), (300, 2)])
def test_alignment_equals_a_walk_through_the_bytes(spark, texts, monkeypatch, run_links, merged):
    monkeypatch.setattr(alignment, "RUN_LINKS", run_links)
    monkeypatch.setattr(alignment, "MERGED_RUNS", merged)
    files = [vocabulary_file(n) for n in (jobs.BYTE_VOCABULARY, jobs.PIECE_VOCABULARY)]
    got = {r[0]: tuple(r[1:]) for r in alignment.align_documents(clashing(spark, texts).repartition(3), *files).collect()}
    for i, want in enumerate(aligned(texts, *files)):
        assert got[i] == want, texts[i]


def top_phrases(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang, text = lang or "und", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in candidates.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize("range_words", [collocations.RANGE_WORDS, 300])
def test_phrases_equal_plain_counts(spark, monkeypatch, range_words):
    """Small ranges also spread the phrases of common words over several parts."""
    monkeypatch.setattr(collocations, "RANGE_WORDS", range_words)
    monkeypatch.setattr(collocations, "SHARD_WORDS", 4 * range_words)
    rng = random.Random(3)
    vocabulary = ["the", "of", "The", "a", "new york", "x", "é", "y;", "z", "b.", "\n", "c\tq", "\x00k", "  "]
    rows = [(" ".join(rng.choices(vocabulary, weights=range(14, 0, -1), k=rng.randint(0, 60))), rng.choice(["en", "fr", None]), 1)
            for _ in range(500)] + [(None, "en", 1), ("", None, 1)]
    docs = spark.createDataFrame(rows, "text string, lang string, n int").repartition(3)
    for top in (2000, 7):
        got = sorted(tuple(r) for r in collocations.collocations(docs, top=top).collect())
        assert got == sorted(top_phrases([r[:2] for r in rows], 10, top))


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    files = [vocabulary_file(n) for n in (jobs.BYTE_VOCABULARY, jobs.PIECE_VOCABULARY)]
    assert collocations.collocations(docs).count() == 0
    assert alignment.align_documents(docs, *files).count() == 0
    assert rank_merging.count_tokens(docs, vocabulary_file(jobs.WORD_VOCABULARY)).count() == 0
