"""Operators on documents against brute force on small made-up tables."""

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tablelab import session
from tablelab.llm import line_dedup, ngram_join, packing, pieces, quality, secrets, tables, unit_dedup
from tests.llm.rows import VOCABULARY, documents, odd_texts, sentence

MODELS = os.environ.get("TOKENIZER_DIR", "")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, k):
    w = WORD.findall((text or "").translate(LOWER))
    return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set()


def brute_classes(texts, k, percent):
    sets, parent = [shingles(t, k) for _, t in texts], list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[root(i)] = root(j)
    smallest = defaultdict(lambda: None)
    for i, (key, _) in enumerate(texts):
        r = root(i)
        smallest[r] = min((x for x in (smallest[r], key) if x is not None), default=None)
    return sorted(((key, len(sets[i]), smallest[root(i)]) for i, (key, _) in enumerate(texts)), key=str)


@pytest.mark.parametrize("k, percent", [(3, 90), (5, 80)])
def test_near_duplicate_classes(spark, k, percent):
    rng = random.Random(k)
    texts = odd_texts()
    for group in range(4):  # copies with one to nine changed words: links, chains and near misses
        base = sentence(rng, 90).split(" ")
        for i in range(25):
            words = list(base)
            for _ in range(rng.randint(1, 9)):
                words[rng.randrange(90)] = f"new{rng.randint(0, 12)}"
            texts.append((100 * (group + 1) + i, " ".join(words)))
    got = ngram_join.near_duplicate_classes(documents(spark, texts), k, percent).collect()
    assert sorted(map(tuple, got), key=str) == brute_classes(texts, k, percent)


def test_one_near_duplicate_stays(spark):
    docs = documents(spark, odd_texts())
    kept = ngram_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[7] == ids[6] == 1 and ids[8] == ids[10] == ids[13] == ids[None] == 0 and ids[1] == ids[2] == ids[3] == 1


def test_rows_of_one_id_stay_or_go_by_their_text(spark):
    rng = random.Random(8)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    texts = [(5, a), (6, a), (6, b), (None, c), (None, c), (None, c + " more"), (7, d), (7, d), (None, None), (None, None)]
    kept = [(r.doc_id, r.text) for r in ngram_join.drop_near_duplicates(documents(spark, texts)).collect()]
    assert Counter(t for _, t in kept if t in (a, b, d)) == {a: 1, b: 1, d: 1}
    assert sorted(i for i, t in kept if t in (a, b)) == [5, 6] and kept.count((None, None)) == 2
    assert sum((t or "").startswith(c) for _, t in kept) == 1 and len(kept) == 6


def brute_lines(texts, k=5, percent=80):
    """Numbers of the lines that match an earlier line, per (id, text)."""
    lines = [(key, t, i, shingles(x, k)) for key, t in texts for i, x in enumerate((t or "").split("\n")) if WORD.search(x)]
    gone = defaultdict(set)
    for n, (key, text, i, a) in enumerate(lines):
        if any(100 * len(a & b) >= percent * len(a | b) for *_, b in lines[:n]):
            gone[key, text].add(i)
    return gone


def test_later_matches_of_lines_go(spark):
    rng = random.Random(3)
    common = [sentence(rng, n) for n in (5, 8, 40, 60)] + ["All rights reserved."]
    texts = []
    for key in range(40):
        lines = [rng.choice(common) if rng.random() < 0.4 else sentence(rng, rng.randint(1, 30)) for _ in range(6)]
        words = common[3].split(" ")
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(60)] = f"new{rng.randint(0, 3)}"
        texts.append((key, "\n".join([*lines, " ".join(words)])))
    got = line_dedup.dedup_lines(documents(spark, [*texts, (50, None), (51, "")]))
    gone = brute_lines(texts)
    result = {r.doc_id: r for r in got.collect()}
    for key, text in texts:
        assert set(result[key].removed_lines) == gone[key, text]
        assert result[key].text == "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone[key, text])
    assert result[50].text is None and result[51].text == "" and "row" in got.columns


@pytest.mark.parametrize("remove, stays", [(line_dedup.dedup_lines, "removed_lines"), (ngram_join.drop_near_duplicates, "linked")])
def test_only_the_result_stays_on_disk(spark, tmp_path, monkeypatch, remove, stays):
    monkeypatch.setattr(session, "shared_dir", lambda _: str(tmp_path))
    cleanup = spark.conf.get(tables.SHUFFLE_CLEANUP)
    result = remove(documents(spark, odd_texts()))
    assert {f.parent.parent.name for f in tmp_path.rglob("*.parquet")} == {stays}
    assert spark.conf.get(tables.SHUFFLE_CLEANUP) == cleanup and result.count() > 0


def test_signatures_go_before_texts_are_compared(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_dir", lambda _: str(tmp_path))
    stored, compare = [], ngram_join.matching

    def matching(*args):
        stored.append({f.parent.parent.name for f in tmp_path.rglob("*.parquet")})
        return compare(*args)

    monkeypatch.setattr(ngram_join, "matching", matching)
    ngram_join.drop_near_duplicates(documents(spark, odd_texts()))
    assert len(stored) == 2 and all("sets" in names and "signatures" not in names for names in stored)


def test_shuffle_files_go_with_their_query(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "shared_dir", lambda _: str(tmp_path))
    local = Path(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()[0])
    before = set(local.rglob("shuffle_*"))
    with tables.Steps(spark) as steps:
        counts = steps.keep(spark.range(1000).groupBy(F.col("id") % 7).count(), "counts")
        assert counts.count() == 7
        deadline = time.time() + 20  # executors delete the files a moment later
        while (left := set(local.rglob("shuffle_*")) - before) and time.time() < deadline:
            time.sleep(0.1)
        assert not left


def test_repeated_passages_go_and_offsets_hold(spark):
    rng = random.Random(4)
    passage = ". ".join(sentence(rng, 9).capitalize() for _ in range(7)) + "."
    texts = [(i, f"Eigen{i} é {sentence(rng, 30)}. {passage} {sentence(rng, 30)} x{i}.") for i in range(5)]
    texts += [(9, None), (10, ""), (11, "Yes. No. Yes. No.")]
    got = {r.doc_id: r for r in unit_dedup.dedup_passages(documents(spark, texts)).collect()}
    assert got[0].text == texts[0][1] and got[0].removed == [] and got[9].text is None and got[11].text == texts[-1][1]
    for key, text in texts[1:5]:
        assert [text[s.start:s.stop] for s in got[key].removed] == [passage]
        assert got[key].text == text.replace(passage, "")


def test_passages_inside_sentences_go(spark):
    rng = random.Random(14)
    made_up = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = made_up(51)
    texts = [(i, f"{made_up(rng.randint(5, 30))} {passage} {made_up(rng.randint(5, 30))}") for i in range(30)]
    loop = " ".join(["again"] * 60)
    got = {r.doc_id: r for r in unit_dedup.dedup_passages(documents(spark, [*texts, (40, loop)])).collect()}
    assert got[0].text == texts[0][1] and got[40].text.split() == ["again"] * 20
    for key, text in texts[1:]:
        (gone,) = got[key].removed
        assert text[gone.start:gone.stop] in passage and len(text[gone.start:gone.stop].split()) >= 51 - 2 * (unit_dedup.REACH - 1)


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(MODELS, "word_bpe_49k.json")
    texts = [*odd_texts(), (30, "<|endoftext|> it's 12 ﬁné İ\x1cb"), (31, "x" * 9000)]
    got = packing.pack_texts(documents(spark, texts), path, 64).collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for key, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for i in range(0, len(ids), 64):
            part = b"".join(x.to_bytes(4, "little") for x in ids[i:i + 64])
            expected[key, i // 64, i, len(part) // 4, zlib.crc32(part)] += 1
    assert Counter(tuple(r)[:5] for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.1 * sum(r.length for r in got) / 64 + 1


def test_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (9, 8, 7, 1, 2, 3)] == [(0, 0), (1, 0), (2, 0), (1, 8), (2, 7), (3, 0)]


def test_merging_agrees_with_the_library(spark):
    import sentencepiece

    path = os.path.join(MODELS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*odd_texts(), (30, "  two  spaces ²., it's ▁ 12345\r\n\n☃é\U0001f600 <s> <0x41>")]
    got = {(r.doc_id, r.ids_sha256, r.decoded_sha256, r.n_tokens, r.agrees)
           for r in pieces.encode_texts(documents(spark, texts), "text", path).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    coded = [(key, library.encode(t or "")) for key, t in texts]
    assert got == {(key, sha(",".join(map(str, e))), sha(library.decode(e)), len(e), True) for key, e in coded}


def merged_one_by_one(string, cost):
    symbols = list(string)
    while any(a + b in cost for a, b in zip(symbols, symbols[1:])):
        _, i = min((cost[a + b], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in cost)
        symbols[i:i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


def test_strings_merged_together_end_as_when_merged_alone():
    rng = random.Random(12)
    for _ in range(20):  # few letters, any order of costs and many ties; "d" and "é" are no pieces, but "d" is in some
        pieces_ = sorted({"".join(rng.choices("abcd", k=rng.randint(2, 5))) for _ in range(60)} | set("abc"))
        ids, cost = {p: i for i, p in enumerate(pieces_)}, {p: float(rng.randint(0, 15)) for p in pieces_}
        table, size = pieces.PairTable(ids, cost, len(ids)), len(ids)
        for length in (1, 2, 3, 9):
            strings = ["".join(rng.choices("abcdé", [9, 9, 9, 9, 1], k=length)) for _ in range(50)]
            assert table.merge(strings) == [[ids.get(s, size + ord(s[0])) for s in merged_one_by_one(x, cost)] for x in strings]


def test_new_words_are_merged_together():
    known, rng = pieces.MergeVocabulary(os.path.join(MODELS, "piece_bpe_32k.model")), random.Random(13)
    words = ["".join(rng.choices("aeiounrstlé☃", [9] * 11 + [1], k=rng.randint(3, 12))) for _ in range(4000)]
    texts = [" ".join(words[i:i + 100]) + ".\n" for i in range(0, 4000, 100)]
    alone, merge = [], known.merge
    known.merge = lambda part: alone.append(part) or merge(part)
    assert known.encode(texts) == [known.join(known.library.encode(t)) for t in texts]
    assert len(alone) < 100  # rare lengths and line breaks


def brute_rules(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rule_statistics_and_forest(spark):
    rng = random.Random(6)
    good = [(i, ". ".join(sentence(rng, 12) for _ in range(rng.randint(3, 9)))) for i in range(300)]
    junk = [(i, " ".join(w + "###" for w in sentence(rng, 60).split())) for i in range(1000, 1040)]
    texts = [*odd_texts(), *good, *junk, (2000, "a b c d e f g h\n" * 9 + "Ä|<x>\n a b\n a b"), (2001, "A b c d e f g h a b c d e f g h")]
    labels = spark.createDataFrame([(i, 1) for i, _ in good[:200]] + [(i, 0) for i, _ in junk[:20]] + [(None, 1), (5, None)],
                                   "doc_id long, quality int")
    stats = quality.with_statistics(documents(spark, texts))
    got = quality.judge(stats, quality.fit_forest(stats, labels)).collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_rules(r.text), r.text
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id for r in got if r.kept}
    assert len(kept & {i for i, _ in good}) >= 285 and not kept & {i for i, _ in junk}
    docs = documents(spark, texts)
    kept = quality.drop_low_quality(docs, labels)
    assert kept.columns == docs.columns and Counter(r.doc_id for r in kept.collect()) == Counter(r.doc_id for r in got if r.kept)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1  # each one is a Python process of its own in every task
    assert quality.drop_low_quality(docs, labels.limit(0)).count() == sum(not r.base_failed for r in got)


def test_words_repeated_in_a_row_are_unusual(spark):
    rng = random.Random(16)
    good = [(i, ". ".join(sentence(rng, 12) for _ in range(rng.randint(3, 9)))) for i in range(300)]
    # deliberately corrupted texts, made up for this test
    stuck = [(i, ". ".join(" ".join([w] * 7) for w in rng.sample(VOCABULARY, 9))) for i in range(1000, 1020)]
    labels = spark.createDataFrame([(i, 1) for i, _ in good[:200]], "doc_id long, quality int")
    got = quality.drop_low_quality(documents(spark, good + stuck), labels)
    kept = {r.doc_id for r in got.collect()}
    assert len(kept & {i for i, _ in good}) >= 285 and not kept & {i for i, _ in stuck}


def test_strings_around_a_fixed_match_are_candidates():
    hexed = "0123456789abcdef" * 2  # made up for the test
    text = f"SK{hexed}Xy token={hexed} {hexed}"
    assert [c[1:3] for c in secrets.candidates(text, secrets.fixed_spans(text))] == [(0, 36)]


def test_secret_formats_are_learned(spark):
    rng = random.Random(7)
    made_up = lambda n: "".join(rng.choice("0123456789ABCDEF") for _ in range(n))  # credentials made up for this test
    texts = [(i, f"é Token = 'kx{made_up(20)}' done") for i in range(60)]
    texts += [(100, f"see kx{made_up(20)} here"), (101, "plain-words-2-go and version1.2"), (102, None),
              (103, "token=short AKIA" + "Z9" * 7 + " secret: secret: abcdefghijklm"), (104, "0123456789abcdef0 ſecret=abcdefghijklmnop")]
    got = {r.doc_id: r for r in secrets.find_secrets(documents(spark, texts)).collect()}
    assert [(s.kind, s.start, s.end) for s in got[0].fixed] == [("assign", 2, 2 + len("Token = '") + 22)]
    assert [(s.start, s.end) for s in got[100].learned] == [(4, 26)] and got[101].learned == [] == got[102].fixed
    assert [s.kind for s in got[103].fixed] == ["access"] and [s.kind for s in got[104].fixed] == ["hex"]


def test_empty_tables(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = os.path.join(MODELS, "piece_bpe_32k.model")
    results = [ngram_join.near_duplicate_classes(docs), line_dedup.dedup_lines(docs), unit_dedup.dedup_passages(docs),
               packing.pack_texts(docs, os.path.join(MODELS, "word_bpe_49k.json")), pieces.encode_texts(docs, "text", model),
               quality.drop_low_quality(docs, labels), secrets.find_secrets(docs)]
    assert [r.count() for r in results] == [0] * len(results)
