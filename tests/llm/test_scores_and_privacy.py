"""Scoring, top-k search and personal data against brute force on small made-up tables."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelab.llm import private_terms, subword_lm, top_scores
from tests.llm.rows import documents, odd_texts, sentence

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


@pytest.mark.parametrize("head", [0, 3, 100_000])
def test_document_scores(spark, head):
    texts = odd_texts()
    held_out = F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))
    got = subword_lm.score_texts(documents(spark, texts), MODEL, held_out, head).collect()
    words = [(key, (t or "").encode().translate(subword_lm._LOWER).split()) for key, t in texts]
    counts = Counter(x for key, w in words if (key or 0) % 5 != 1 for x in [*w, None])
    n, v = sum(counts.values()), len(counts)
    base = lambda x: math.log10((counts[x] + 0.5) / (n + 0.5 * (v + 1)))
    expected = sorted((str(key), len(w) + 1, sum(counts[x] > 0 for x in [*w, None]), round(sum(map(base, [*w, None])), 6)) for key, w in words)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == expected
    assert {r.train_tokens for r in got} == {n} and all(r.score < 0 for r in got)


def test_lattice_sums_over_all_segmentations():
    size = subword_lm.piece_numbers(MODEL)[2]
    scores = np.log(np.random.default_rng(1).dirichlet(np.ones(size + 1)))
    lattice = subword_lm.Lattice(MODEL, scores)

    def every(word):
        if not word:
            return 1.0
        return sum(math.exp(scores[lattice.pieces[word[:i]]]) * every(word[i:]) for i in range(1, len(word) + 1) if word[:i] in lattice.pieces)

    for word in ("▁the", "▁station", "▁a"):
        assert math.isclose(lattice.log_probability(word), math.log(every(word)), rel_tol=1e-9)
        use = np.zeros(size)
        lattice.expected(word, 3, use)
        lengths = {i: len(p) for p, i in lattice.pieces.items()}
        assert math.isclose(sum(use[i] * lengths[i] for i in np.flatnonzero(use)), 3 * len(word), rel_tol=1e-9)


@pytest.mark.parametrize("rows", [7, 2048])
def test_top_scores(spark, rows):
    rng = np.random.default_rng(2)
    x = rng.integers(-60, 60, (90, 10))
    x[30:40] = x[5]  # ties
    v = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "vec_id long, v array<long>")
    got = top_scores.top_scores(v, v.filter("vec_id % 9 = 0"), 8, rows).collect()
    expected = []
    for q in range(0, 90, 9):
        best = sorted((-int(x[q] @ x[i]), i) for i in range(90) if i != q)[:8]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, got)) == expected
    few = top_scores.top_scores(v.limit(3), v.limit(1), 8).count()
    assert few == 2 and top_scores.top_scores(v.limit(0), v.limit(0)).count() == 0


def luhn(digits):
    total = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
    return total % 10 == 0


def brute_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (p, good) in enumerate(tests) for m in re.finditer(p, text or "") if good(m))


def test_personal_data_spans(spark):
    rng = random.Random(8)
    # numbers and addresses made up for this test
    made_up = ["a.b@c-d.example.org", "x@y", "é@ü.example", "1.2.3.4.5", "300.1.1.1", "4111 1111-1111 1111", "4111111111111112", "+1 (555) 010-9999",
               "+49-30", "0 " * 3000, "a@b.c_d@e.f", "12", "-", "\n", "é", "\U0001f600"]
    texts = [(i, "".join(rng.choice(made_up) + rng.choice(["", " ", " und "]) for _ in range(12))) for i in range(80)] + odd_texts()
    docs = documents(spark, texts)
    got = docs.select("text", private_terms.entity_spans(F.coalesce("text", F.lit(""))).alias("s")).collect()
    for r in got:
        assert [(s.start, s.kind, s.end) for s in r.s] == brute_spans(r.text), r.text


def test_disclosing_terms_are_generalised(spark):
    rng = random.Random(9)
    # names and addresses made up for this test
    texts = [(i, f"{sentence(rng, 20)} Quillfeather {sentence(rng, 2)} q@example.org {sentence(rng, 20)}") for i in range(6)]
    texts += [(i, sentence(rng, 40)) for i in range(20, 60)]
    copy = f"Onlyhere {sentence(rng, 8)} z@example.org once"
    texts += [(i, copy) for i in range(100, 110)] + [(200, "ask Quillfeather."), (201, None), (202, "")]
    docs = documents(spark, texts)
    clean = private_terms.sanitise(docs)
    got = {r.doc_id: r.text for r in clean.collect()}
    assert clean.columns == docs.columns and len(got) == len(texts)
    assert got[0] == texts[0][1].replace("Quillfeather", "[term]").replace("q@example.org", "[email]")
    assert got[200] == "ask [term]." and got[201] is None and got[202] == "" and got[20] == dict(texts)[20]
    assert got[100] == copy.replace("z@example.org", "[email]")
    assert private_terms.sanitise(documents(spark, [])).count() == 0


def test_terms_far_from_their_entity_are_generalised(spark):
    rng = random.Random(10)
    # names and addresses made up for this test
    texts = [(i, f"Dear Quillfeather {sentence(rng, 100)} q@example.org {sentence(rng, 20)}") for i in range(6)]
    texts += [(i, sentence(rng, 120)) for i in range(20, 60)]
    got = {r.doc_id: r.text for r in private_terms.sanitise(documents(spark, texts)).collect()}
    assert got[0] == texts[0][1].replace("Dear Quillfeather", "[term] [term]").replace("q@example.org", "[email]")


def test_outer_words_of_short_texts_are_generalised(spark):
    rng = random.Random(11)
    # names and addresses made up for this test
    texts = [(i, f"Quillfeather q@example.org{' ' * i}") for i in range(4)] + [(i, f"z@example.org{' ' * i} Umberlane") for i in range(10, 14)]
    texts += [(i, sentence(rng, 40)) for i in range(20, 60)]
    got = {r.doc_id: r.text for r in private_terms.sanitise(documents(spark, texts)).collect()}
    assert got[0] == "[term] [email]" and got[10].split() == ["[email]", "[term]"]
