"""Licence statements against brute force. All texts are made up."""

import random
import re

import pytest

from tablelab.llm.licenses import PHRASES, TEMPLATES, document_licenses, find_licenses
from tests.llm.rows import documents, odd_texts, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def pairs(w):
    return set(zip(w, w[1:]))


def brute(text, templates, percent):
    w = words(text)
    places = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(w)) if w[i:i + len(phrase.split())] == phrase.split())
    found = []
    for label, wording in templates:
        t = words(wording)
        for i in range(0, len(w), len(t)):
            block = w[i:i + 2 * len(t)]
            shared = len(pairs(t) & pairs(block))
            if 100 * shared >= percent * len(pairs(t)):
                found.append((i, label, len(block), shared / len(pairs(t))))
    return len(w), places, sorted(found)


def licence_texts():
    rng = random.Random(3)
    texts = odd_texts()
    for i in range(60):  # notices with a few changed words at any place of a text
        notice = rng.choice(TEMPLATES)[1].split(" ")
        for _ in range(rng.randint(0, 3)):
            notice[rng.randrange(len(notice))] = "other"
        texts.append((100 + i, sentence(rng, rng.randint(0, 70)) + "\n" + rng.choice([" ", "\n", "  * "]).join(notice) + ".\n" + sentence(rng, rng.randint(0, 40))))
    return texts + [(200, "the MIT\nLicense, mit-license; GNU General Public License GENERAL PUBLIC LICENSE"), (201, "mit"), (202, "license"),
                    (203, "Émit license"), (204, "mitlicense apache  license"), (205, "MIT License " * 3000)]


@pytest.mark.parametrize("percent", [60, 90])
def test_blocks_and_names_match_brute_force(spark, percent):
    texts = licence_texts()
    got = find_licenses(documents(spark, texts), percent=percent).collect()
    seen = [(r.doc_id, r.n_words, [(p.word, p.label) for p in r.phrases], [(b.word, b.label, b.words, b.containment) for b in r.blocks]) for r in got]
    assert sorted(seen, key=str) == sorted(((key, *brute(text, TEMPLATES, percent)) for key, text in texts), key=str)
    assert any(r.blocks for r in got)


def test_empty_table_and_no_templates(spark):
    assert find_licenses(documents(spark, [])).count() == 0
    row, = find_licenses(documents(spark, [(1, "Apache License")]), templates=[]).collect()
    assert [(p.label, p.word) for p in row.phrases] == [("apache", 0)] and row.blocks == []


def test_labels_of_documents(spark, tmp_path):
    documents(spark, [(1, "Released under the MIT License.\nLicensed under CC BY-NC 4.0."), (2, None), (3, "cc by 4 0 and more")]) \
        .write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in document_licenses(spark, str(tmp_path)).collect()}
    assert got[1].asDict() == {"doc_id": 1, "n_words": 12, "n_base": 1, "first_word": 3, "last_word": 3, "base_labels": "mit",
                               "labels": "cc-by-nc,mit", "score": 1.0}
    assert (got[2].n_words, got[2].first_word, got[2].labels, got[2].score) == (0, None, "", 0.0)
    assert (got[3].base_labels, got[3].labels, got[3].score) == ("", "cc-by", 1.0)
