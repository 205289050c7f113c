"""Words and lines of long texts, hashed segment by segment, against regular expressions."""

import random
import re

import numpy as np

from tablelab.llm import words
from tablelab.llm.line_dedup import line_ngrams


def test_places_do_not_depend_on_segments():
    rng = random.Random(3)
    texts = [b"", b"".join(rng.choices([b"ab", b"Cd", b"e", b" ", b"\t", b"\n"], k=2 * words.SEGMENT_BYTES)), b"\n\nab cd", b" \n"]
    w = words.words_of(texts)
    expected = [(i, m.group().lower(), t[:m.start()].count(b"\n")) for i, t in enumerate(texts) for m in re.finditer(rb"\S+", t)]
    assert w.text.tolist() == [i for i, *_ in expected]
    assert [w.data[s:e].tobytes().lower() for s, e in zip(w.start, w.end)] == [x for _, x, _ in expected]
    assert len(set(zip(w.hash.tolist(), (x for _, x, _ in expected)))) == len(np.unique(w.hash)) == len({x for _, x, _ in expected})
    _, _, text, number, _ = line_ngrams(texts, 3)
    assert list(zip(text.tolist(), number.tolist())) == sorted({(i, n) for i, _, n in expected})
