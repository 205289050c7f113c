"""Aligned tokens of two tokenizers against brute force. All texts are made up."""

import os
from collections import Counter, defaultdict

import pytest

from tablelab.llm import token_alignment
from tests.llm.rows import documents, odd_texts

MODELS = os.environ.get("TOKENIZER_DIR", "")
PATHS = [os.path.join(MODELS, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [(100, "<|endoftext|> <s> </s> <unk> <0x41>"), (101, "  two  spaces \t\n\n tabs "), (102, "日本語のテキスト 😀😀 é́"), (103, "a▁b"),
         (104, "=" * 3000 + " 12345678901234567890"), (105, "don't we'll x y z \r\n"), (106, "nul\0l"), (107, " leading"), (108, "�")]


def brute(texts):
    """Byte offsets of all tokens, groups by shared ends, and all pairs inside each group."""
    import sentencepiece
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a.encode_special_tokens = True
    letters = token_alignment.byte_letters()
    rows, documents_of = [], defaultdict(set)
    for number, (key, text) in enumerate(texts):
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + text).encode()}:
            rows.append((key, 0, 0, [], []))
            continue
        ends = [{sum(map(len, side[:i + 1])): i + 1 for i in range(len(side))} for side in (bytes_a, bytes_b)]
        groups, x, y = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append((ids_a[x:ends[0][end]], ids_b[y:ends[1][end]]))
            x, y = ends[0][end], ends[1][end]
        links = [(i, j) for left, right in groups for i in left for j in right]
        rows.append((key, len(ids_a), len(ids_b), groups, links))
        for link in links:
            documents_of[link].add(number)
    counts = {link: len(found) for link, found in documents_of.items()}
    best = Counter()
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return sorted(((key, n_a, n_b, len(groups), len(links), ";".join(f"{','.join(map(str, i))}|{','.join(map(str, j))}" for i, j in groups),
                    sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links))
                   for key, n_a, n_b, groups, links in rows), key=str)


@pytest.mark.skipif(not MODELS, reason="TOKENIZER_DIR names no tokenizers")
@pytest.mark.parametrize("most", [4_000_000, 20, 0])
def test_alignment_matches_brute_force(spark, most):
    texts = odd_texts()[:-2] + TEXTS
    found = token_alignment.align_texts(documents(spark, texts), *PATHS)
    got = token_alignment.rate_links(found, *PATHS, most=most)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    expected = brute(texts)
    assert sorted(map(tuple, got.select(*names).collect()), key=str) == expected
    assert sum(row[1] > 0 for row in expected) > 15


@pytest.mark.skipif(not MODELS, reason="TOKENIZER_DIR names no tokenizers")
def test_forgotten_windows_and_empty_table(spark):
    known = token_alignment.Alignments(token_alignment.byte_vocabulary(PATHS[0]), token_alignment.piece_vocabulary(PATHS[1]), limit=2)
    texts = [b"one two three four", b"", b"one two"]
    first = [c if isinstance(c, list) else c.tolist() for c in token_alignment.align_block(texts, known)]
    again = [c if isinstance(c, list) else c.tolist() for c in token_alignment.align_block(texts, known)]
    assert first == again and len(known.known) <= 4
    assert token_alignment.rate_links(token_alignment.align_texts(documents(spark, []), *PATHS), *PATHS).count() == 0
