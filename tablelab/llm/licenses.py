"""Finding licence statements: an exact containment join of text blocks with licence templates.

A template is the set of its distinct word pairs. A block holds it when it has
at least a given share of them. Word pairs follow one global order, rare in the
corpus first: a block that holds a template must have one of the template's
first pairs (prefix filter), enough pairs of any kind (length filter), and its
first shared pair must stand early enough for the rest to suffice (position
filter). Only blocks that pass all three are counted out.

A block is twice as many words as the template has, and a new one starts after
each template length, so that every statement lies whole in some block,
wherever it begins and however long the text is. The templates are a short list
given by the caller, so every task holds them; the texts never move.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.tables import utf8
from tablelab.llm.words import Words, blocks, mix, words_of
from tablelab.sources.tables import read_table

# Names of licences as they stand in running text, with the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# (label, wording) of notices by which public licences ask to be applied.
TEMPLATES = [
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc-sa", "CC BY-NC-SA 4.0"),
    ("cc-by-nd", "CC BY-ND 4.0"),
    ("cc-by-sa", "CC BY-SA 4.0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
FOUND = "doc_id long, n_words long, phrases array<struct<label: string, word: long>>, " \
    "blocks array<struct<label: string, word: long, words: long, containment: double>>"
_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz"
_FOLD = bytes(c if c >= 128 or c in _WORD_BYTES else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def plain_words(texts: list[bytes]) -> Words:
    """Words of ASCII letters in lower case, digits and all characters beyond ASCII; the rest separates them."""
    return words_of([t.translate(_FOLD) for t in texts], lower=False)


def word_pairs(w: Words) -> np.ndarray:
    """For each word, the hash of it and the next word; the last word of all has none."""
    return mix(w.hash[:-1] * np.uint64(3) + w.hash[1:])


@dataclass
class Templates:
    """Templates in one global order of their word pairs.

    ``pair`` holds every distinct pair of all templates in ascending order. The rows ``template``, ``place``
    (from 0 for the template's rarest) are those of ``pair[i]`` at ``first[i]:first[i + 1]``.
    """

    labels: list[str]
    length: np.ndarray  # words of each template
    size: np.ndarray  # distinct pairs of each template
    needed: np.ndarray  # pairs that a block must share
    pair: np.ndarray
    first: np.ndarray
    template: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, templates: list[tuple[str, str]], percent: int, counts: dict[int, int]) -> Templates:
        rows, length, size = [], [], []
        for t, (_, text) in enumerate(templates):
            w = plain_words([text.encode()])
            pairs = sorted(set(word_pairs(w).tolist()), key=lambda p: (counts.get(p, 0), p))
            if not pairs:
                raise ValueError(f"a template needs two words or more: {text!r}")
            rows += [(p, t, place) for place, p in enumerate(pairs)]
            length.append(len(w.hash))
            size.append(len(pairs))
        rows.sort()
        pair, first = np.unique(np.array([r[0] for r in rows], np.uint64), return_index=True)
        size = np.array(size, np.int64)
        return cls([label for label, _ in templates], np.array(length, np.int64), size, -(-percent * size // 100), pair,
                   np.append(first, len(rows)), np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows], np.int64))

    def rows_at(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(index into ``pairs``, row) for every template row of each pair."""
        if not len(self.pair):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        slot = np.minimum(np.searchsorted(self.pair, pairs), len(self.pair) - 1)
        at = np.flatnonzero(self.pair[slot] == pairs)
        n = self.first[slot[at] + 1] - self.first[slot[at]]
        begin = np.repeat(self.first[slot[at]] - (np.cumsum(n) - n), n)
        return np.repeat(at, n), begin + np.arange(n.sum())


def matching_blocks(w: Words, known: Templates) -> tuple[np.ndarray, ...]:
    """(text, template, first word of the block in its text, words of the block, shared pairs) of every block that holds a template."""
    pairs, starts = word_pairs(w), np.searchsorted(w.text, np.arange(len(w.offset) + 1))
    at, row = known.rows_at(pairs)
    inside = w.text[at] == w.text[at + 1]
    at, row = at[inside], row[inside]
    template, place, text = known.template[row], known.place[row], w.text[at]
    length, within = known.length[template], at - starts[text]
    number = within // length  # the block that starts last before the pair; the one before it holds the pair too
    number = np.concatenate((number, number - 1))
    template, place, text = np.tile(template, 2), np.tile(place, 2), np.tile(text, 2)
    length, within = np.tile(length, 2), np.tile(within, 2)
    fits = (number >= 0) & (within + 1 < (number + 2) * length)
    number, template, place, text = number[fits], template[fits], place[fits], text[fits]

    words_left = (starts[text + 1] - starts[text]) - number * known.length[template]
    long_enough = np.minimum(words_left, 2 * known.length[template]) - 1 >= known.needed[template]
    early = place <= known.size[template] - known.needed[template]
    order = np.lexsort((place, number, text, template))
    key = np.stack((template, text, number))[:, order]
    place, early, long_enough = place[order], early[order], long_enough[order]
    new = np.ones(len(place), bool)
    new[1:] = (key[:, 1:] != key[:, :-1]).any(axis=0)
    block = np.cumsum(new) - 1
    # places ascend, so a block's first row has its first shared pair: it must be one of the prefix, early enough for the rest
    open_ = (early & long_enough)[new][block] if len(block) else new
    once = np.ones(len(place), bool)
    once[1:] = new[1:] | (place[1:] != place[:-1])
    shared = np.bincount(block[open_ & once], minlength=int(new.sum()))
    template, text, number = key[:, new]
    good = (shared >= known.needed[template]) & (shared > 0)
    template, text, number, shared = template[good], text[good], number[good], shared[good]
    word = number * known.length[template]
    return text, template, word, np.minimum(starts[text + 1] - starts[text] - word, 2 * known.length[template]), shared


def phrase_places(w: Words, phrase: str) -> np.ndarray:
    """Index of the first word of every place where the phrase's words stand one after the other in a text."""
    parts = plain_words([phrase.encode()]).hash
    n = len(w.hash) - len(parts) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    same = w.text[:n] == w.text[len(parts) - 1:]
    for i, part in enumerate(parts):
        same &= w.hash[i:n + i] == part
    return np.flatnonzero(same)


def pair_counts(docs: DataFrame, templates: list[tuple[str, str]]) -> dict[int, int]:
    """How often each word pair of the templates occurs in all texts."""
    wanted = Templates.of(templates, 100, {}).pair

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, texts in blocks(utf8(batch.column(0))):
                pairs = word_pairs(plain_words(texts))
                slot = np.minimum(np.searchsorted(wanted, pairs), len(wanted) - 1)
                total += np.bincount(slot[wanted[slot] == pairs], minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(total)], ["slot", "n"])

    if not len(wanted):
        return {}
    found = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    return {int(wanted[r.slot]): r.n for r in found}


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, phrases: dict[str, str] = PHRASES,
                  percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_words``, ``phrases`` and ``blocks`` of every row of ``docs``.

    ``phrases`` lists each place of a licence's name, ``blocks`` each block of
    words that holds at least ``percent`` % of a template's word pairs, both by
    first word (from 0). Null texts count as empty and have neither; repeated
    rows give one row each. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    known = Templates.of(templates, percent, pair_counts(docs, templates))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in blocks(utf8(batch.column("text"))):
                w = plain_words(texts)
                starts = np.searchsorted(w.text, np.arange(len(texts) + 1))
                named: dict[int, list] = {}
                held: dict[int, list] = {}
                for phrase, label in phrases.items():
                    for i in phrase_places(w, phrase).tolist():
                        named.setdefault(int(w.text[i]), []).append((i - int(starts[w.text[i]]), label))
                for text, t, word, words, shared in zip(*(x.tolist() for x in matching_blocks(w, known))):
                    held.setdefault(text, []).append((word, known.labels[t], words, shared / int(known.size[t])))
                rows = range(len(texts))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)), pa.array(np.diff(starts)),
                    pa.array([[{"label": b, "word": i} for i, b in sorted(named.get(r, []))] for r in rows],
                             pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
                    pa.array([[{"label": b, "word": i, "words": n, "containment": c} for i, b, n, c in sorted(held.get(r, []))] for r in rows],
                             pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("words", pa.int64()),
                                                 ("containment", pa.float64())])))],
                    ["doc_id", "n_words", "phrases", "blocks"])

    return docs.select("doc_id", "text").mapInArrow(scan, FOUND)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every whole document, with the labels of the licences.

    ``score`` is 1 where a name stands, else the best containment of a notice, else 0.
    """
    found = find_licenses(read_table(spark, data_dir, "documents"))
    labels = lambda *lists: F.array_join(F.array_sort(F.array_distinct(F.concat(*lists))), ",")
    named, held = F.col("phrases.label"), F.col("blocks.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        labels(named).alias("base_labels"), labels(named, held).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.containment"), F.lit(0.0))).alias("score"))
