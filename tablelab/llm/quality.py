"""Document quality by rule statistics and an isolation forest.

Fixed rules reject documents that are too short or mostly repeat themselves.
An isolation forest judges the rest: random splits of the rule statistics
separate unusual documents from the others after few steps. Its trees grow on
labelled good documents, and the score from which a document counts as unusual
is set on the labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.tables import keep, utf8
from tablelab.llm.words import blocks, ngrams, words_of
from tablelab.sources.tables import read_table

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines", "n_echoes"]
RULES = ", ".join(f"{c} long" for c in STATISTICS)
WINDOW = 8
REPEATS = slice(4, 7)


def _per_text(flags: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """How many flags are set within each text."""
    sums = np.concatenate(([0], np.cumsum(flags)))
    return np.diff(np.append(sums[offset], sums[-1]))


def rule_statistics(texts: list[bytes]) -> np.ndarray:
    """One row per text, columns as in STATISTICS."""
    w = words_of(texts, lower=False)
    n = len(texts)
    kind = np.zeros(256, np.uint8)
    kind[list(b"#*$%&|<>")], kind[65:91], kind[list(b"!?")], kind[[9, 10, 11, 12, 13, 32]] = 1, 2, 3, 4
    kinds = kind[w.data]
    chars = ((w.data & 0xC0) != 0x80) & (kinds != 4)
    gram, at = ngrams(w.hash, w.text, WINDOW)
    whole = at + WINDOW <= len(w.text)
    gram, at = gram[whole], at[whole]
    whole = w.text[at + WINDOW - 1] == w.text[at]
    gram, at = gram[whole], at[whole]
    order = np.lexsort((gram, w.text[at]))
    gram, at = gram[order], at[order]
    same = (gram[1:] == gram[:-1]) & (w.text[at[1:]] == w.text[at[:-1]])
    again = at[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(at) else at
    steps = np.bincount(again, minlength=len(w.text) + 1) - np.bincount(again + WINDOW, minlength=len(w.text) + 1)
    covered = np.cumsum(steps)[:len(w.text)] > 0
    echo = np.zeros(len(w.text), bool)
    echo[1:] = (w.hash[1:] == w.hash[:-1]) & (w.text[1:] == w.text[:-1])
    lines, repeated_lines = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i, text in enumerate(texts):
        own = [x for x in text.split(b"\n") if x and not x.isspace()]
        lines[i], repeated_lines[i] = len(own), len(own) - len(set(own))
    return np.column_stack((
        np.bincount(w.text, minlength=n), _per_text(chars, w.offset), _per_text(kinds == 1, w.offset), repeated_lines,
        np.bincount(w.text[covered], minlength=n), _per_text(kinds == 2, w.offset), _per_text(kinds == 3, w.offset),
        lines, np.bincount(w.text[echo], minlength=n)))


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of the words in repeated 8-word windows."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def features(stats: np.ndarray) -> np.ndarray:
    """Word length and shares, from counts in STATISTICS order.

    The shares are those of symbols, capitals and marks, then, as in REPEATS,
    of repeated lines, words in repeated windows, and words equal to the one before.
    """
    words, chars, symbols, same_lines, repeated, upper, marks, lines, echoes = stats.astype(float).T
    words, chars, lines = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.column_stack((chars / words, symbols / words, upper / chars, marks / words, same_lines / lines, repeated / words, echoes / words))


@dataclass
class Forest:
    """Isolation trees in arrays: node i of a tree splits ``column`` at ``cut``; its children are 2i+1 and 2i+2.

    ``depth`` holds the path length of leaves, and ``threshold`` the score from which a row is unusual.
    """

    column: np.ndarray
    cut: np.ndarray
    depth: np.ndarray
    sample: int
    threshold: float = 1.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """2 ** -(mean path length / expected path length): near 1 for rows that few splits isolate."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for column, cut, depth in zip(self.column, self.cut, self.depth):
            node = np.zeros(len(x), np.int64)
            for _ in range(int(np.log2(len(cut) + 1)) - 1):
                inner = column[node] >= 0
                node = np.where(inner, 2 * node + 1 + (x[rows, column[node]] >= cut[node]), node)
            total += depth[node]
        return 2.0 ** -(total / len(self.cut) / expected_path(self.sample))


def expected_path(n: int) -> float:
    """Mean depth of an unsuccessful search in a random binary tree of n rows."""
    return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)


def grow_forest(x: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = 200, sample: int = 1024, seed: int = 7) -> Forest:
    """Trees over random subsamples of x, split at random places of the box from low to high.

    Splitting the whole box, not only the part that x fills, leaves rows far from x in parts that soon hold none of it.
    """
    rng = np.random.default_rng(seed)
    sample = min(sample, len(x))
    levels = max(1, int(np.ceil(np.log2(max(sample, 2)))))
    size = 2 ** (levels + 1) - 1
    column, cut, depth = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
    for t in range(trees):
        waiting = [(0, 0, x[rng.choice(len(x), sample, replace=False)], low, high)]
        while waiting:
            node, level, rows, low_, high_ = waiting.pop()
            if level == levels or len(rows) < 2 or not (high_ > low_).any():
                depth[t, node] = level + expected_path(len(rows))
                continue
            c = rng.choice(np.flatnonzero(high_ > low_))
            column[t, node] = c
            cut[t, node] = at = rng.uniform(low_[c], high_[c])
            right = rows[:, c] >= at
            waiting.append((2 * node + 1, level + 1, rows[~right], low_, np.where(np.arange(len(high_)) == c, at, high_)))
            waiting.append((2 * node + 2, level + 1, rows[right], np.where(np.arange(len(low_)) == c, at, low_), high_))
    return Forest(column, cut, depth, sample)


def _scores(forest: Forest) -> Column:
    @F.arrow_udf("double")
    def score(*stats: pa.Array) -> pa.Array:
        return pa.array(forest.score(features(np.column_stack([s.to_numpy(zero_copy_only=False) for s in stats]))))

    return score(*STATISTICS)


def fit_forest(stats: DataFrame, labels: DataFrame, sample_rows: int = 5000, most_lost: float = 0.002) -> Forest | None:
    """A forest on the good ones of at most ``sample_rows`` labelled documents, with its threshold from all labelled ones.

    The threshold is the lowest score (to three places) that rejects at most
    ``most_lost`` of the labelled good documents. None without good documents.
    """
    known = stats.filter(~base_failed()).join(
        labels.filter("doc_id is not null and quality is not null").select("doc_id", "quality").distinct(), "doc_id")
    some = known.orderBy(F.xxhash64("doc_id"), "quality", *STATISTICS).limit(sample_rows).select("quality", *STATISTICS)
    rows = np.array(some.collect(), np.int64).reshape(-1, 1 + len(STATISTICS))
    x, good = features(rows[:, 1:]), rows[:, 0] == 1
    if not good.any():
        return None
    low, high = x.min(axis=0), x.max(axis=0)
    low[REPEATS], high[REPEATS] = 0, 1  # labelled rows may show no repeats, others still can
    forest = grow_forest(x[good], low, high)
    counts = known.filter("quality = 1").groupBy(F.ceil(_scores(forest) * 1000).alias("s")).count().orderBy("s").collect()
    scores, n = np.array([(r.s, r["count"]) for r in counts]).T
    above = n[::-1].cumsum()[::-1] - n  # good documents with a higher score
    forest.threshold = float(scores[np.argmax(above <= most_lost * n.sum())]) / 1000
    return forest


def with_statistics(docs: DataFrame, forest: Forest | None = None) -> DataFrame:
    """``docs`` with the rule statistics of ``text`` as columns; null text has no words.

    A ``forest`` adds its ``forest_score`` in the same pass, so that a task needs one Python process, not two.
    """
    names = STATISTICS + ["forest_score"] * (forest is not None)

    @F.arrow_udf(RULES + ", forest_score double" * (forest is not None))
    def rules(texts: pa.Array) -> pa.Array:
        found = [rule_statistics(block) for _, block in blocks(utf8(texts))]
        table = np.concatenate(found) if found else np.zeros((0, len(STATISTICS)), np.int64)
        scores = [] if forest is None else [forest.score(features(table))]
        return pa.StructArray.from_arrays([pa.array(c) for c in [*table.T, *scores]], names)

    return docs.withColumn("__rules", rules("text")).withColumns({c: F.col("__rules")[c] for c in names}).drop("__rules")


def judge(stats: DataFrame, forest: Forest | None) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows with rule statistics; without a forest the fixed rules decide.

    A ``forest_score`` that the rows already have is used as it is.
    """
    judged = stats.withColumn("base_failed", base_failed())
    if forest is None:
        return judged.withColumn("kept", ~F.col("base_failed"))
    score = F.col("forest_score") if "forest_score" in stats.columns else _scores(forest)
    return judged.withColumn("kept", ~F.col("base_failed") & (score <= forest.threshold))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document.

    Rows with a null id are judged like others but never serve as labelled rows.
    """
    stats = keep(with_statistics(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text"), "rules")
    return judge(stats, fit_forest(stats, read_table(spark, data_dir, "labels"))).drop("n_upper", "n_marks", "n_lines", "n_echoes")


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns only."""
    text = docs.select("doc_id", "text")
    forest = fit_forest(keep(with_statistics(text).drop("text"), "rules"), labels)
    verdict = judge(with_statistics(docs.select(F.struct("*").alias("__doc"), "text"), forest), forest)
    return verdict.filter("kept").select("__doc.*")
