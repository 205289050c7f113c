"""Finding credentials in texts, by fixed patterns and by formats learned from them.

The fixed patterns give labelled credentials. Each kind's credentials form a
prefix tree whose states are merged while their continuations are
statistically compatible (a Hoeffding test), which leaves a small
probabilistic automaton for the kind's format. Every other string that could
be a credential is then scored by all automata and reported when it is about
as likely as the credentials that the automaton was learned from.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.llm.tables import keep
from tablelab.sources.tables import read_table

KINDS = ["assign", "access", "hex", "format"]
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])").match
SPAN = "array<struct<kind: string, start: long, end: long, value: string>>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))


def fixed_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, credential) of every match of the fixed patterns."""
    found = [("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def candidates(text: str, known: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Strings of 12 or more credential characters, with letters and digits, that no fixed span covers whole."""
    return [("format", *m.span(), m[0]) for m in _CANDIDATE.finditer(text)
            if _MIXED(m[0]) and not any(s[1] <= m.start() and m.end() <= s[2] for s in known)]


class FormatAutomaton:
    """A probabilistic automaton merged from the prefix tree of some strings."""

    def __init__(self, strings: Iterable[str], alpha: float = 0.01):
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.edges: list[dict[str, list[int]]] = [{}]  # symbol: [target, strings]
        self.total, self.ends = [0], [0]
        strings = sorted(strings)
        for s in strings:
            state = 0
            self.total[0] += 1
            for symbol in s:
                edge = self.edges[state].setdefault(symbol, [len(self.edges), 0])
                if edge[0] == len(self.edges):
                    self.edges.append({})
                    self.total.append(0)
                    self.ends.append(0)
                edge[1] += 1
                state = edge[0]
                self.total[state] += 1
            self.ends[state] += 1
        self._merge_states()
        scores = sorted(map(self.score, strings))
        self.threshold = scores[len(scores) // 100] if scores else math.inf

    def _merge_states(self) -> None:
        settled, at = [0], 0
        while at < len(settled):
            for symbol, edge in sorted(self.edges[settled[at]].items()):
                if edge[0] not in settled:
                    same = next((s for s in settled if self._compatible(s, edge[0])), None)
                    if same is None:
                        settled.append(edge[0])
                    else:
                        state, edge[0] = edge[0], same
                        self._fold(same, state)
            # folding can give settled states new successors, so they are looked at again
            at = at + 1 if all(e[0] in settled for e in self.edges[settled[at]].values()) else at
            if at == len(settled):
                at = next((i for i, s in enumerate(settled) if any(e[0] not in settled for e in self.edges[s].values())), at)

    def _compatible(self, a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.total[a], self.total[b]
            bound = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > bound:
                return False
            for symbol in self.edges[a].keys() | self.edges[b].keys():
                x, y = self.edges[a].get(symbol), self.edges[b].get(symbol)
                if abs((x[1] if x else 0) / n - (y[1] if y else 0) / m) > bound:
                    return False
                if x and y and x[0] != a:
                    pairs.append((x[0], y[0]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the counts of the tree below b to the states that a leads to."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.total[a] += self.total[b]
            self.ends[a] += self.ends[b]
            for symbol, (target, n) in self.edges[b].items():
                if symbol in self.edges[a]:
                    self.edges[a][symbol][1] += n
                    pairs.append((self.edges[a][symbol][0], target))
                else:
                    self.edges[a][symbol] = [target, n]

    def score(self, s: str) -> float:
        """Mean log-likelihood of the string's symbols and its end; unseen symbols count as half a string."""
        state, total = 0, 0.0
        for symbol in s:
            edge = self.edges[state].get(symbol)
            total += math.log((edge[1] if edge else 0.5) / (self.total[state] + 1))
            state = edge[0] if edge else 0
        return (total + math.log((self.ends[state] + 0.5) / (self.total[state] + 1))) / (len(s) + 1)


def learn_formats(found: DataFrame, sample_rows: int = 2000) -> list[FormatAutomaton]:
    """An automaton per kind, from at most ``sample_rows`` distinct credentials of each (lowest hashes first).

    Kinds with fewer than 20 distinct credentials say too little about a format and are left out.
    """
    known = found.select(F.explode("fixed").alias("s")).select("s.kind", "s.value").distinct()
    samples = [known.filter(F.col("kind") == k).orderBy(F.xxhash64("value"), "value").limit(sample_rows) for k in KINDS[:3]]
    values: dict[str, list[str]] = {k: [] for k in KINDS[:3]}
    for row in samples[0].unionByName(samples[1]).unionByName(samples[2]).collect():
        values[row.kind].append(row.value)
    return [FormatAutomaton(v) for v in values.values() if len(v) >= 20]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the spans of credentials in ``text``, one row per input row.

    ``fixed`` and ``learned`` list the spans of the fixed patterns and of the
    learned formats as (kind, start, end, value) in code points. Null text
    counts as empty; other columns are left out.
    """
    def find(texts: pa.Array) -> pa.Array:
        fixed = [fixed_spans(t or "") for t in texts.to_pylist()]
        other = [candidates(t or "", known) for t, known in zip(texts.to_pylist(), fixed)]
        return pa.StructArray.from_arrays([_spans(fixed), _spans(other)], ["fixed", "other"])

    found = docs.select("doc_id", F.arrow_udf(find, f"fixed {SPAN}, other {SPAN}")("text").alias("s"))
    found = keep(found.select("doc_id", "s.fixed", "s.other"), "secrets")
    formats = learn_formats(found)

    def likely(spans: pa.Array) -> pa.Array:
        return _spans([[(s["kind"], s["start"], s["end"], s["value"]) for s in row
                        if any(f.score(s["value"]) >= f.threshold for f in formats)] for row in spans.to_pylist()])

    return found.select("doc_id", "fixed", F.arrow_udf(likely, SPAN)("other").alias("learned"))


def _spans(rows: list[list[tuple[str, int, int, str]]]) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end", "value"), s)) for s in row] for row in rows], _SPAN)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the credentials in every whole document."""
    def digest(fixed: pa.Array, learned: pa.Array) -> pa.Array:
        out = []
        for known, more in zip(fixed.to_pylist(), learned.to_pylist()):
            line = ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in known)
            every = sorted(known + more, key=lambda s: (s["start"], KINDS.index(s["kind"])))
            kinds = [s["kind"] for s in known]
            out.append({"base_sha256": hashlib.sha256(line.encode()).hexdigest(),
                        "spans": ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in every),
                        **{f"n_{k}": kinds.count(k) for k in KINDS[:3]}})
        return pa.array(out, pa.struct([*((f"n_{k}", pa.int64()) for k in KINDS[:3]),
                                        ("base_sha256", pa.string()), ("spans", pa.string())]))

    ddl = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.arrow_udf(digest, ddl)("fixed", "learned").alias("d")).select("doc_id", "d.*")
