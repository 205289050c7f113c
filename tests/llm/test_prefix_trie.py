"""The prefix trie against brute force. All turns are made up."""

import hashlib
import random

import pytest

from tablelab.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def table(spark, talks):
    """Turns in mixed order, with other columns of names that the operator uses inside."""
    rows = [(c, i, role, text, 7, "x") for c, said in talks.items() for i, (role, text) in enumerate(said)]
    return spark.createDataFrame(random.Random(1).sample(rows, len(rows)), SCHEMA)


def brute(talks):
    members, ends = {}, {}
    for c in sorted(talks):
        said = [(role or "", text or "") for role, text in talks[c]]
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(c)
        ends.setdefault(tuple(said), []).append(str(c))
    children = {n: [] for n in members}
    for n in members:
        if n:
            children[n[:-1]].append(n)
    leaves, saved = {}, {}
    for n in sorted(members, key=len, reverse=True):
        leaves[n] = sum(leaves[c] for c in children[n]) or 1
        saved[n] = sum(saved[c] for c in children[n]) + (len(members[n]) - 1) * (len(n[-1][1]) if n else 0)
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n], saved[n],
                   hashlib.sha256(",".join(ends.get(n, [])).encode()).hexdigest()) for n in members)


def talks_of(rng, count, longest):
    """Conversations that branch off from earlier ones, copies included."""
    talks = {-5: [("user", "hi")]}
    for c in range(count):
        start = rng.choice(list(talks.values()))
        said = start[:rng.randint(0, len(start))] if rng.random() < 0.9 else start
        talks[c * 3] = said + [(rng.choice(["user", "bot", None]), rng.choice(["é", "ja", "", None, "no 😀"])) for _ in range(rng.randint(0, longest))]
    return talks


@pytest.mark.parametrize("height, longest", [(16, 4), (2, 12), (3, 9)])
def test_trie_matches_brute_force(spark, height, longest):
    talks = talks_of(random.Random(height), 120, longest)
    if height == 3:  # one conversation holds most of the turns
        talks[1000] = [("user", str(i % 5)) for i in range(300)]
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_trie(table(spark, talks), ids, height).fillna(-1, "parent_conv_id").collect()
    assert sorted(map(tuple, got)) == brute(talks)


def test_many_ends_in_one_node(spark):
    talks = {c: [("user", "same")] for c in range(0, 30_000, 3)}
    assert sorted(map(tuple, prefix_trie(table(spark, talks)).fillna(-1, "parent_conv_id").collect())) == brute(talks)


def test_nulls_and_empty_table(spark):
    assert prefix_trie(table(spark, {})).count() == 0
    rows = [(1, 5, "user", "later"), (1, None, "user", "first"), (2, 0, "user", "first"), (None, 0, "user", "first")]
    got = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.saved_tokens) for r in got) == [(1, 0, 2, 5), (1, 1, 2, 5), (1, 2, 1, 0)]
