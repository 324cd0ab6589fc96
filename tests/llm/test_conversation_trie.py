"""The trie against a count of every beginning."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from perkspark.llm import conversation_trie as T


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, kids = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                kids[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    out = set()
    for node, ids in members.items():
        below = [n for n in members if n[:len(node)] == node]
        ended = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        out.add((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(kids[node]),
                 sum(not kids[n] for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                 sha256(ended.encode()).hexdigest()))
    return out


def made_up(seed: int, n: int, most: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats; many go on from a piece of an earlier one."""
    rnd, out = random.Random(seed), {}
    for c in rnd.sample(range(10 * n), n):
        base = list(rnd.choice(list(out.values()))) if out and rnd.random() < 0.8 else []
        turns = base[:rnd.randrange(len(base) + 1)]
        turns += [(rnd.choice("ua"), rnd.choice(["", "é", "yes", "no", "go on"])) for _ in range(rnd.randrange(most))]
        out[c] = turns
    return out


def frames(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return (spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string"),
            spark.createDataFrame([(c,) for c in conversations], "conv_id long"))


def rows_of(df):
    got = list(map(tuple, df.collect()))
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("largest,batch", [(20_000, 5_000), (6, 3), (1, 1)])
def test_equals_a_count_of_every_beginning(spark, monkeypatch, largest, batch):
    monkeypatch.setattr(T, "LARGEST", largest)
    monkeypatch.setattr(T, "BATCH", batch)
    for seed, most in ((1, 4), (2, 25)):
        conversations = made_up(seed, 60, most)
        conversations[-5] = []
        assert rows_of(T.conversation_trie(*frames(spark, conversations))) == plain_trie(conversations)


def test_search_finds_every_exit():
    rnd = random.Random(4)
    for _ in range(300):
        trie, known = T.ZFastTrie(), set()
        for _ in range(rnd.randrange(1, 15)):
            text, path = "", []
            for _ in range(rnd.randrange(1, 20)):
                text += rnd.choice("ab" if rnd.random() < 0.2 else "a")
                path.append(text.encode())
            if text in known:
                continue
            known.add(text)
            end = trie.insert(path, [1] * len(path), 0)
            assert end.depth == len(path) and end.path[end.depth - 1] == path[-1]
        assert {r[0].decode() for r in trie.rows()} == {t[:i] for t in known for i in range(1, len(t) + 1)}


def test_odd_rows(spark):
    rows = [(3, 1, "user", "b"), (3, None, None, None), (3, 1, "user", "b"), (None, 1, "user", "lost"), (4, None, "", ""), (4, 0, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {3: [("", ""), ("user", "b"), ("user", "b")], 4: [("", ""), ("user", "b")]}
    assert rows_of(T.conversation_trie(turns)) == plain_trie(want)
    assert T.conversation_trie(turns.limit(0)).isEmpty()
    long = spark.range(3).select(F.col("id").alias("conv_id"), F.explode(F.sequence(F.lit(1), F.lit(3000))).alias("turn"),
                                 F.lit("user").alias("role"), F.lit("again").alias("text"))
    assert T.conversation_trie(long).count() == 3001
