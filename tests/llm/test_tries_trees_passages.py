"""Conversation tries, hash trees and repeated passages against direct computation on made-up rows."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.llm import list_ranking, passages, turn_trie
from ludex.llm.hash_tree import address, folded, prove, record_digest
from ludex.llm.queries import repeated_passages


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def test_ranks_of_a_long_list(spark):
    order = list(range(2_000))
    random.Random(3).shuffle(order)
    rows = list(zip(order, [*order[1:], None]))
    links = spark.createDataFrame(rows, "id long, next long").repartition(5)
    for at_once in (50, 5_000):
        assert {r.id: r.rank for r in list_ranking.ranks(links, at_once).collect()} == {x: i for i, x in enumerate(order)}
    assert list_ranking.ranks(links.limit(0)).count() == 0


TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


def direct_trie(conversations):
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def total(node):
        below = [total(k) for k in children[node]]
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = sum(b[0] for b in below) or int(not below), own + sum(b[1] for b in below)
        return totals[node]

    total(())
    ends = lambda node: digest(",".join(str(c) for c in sorted(members[node]) if conversations[c] == node))
    return {
        (min(m), len(node)): (min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node], ends(node))
        for node, m in members.items()
    }


def test_trie(spark, monkeypatch):
    for name in ("SIBLINGS_PER_PIECE", "IDS_PER_PIECE", "ARCS_PER_PIECE", "TURNS_PER_PIECE"):
        monkeypatch.setattr(turn_trie, name, 3)
    draw = random.Random(4)
    talk = {c: tuple((draw.choice(["user", ""]), draw.choice(["a", "bé", ""])) for _ in range(draw.randrange(1, 6))) for c in range(-5, 60)}
    talk[100] = talk[101] = (("user", "x"),) * 20
    rows = [(c, None if t == 0 else t * 2, role or None, text or None, "clash", "clash") for c, turns in talk.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "no conversation", "clash", "clash"))
    turns = spark.createDataFrame(rows, TURNS).repartition(4)
    result = lambda df: {tuple(r)[:2]: tuple(r)[2:] for r in df.collect()}
    assert result(turn_trie.prefix_trie(turns)) == direct_trie(talk)
    silent = spark.createDataFrame([(7,), (500,), (501,), (None,)], "conv_id long")
    assert result(turn_trie.prefix_trie(turns, silent)) == direct_trie(talk | {500: (), 501: ()})
    assert turn_trie.prefix_trie(turns.limit(0)).count() == 0
    assert result(turn_trie.prefix_trie(turns.limit(0), silent)) == direct_trie({7: (), 500: (), 501: ()})


def test_address_follows_the_recursive_layout():
    def layout(levels, root=(0, 0)):
        if levels == 1:
            return [root]
        upper = layout(levels // 2, root)
        below = levels // 2
        lower = [layout(levels - below, (root[0] + below, (root[1] << below) + i)) for i in range(1 << below)]
        return upper + [node for tree in lower for node in tree]

    for levels in range(1, 10):
        for place, (depth, index) in enumerate(layout(levels)):
            assert address(depth, np.array([index]), levels)[0] == place


def direct_tree(leaves):
    """Root and the siblings of each leaf as (left, right)."""
    proofs, level = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(level) > 1:
        runs = [level[i : i + 2] for i in range(0, len(level), 2)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                step = ("", "") if len(run) == 1 else ("", run[1][0]) if k == 0 else (run[0][0], "")
                for leaf in below:
                    proofs[leaf].append(step)
        level = [(digest(*(d for d, _ in run)), [x for _, below in run for x in below]) for run in runs]
    return level[0][0], proofs


@pytest.mark.parametrize("levels", [2, 12])
def test_proofs(spark, levels):
    draw = random.Random(5)
    rows = [(draw.choice([None, "", "a", "a", "a", "é"]), draw.choice([None, *range(50)]), digest(str(i % 60)), "x", "clash") for i in range(90)]
    rows += [("only", 5, digest("one"), None, "clash"), *rows[:3]]
    table = spark.createDataFrame(rows, "part string, doc_id long, digest string, note string, root string").repartition(4)
    parts = sorted({r[0] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    of_part = [sorted((r for r in rows if r[0] == p), key=lambda r: ((r[1] is not None, r[1] or 0), r[2])) for p in parts]
    trees = [direct_tree([r[2] for r in mine]) for mine in of_part]
    root, tops = direct_tree([t[0] for t in trees])
    want = [(*r[:4], t[0], root, tuple(proof + top)) for mine, t, top in zip(of_part, trees, tops) for r, proof in zip(mine, t[1])]
    got = prove(table, levels=levels).withColumn("good", folded("digest", "proof") == F.col("root")).withColumn("bad", folded(F.lit("0"), "proof") == F.col("root")).collect()
    assert all(r.good and not r.bad for r in got)
    got = [(r.part, r.doc_id, r.digest, r.note, r.subroot, r.root, tuple(tuple(s) for s in r.proof)) for r in got]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert prove(table.limit(0), levels=levels).count() == 0


def test_record_digest(spark):
    row = spark.createDataFrame([(7, None, "é", "")], "a long, b string, c string, d string").select(record_digest("a", "b", F.col("c"), "d")).first()
    assert row[0] == digest("1:7", "-", "2:é", "0:")


def test_cover_has_every_distance():
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    word = lambda: draw.choice(["a", "b", "É", "a\0", "x.", "longer"]) + str(draw.randrange(30))
    passage = [word() for _ in range(140)]
    rows = []
    for i in range(40):
        begin, size = draw.randrange(60), draw.choice([49, 50, 51, 80])
        rows.append((i * 3 - 9, " ".join([*(word() for _ in range(draw.randrange(70))), *passage[begin : begin + size], *(word() for _ in range(9))])))
    repeats = "same " * 400
    odd = [None, "", " \t\v\f\r\n", "one", repeats, repeats, " ".join(passage), " ".join(passage), "\n".join(passage), "x" * 200_000]
    return rows + [(1_000 + i, t) for i, t in enumerate(odd)] + [(1_006, " ".join(passage)), (None, " ".join(passage))]


def direct_removal(rows, window=50):
    order = lambda i: 2**63 if i is None else i
    first = defaultdict(lambda: 2**64)
    split = [(order(i), (t or "").encode().split()) for i, t in rows]
    runs = lambda words: [tuple(words[k : k + window]) for k in range(len(words) - window + 1)]
    for i, words in split:
        for run in runs(words):
            first[run] = min(first[run], i)
    out = []
    for (doc, _), (i, words) in zip(rows, split):
        keep = [True] * len(words)
        for k, run in enumerate(runs(words)):
            if first[run] < i:
                keep[k : k + window] = [False] * window
        out.append((doc, len(words), len(words) - sum(keep), b" ".join(w for w, k in zip(words, keep) if k).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("group_bytes", [3_000, 8 << 20])
def test_repeated_passages(spark, texts, monkeypatch, group_bytes):
    monkeypatch.setattr(passages, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(passages, "SHARD_BYTES", group_bytes * 4)
    table = spark.createDataFrame([(*r, "clash") for r in texts], "doc_id long, text string, group string").repartition(5)
    got = passages.without_repeats(table).collect()
    assert sorted((tuple(r) for r in got), key=str) == direct_removal(texts)
    assert passages.without_repeats(table.limit(0)).count() == 0
    with pytest.raises(ValueError):
        passages.without_repeats(table, window=30)


def test_repeated_passages_of_a_folder(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    want = {r[0]: (*r[1:3], digest(r[3])) for r in direct_removal(rows)}
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeated_passages(spark, sf001).collect()} == want
