import collections
import json

import pytest
from pyspark.sql import functions as F

from ludex.operators import graph as gr
from ludex.operators import replay as rp
from ludex.operators.episodes import merge_state_values, state_values, transitions
from ludex.operators.qlearning import q_learning
from ludex.operators.values import empty_value_files, greedy_policy, parse_value_files
from ludex.plans import game_graph as gg
from ludex.session import read_table


def _py_graph(spark, folder):
    nodes = {r.node: (r.maximize, r.terminal_value) for r in read_table(spark, folder, "graph_nodes").collect()}
    kids = collections.defaultdict(set)
    for e in read_table(spark, folder, "graph_edges").collect():
        kids[e.src].add((e.action, e.dst))
    return nodes, kids


def _py_values(nodes, kids):
    memo = {}

    def val(n):
        if n not in memo:
            mx, tv = nodes[n]
            if tv is not None:
                memo[n] = tv
            else:
                vals = [val(d) for _, d in kids[n]]
                memo[n] = max(vals) if mx else min(vals)
        return memo[n]

    for n in nodes:
        val(n)
    return memo


def test_solve_matches_recursive_minimax(spark, sf01):
    nodes, kids = _py_graph(spark, sf01)
    want = _py_values(nodes, kids)
    got = {r.node: (r.value, r.best_action) for r in gg.solve_game_graph(spark, sf01).collect()}
    assert {n: v for n, (v, _) in got.items()} == want
    for n, (v, best) in got.items():
        mx, tv = nodes[n]
        if mx and tv is None:
            expect = sorted(kids[n], key=lambda ad: (-want[ad[1]], ad[0]))[0][0]
            assert best == expect
        else:
            assert best is None


def test_reachability_matches_bfs(spark, sf01):
    nodes, kids = _py_graph(spark, sf01)
    has_parent = {d for v in kids.values() for _, d in v}
    depth = {n: 0 for n in nodes if n not in has_parent}
    frontier = list(depth)
    while frontier:
        nxt = []
        for n in frontier:
            for _, d in kids[n]:
                if d not in depth:
                    depth[d] = depth[n] + 1
                    nxt.append(d)
        frontier = nxt
    got = {r.node: r for r in gg.graph_reachability(spark, sf01).collect()}
    assert {n: r.depth for n, r in got.items() if r.depth is not None} == depth
    assert all(got[n].n_children == len({d for _, d in kids[n]}) for n in nodes)


def test_principal_lines_follow_minimax(spark, sf01):
    nodes, kids = _py_graph(spark, sf01)
    values = _py_values(nodes, kids)
    for r in gg.principal_lines(spark, sf01).collect():
        at = r.root
        for a in r.line:
            mx = nodes[at][0]
            best = sorted(kids[at], key=lambda ad: ((-1 if mx else 1) * values[ad[1]], ad[0]))[0]
            assert best[0] == a
            at = best[1]
        assert at == r.end_node and nodes[at][1] is not None and r.value == values[r.root]


def test_cycles_and_unvalued_leaves_fail(spark):
    nodes = spark.createDataFrame([("a", True, None), ("b", False, None), ("c", True, 10)], "node string, maximize boolean, terminal_value int")
    cyclic = spark.createDataFrame([("a", 0, "b"), ("b", 0, "a"), ("b", 1, "c")], "src string, action int, dst string")
    with pytest.raises(gr.GraphError):
        gr.backward_induction(nodes, cyclic)
    assert gr.validate(nodes, cyclic).first().has_cycle is True
    leafy = spark.createDataFrame([("a", 0, "b")], "src string, action int, dst string")
    with pytest.raises(gr.GraphError):
        gr.backward_induction(nodes, leafy)


def _serial_q(steps, prior, alpha=0.1, gamma=0.9):
    q = collections.defaultdict(dict)
    for s, a, v in prior:
        q[s][a] = v
    games = collections.defaultdict(list)
    for s in steps:
        games[(s.ended_at, s.game_id)].append(s)
    for key in sorted(games):
        for s in sorted(games[key], key=lambda x: x.ply):
            m = max(q[s.next_state].values()) if s.next_state is not None and q.get(s.next_state) else 0.0
            old = q[s.state].get(s.action, 0.0)
            q[s.state][s.action] = old + alpha * (s.reward + gamma * m - old)
    return {(s, a): v for s, d in q.items() for a, v in d.items()}


@pytest.mark.parametrize("key", ["after", "before"])
def test_q_learning_equals_serial_updates(spark, sf001, key):
    clicks = rp.classify_clicks(read_table(spark, sf001, "game_moves"))
    steps = transitions(clicks.filter("accepted"), rp.game_outcomes_from_clicks(clicks), key)
    prior_df = read_table(spark, sf001, "q_snapshots") if key == "after" else None
    prior = [(r.state, r.action, r.q) for r in prior_df.collect()] if prior_df is not None else []
    want = _serial_q(steps.collect(), prior)
    got = {(r.state, r.action): r.q for r in q_learning(steps, prior_df, keep_untouched=key == "after").collect()}
    assert set(got) == set(want)
    assert max(abs(got[k] - want[k]) for k in want) < 1e-12


def test_state_values_merge_law(spark, sf01):
    clicks = rp.classify_clicks(read_table(spark, sf01, "game_moves"))
    plies, outcomes = clicks.filter("accepted"), rp.game_outcomes_from_clicks(clicks)
    whole = {r.state: (round(r.value, 9), r["count"]) for r in state_values(plies, outcomes).collect()}
    a = state_values(plies, outcomes.filter(F.col("game_id") % 2 == 0))
    b = state_values(plies, outcomes.filter(F.col("game_id") % 2 == 1))
    merged = {r.state: (round(r.value, 9), r["count"]) for r in merge_state_values(a, b).collect()}
    assert merged == whole


def test_value_files(spark):
    # Made-up stored files: good, pretty-printed, corrupt, non-object, blank and missing.
    good = json.dumps({"X--O-----": {"value": 0.0, "count": 2}, "XX-OOO--X": {"value": 1, "count": "many"}})
    pretty = json.dumps({"X--O-----": {"value": -0.5, "count": 4}}, indent=2)
    files = spark.createDataFrame(
        [("a.json", good), ("b.json", pretty), ("c.json", "{oops"), ("d.json", "[1]"), ("e.json", ""), ("f.json", None)],
        "file_name string, body string",
    )
    rows = sorted((r.file_name, r.state, r.value, r["count"]) for r in parse_value_files(files).collect())
    assert rows == [("a.json", "X--O-----", 0.0, 2), ("a.json", "XX-OOO--X", 1.0, None), ("b.json", "X--O-----", -0.5, 4)]
    assert {r.file_name for r in empty_value_files(files).collect()} == {"c.json", "d.json", "e.json", "f.json"}


def test_greedy_policy(spark):
    positions = spark.createDataFrame([("X--------",), ("XX--O----",)], "state string")
    q = spark.createDataFrame([("X--------", 4, -0.2), ("X--------", 8, -0.1)], "state string, action int, q double")
    got = {r.state: r for r in greedy_policy(positions, q).collect()}
    assert got["X--------"].known and got["X--------"].best_cell == 1 and got["X--------"].q == 0.0
    again = {r.state: r.best_cell for r in greedy_policy(positions, q).collect()}
    assert not got["XX--O----"].known and again["XX--O----"] == got["XX--O----"].best_cell
    assert got["XX--O----"].best_cell in (2, 3, 5, 6, 7, 8)


def _full_graph(spark):
    """Every position of noughts and crosses with X to move first, as node and edge tables."""
    lines = [(0, 1, 2), (3, 4, 5), (6, 7, 8), (0, 3, 6), (1, 4, 7), (2, 5, 8), (0, 4, 8), (2, 4, 6)]

    def winner(b):
        for a, c, d in lines:
            if b[a] != "-" and b[a] == b[c] == b[d]:
                return b[a]
        return "draw" if "-" not in b else None

    nodes, edges, seen, todo = [], [], set(), ["-" * 9]
    while todo:
        b = todo.pop()
        if b in seen:
            continue
        seen.add(b)
        w = winner(b)
        mover = "X" if b.count("X") == b.count("O") else "O"
        nodes.append((b, mover == "O", {"O": 10, "X": -10, "draw": 0}.get(w) if w else None))
        if w:
            continue
        for i in range(9):
            if b[i] == "-":
                nb = b[:i] + mover + b[i + 1:]
                edges.append((b, i, nb))
                todo.append(nb)
    n = spark.createDataFrame(nodes, "node string, maximize boolean, terminal_value int")
    e = spark.createDataFrame(edges, "src string, action int, dst string")
    return n, e


def test_full_game_graph_and_learned_tie_breaks(spark):
    nodes, edges = _full_graph(spark)
    assert nodes.count() == 5478 and edges.count() == 16167
    values = gr.backward_induction(nodes, edges)
    assert values.filter(F.col("node") == "-" * 9).first().value == 0
    plain = {r.node: r.best_action for r in gr.best_moves(nodes, edges, values).collect()}
    assert plain["X--------"] == 4 and plain["XX--O----"] == 2 and plain["----X----"] == 0 and plain["XX-OO---X"] == 2
    learned = spark.createDataFrame([("--O-X----", 0.5)], "key string, learned double")
    assert {r.node: r.best_action for r in gr.best_moves(nodes, edges, values, learned).collect()}["----X----"] == 2
    learned = spark.createDataFrame([("-O--X----", 1.0)], "key string, learned double")
    assert {r.node: r.best_action for r in gr.best_moves(nodes, edges, values, learned).collect()}["----X----"] == 0


def test_value_json_round_trip(spark, scratch):
    from ludex.sources.stores import read_value_json, write_value_json

    values = spark.createDataFrame(
        [("X--O-----", 0.0, 2), ("XX-OOO--X", 1.0, 1), ("---------", -0.25, 40)], "state string, value double, count bigint"
    )
    write_value_json(values, f"{scratch}/json")
    back = parse_value_files(read_value_json(spark, f"{scratch}/json"))
    assert sorted((r.state, r.value, r["count"]) for r in back.collect()) == sorted(tuple(r) for r in values.collect())
