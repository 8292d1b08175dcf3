import pytest

from ludex.plans import board_games as bg
from ludex.plans import game_graph as gg
from ludex.plans import learning as ln
from ludex.plans import learning_sql as sql
from tests.oracle import assert_same

CASES = [
    ("learn_position_values", ln.learn_position_values, sql.LEARN_POSITION_VALUES_SQL),
    ("merge_daily_state_values", ln.merge_daily_state_values, sql.MERGE_DAILY_STATE_VALUES_SQL),
    ("append_pattern_history", bg.append_pattern_history, sql.APPEND_PATTERN_HISTORY_SQL),
    ("greedy_policy", ln.greedy_policy, sql.GREEDY_POLICY_SQL),
    ("import_value_files", ln.import_value_files, sql.IMPORT_VALUE_FILES_SQL),
    ("graph_reachability", gg.graph_reachability, sql.GRAPH_REACHABILITY_SQL),
    ("solve_game_graph", gg.solve_game_graph, sql.SOLVE_GAME_GRAPH_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, job, query):
    assert_same(job(spark, sf01), sf01, query)


def test_principal_lines_sql(spark, sf01):
    assert_same(gg.principal_lines(spark, sf01), sf01, sql.PRINCIPAL_LINES_SQL)


def test_validate_sql(spark, sf01):
    assert_same(gg.validate_game_graph(spark, sf01), sf01, sql.VALIDATE_GAME_GRAPH_SQL)


@pytest.mark.parametrize("name,job,query", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_matches_reference_sql_on_odd_rows(spark, data_root, name, job, query):
    folder = f"{data_root}/odd"
    assert_same(job(spark, folder), folder, query)
