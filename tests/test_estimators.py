import numpy as np
import pyarrow as pa
import pytest

from tabprep.models.estimators import Forest
from tests.odd_tables import tree_nodes

ROWS = np.array([[0.5, 9.0, 0.0], [0.6, -7.0, 0.0], [np.inf, -6.9, 0.0]])


def make_forest(node=0, **overrides):
    nodes = tree_nodes()
    nodes[node].update(overrides)
    return Forest.from_nodes(pa.Table.from_pylist(nodes))


def test_value_at_threshold_takes_left_branch_before_and_after_renumbering():
    expected = [[0.5, 0.5], [0.125, 0.875], [0.625, 0.375]]
    assert make_forest().decide(ROWS).tolist() == expected
    assert Forest.from_nodes(make_forest().to_nodes()).decide(ROWS).tolist() == expected


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"left_node": 99}, "lacks a node"),
        ({"node": 2, "left_node": 0}, "cycle"),
        ({"node_no": 9}, "one root"),
        ({"feature_index": 3}, "does not have"),
    ],
)
def test_rejects_malformed_trees(changes, message):
    with pytest.raises(ValueError, match=message):
        make_forest(**changes).decide(ROWS)
