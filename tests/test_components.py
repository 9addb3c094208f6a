from __future__ import annotations

from clinicframe.operators.components import connected_components


def test_long_chain_hub_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(1000, 1300)]
    hub = [(1, i) for i in range(2, 400)] + [(5, 5), (7, 6)]
    alone = [(5000, 5000), (None, 1), (9, None), (None, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain + hub + alone, "x long, y long"), "x", "y").collect()}
    assert found == {i: 1000 for i in range(1000, 1301)} | {i: 1 for i in range(1, 400)} | {5000: 5000}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "x string, y string"), "x", "y").count() == 0
