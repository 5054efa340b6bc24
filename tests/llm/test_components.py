"""Connected components: small graphs in one task, large ones in rounds, with the same result."""

from __future__ import annotations

import pytest

from hourcast.llm import components

EDGES = [(1, 2), (2, 3), (3, 4), (9, 8), (8, 7), (5, 5), (None, 1), (6, None), (4, 1), (7, 9)]
EXPECTED = {1: 1, 2: 1, 3: 1, 4: 1, 7: 7, 8: 7, 9: 7}


@pytest.mark.parametrize("few", [0, 3, 100])
@pytest.mark.parametrize("kind", ["long", "string"])
def test_components_of_small_and_large_graphs(spark, monkeypatch, few, kind):
    monkeypatch.setattr(components, "EDGES_PER_TASK", few)
    monkeypatch.setattr(components, "STRING_EDGES_PER_TASK", few)
    edges = spark.createDataFrame(EDGES, "src long, dst long").selectExpr(f"cast(src as {kind}) src", f"cast(dst as {kind}) dst")
    found = components.connected_components(edges)
    assert [t for _, t in found.dtypes] == [kind.replace("long", "bigint")] * 2
    assert sorted((int(r.node), int(r.component)) for r in found.collect()) == sorted(EXPECTED.items())
    assert components.connected_components(edges.limit(0)).count() == 0


def test_small_graphs_need_no_rounds(spark, monkeypatch):
    monkeypatch.setattr(components, "_round", lambda edges: pytest.fail("a small graph costs the driver a round of jobs"))
    path = spark.range(1, 500).selectExpr("id as src", "id - 1 as dst")
    assert {r.component for r in components.connected_components(path).collect()} == {0}
