from ledgerloom.llm import components
from ledgerloom.llm.components import connected_components


def groups(df):
    found = {}
    for row in df.collect():
        found.setdefault(row.component, set()).add(row.node)
    assert all(name in nodes for name, nodes in found.items())
    return sorted(sorted(nodes) for nodes in found.values())


def test_long_chain_and_star_in_few_passes(spark, monkeypatch):
    written = []
    save = components.saved
    monkeypatch.setattr(components, "saved", lambda df, job: written.append(job) or save(df, job))
    chain = spark.range(999).selectExpr("id AS a", "id + 1 AS b")
    star = spark.range(2001, 2400).selectExpr("2000L AS a", "id AS b")
    assert groups(connected_components(chain.unionAll(star))) == [list(range(1000)), list(range(2000, 2400))]
    # Two tables per pass and the links at the start.
    assert len(written) <= 1 + 2 * 15


def test_odd_links(spark):
    links = [(1, 1), (2, None), (None, None), (5, 4), (4, 5), (4, 5)]
    assert groups(connected_components(spark.createDataFrame(links, "a long, b long"))) == [[4, 5]]
    assert groups(connected_components(spark.createDataFrame([], "a long, b long"))) == []
