from learnlytics.llm import components


def test_short_chains_take_one_round(spark, monkeypatch):
    rounds, stored = [], components.stored
    monkeypatch.setattr(components, "stored", lambda links, name: rounds.append(name) or stored(links, name))
    links = spark.createDataFrame([(1, 2), (2, 3), (7, 5), (4, 4)], "a long, b long")
    assert dict(map(tuple, components.connected_components(links).collect())) == {1: 1, 2: 1, 3: 1, 5: 5, 7: 5}
    assert len(rounds) == 1
