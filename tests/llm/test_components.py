"""Connected components, and how many files they write on the way."""

from pathlib import Path

from ratelake.llm.components import connected_components


def test_files_follow_the_links(spark):
    """A chain, a star and a pair; a shuffle of many partitions must not leave a file for each of them."""
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(201, 200), (7, 7)]
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in settings}
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.rglob("part-*"))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 120)}, 200: 200, 201: 200}
    assert 0 < len(set(folder.rglob("part-*")) - before) < 40
