import numpy as np
import pytest
from plantline.llm.graphs import connected_components


def plain_components(edges):
    part = {n: n for edge in edges for n in edge}
    for a, b in edges:
        low, high = sorted((part[a], part[b]))
        part = {n: low if p == high else p for n, p in part.items()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    return {n: p for n, p in part.items() if n in linked and n != p}


def made_up_graphs():
    rng = np.random.default_rng(5)
    path = rng.permutation(400).tolist()
    yield "long path", list(zip(path, path[1:]))
    yield "star", [(7, n) for n in range(300) if n != 7]
    yield "sparse", rng.integers(-300, 300, (260, 2)).tolist()
    yield "loops and repeats", [(1, 1), (2, 3), (3, 2), (2, 3), (5, 4)]
    yield "empty", []


@pytest.mark.parametrize("name,edges", list(made_up_graphs()))
def test_components_equal_plain_ones(spark, name, edges):
    table = spark.createDataFrame([tuple(e) for e in edges], "a long, b long").repartition(5)
    got = [tuple(r) for r in connected_components(table).collect()]
    assert len(got) == len(set(got))
    assert dict(got) == plain_components(edges)
