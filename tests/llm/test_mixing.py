import pytest
from basketlens.llm.mixing import mix_to_weights, take_copies


def water_fill(sizes, weights, share, most):
    """Targets by the rule as stated: cap, share the excess by weight, repeat."""
    total, names = share * sum(sizes.values()), sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_ = {s: 0.0 for s in names}, set(names)
    while open_ and total > 1e-9:
        unit = total / sum(weight[s] for s in open_)
        total = 0.0
        for s in sorted(open_, key=str):
            target[s] += unit * weight[s]
            if target[s] > most * sizes[s]:
                total += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
    return target


@pytest.fixture(scope="module")
def rows():
    sources = ["a"] * 300 + ["b"] * 40 + ["é"] * 80 + [None] * 30 + ["empty"] * 3
    rows = [(i, s, 0 if s == "empty" else 1 + i * 37 % 211, "x") for i, s in enumerate(sources)]
    return rows + [rows[5], rows[5], (7, "a", None, "x"), (None, "b", 12, "y")]


def test_targets_and_totals(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, target string")
    found = mix_to_weights(docs).collect()
    assert len(found) == len(rows)
    sizes = {}
    for _, source, size, _ in rows:
        sizes[source] = sizes.get(source, 0) + (size or 0)
    expected = water_fill(sizes, (3, 1, 2), 1.5, 2)
    for source, size in sizes.items():
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(expected[source])
        assert abs(sum(r.size * r.copies for r in own) - expected[source]) <= 211
    assert all(0 <= r.copies <= 2 for r in found)
    again = mix_to_weights(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_levels_of_the_tree_and_copies(spark, rows, monkeypatch):
    monkeypatch.setattr("basketlens.llm.mixing.GROUP_ROWS", 7)
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int, target string")
    mix = mix_to_weights(docs)
    found = mix.collect()
    for source in ("a", "b", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 211
    taken = take_copies(docs, mix)
    assert taken.columns == docs.columns
    assert taken.count() == sum(r.copies for r in found)


def test_empty(spark):
    assert mix_to_weights(spark.createDataFrame([], "doc_id long, source string, size int")).count() == 0
