import pytest

from mercato.llm import filters


@pytest.mark.parametrize("places", [8, filters.PLACES])
def test_rows_among_keys(spark, monkeypatch, places):
    """Exact with a crowded bitmap too; repeated rows stay and missing keys match nothing."""
    monkeypatch.setattr(filters, "PLACES", places)
    rows = spark.createDataFrame([(i % 500 - 100, f"t{i}") for i in range(1000)] + [(None, "none")], "id long, text string")
    keys = spark.createDataFrame([(i,) for i in range(-90, 300, 7)] + [(None,), (9999,)], "id long")
    found = filters.among(rows, keys, "id")
    assert found.columns == rows.columns
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.join(keys, "id", "left_semi").select("id", "text").collect()))


def test_other_rows_are_dropped_before_the_join(spark):
    rows = spark.range(5000)
    keys = spark.createDataFrame([(i,) for i in range(0, 5000, 100)], "id long")
    assert 50 <= filters.likely(rows, keys, "id").count() <= 55
