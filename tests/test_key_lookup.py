"""Looking up requested keys in a table."""

from __future__ import annotations

from mercato.operators.changes import has_key


def test_only_requested_keys_of_the_parent_are_kept(spark, capsys):
    asked = spark.createDataFrame([(1, 5), (2, None), (3, 9)], "seq long, order_id long")
    orders = spark.createDataFrame([(5,), (5,), (6,), (None,)], "order_id long")
    found = has_key(asked, orders, "order_id")
    assert {(r.seq, r._found) for r in found.collect()} == {(1, True), (2, False), (3, False)}
    found.explain()
    assert "LeftSemi" in capsys.readouterr().out
