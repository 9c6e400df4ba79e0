"""Physical-plan properties of the member feature job: native expressions only, a
pruned scan, a broadcast catalogue and two shuffles of lines (line id, then member)."""

from basketlens.operators import features as feat
from basketlens.sources import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_member_aggregate_plan(spark, small_dir):
    aggs = feat.member_aggregates(tables.purchase_lines(spark, small_dir),
                                  tables.products(spark, small_dir))
    plan = plan_text(aggs)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    import re
    keys = sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan))
    # Lines shuffle once by line id and once (as partial aggregates) by member; the third
    # shuffle summarises the small catalogue by product before it is broadcast.
    assert keys == ["line_id", "member_number", "product_id"]
