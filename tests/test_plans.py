"""Physical plan shape: one parse per message, one shuffle for the batch job, pushdown and pruning."""

from __future__ import annotations

import re

from helpers import data_folder

from tidemark.plans import current_state, state_reports, topic_reports


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_job_has_one_shuffle_a_broadcast_join_and_no_python(spark):
    plan = _executed_plan(current_state.topic_enriched(spark, data_folder("sf0.01")))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(shuffles) == 1 and shuffles[0].startswith("user_id")
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("from_json(") == 1


def test_scan_reads_only_needed_columns(spark):
    plan = _executed_plan(current_state.topic_enriched(spark, data_folder("sf0.01")))
    read_schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert "struct<msg_offset:bigint,value:string>" in read_schemas


def test_event_time_bound_is_a_pushed_filter_before_the_shuffle(spark):
    plan = _executed_plan(state_reports.point_in_time_snapshot(spark, data_folder("sf0.01")))
    exchange = plan.index("Exchange hashpartitioning(user_id")
    bound = plan.index("<= 1773619200000")
    assert bound > exchange  # printed below the exchange, so evaluated before it


def test_routing_parses_each_message_once(spark):
    plan = _executed_plan(topic_reports.routed_messages(spark, data_folder("sf0.01")))
    assert plan.count("from_json(") == 1
