"""Physical plans: no Python evaluation in the hot path, no unpartitioned window over input rows."""

import re

import pytest

from tierstream.plans import quality as Q
from tierstream.plans import sensors as S
from tierstream.plans import transactions as T
from tierstream.plans import weights as W

JOBS = [
    T.fraud_monitor_kpis, T.kpis_by_agency, T.kpis_by_agency_day, T.hourly_fraud_profile, T.fraud_class_mix_by_agency,
    T.risk_score_histogram, T.fraud_counts_by_window, T.fraud_rate_sliding_windows, T.agency_burst_sessions,
    T.latest_rows_per_agency, T.transaction_id_collisions, T.approx_distinct_agencies_by_day,
    T.approx_amount_quantiles_by_agency, S.fog_local_model_result, S.sensor_running_means, S.node_weight_trajectory,
    S.anomaly_rate_by_node_hour, S.sensor_quality_report, W.weights_by_node, W.weight_replay_audit,
    Q.transaction_quality_report, Q.unknown_key_inventory, Q.offset_gaps,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_global_window(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # A window without a partition spec would pull every input row into one task.
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "windowspecdefinition(" in line
            spec = line.split("windowspecdefinition(", 1)[1]
            assert not spec.startswith(("specifiedwindowframe", "ts ", "round_date", "_bucket")), line


def test_only_the_name_normaliser_uses_python(spark, small_dir):
    assert "ArrowEvalPython" in _plan(Q.agency_name_variants(spark, small_dir))


FILTERED = [
    T.fraud_monitor_kpis, T.fraud_monitor_latest_rows, T.fraud_only_transactions, T.top_agencies_by_blocked_amount,
    T.late_transactions, T.amount_range_violations, S.misrouted_readings, S.sensor_label_audit,
]


@pytest.mark.parametrize("job", FILTERED, ids=[j.__name__ for j in FILTERED])
def test_messages_are_filtered_before_the_shuffle_with_one_parse(spark, small_dir, job):
    lines = _plan(job(spark, small_dir)).splitlines()
    parse = next(i for i, line in enumerate(lines) if "Generate explode" in line)
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert any("Filter" in line for line in lines[max(exchanges) : parse])
    # Outside the generator, only the rechecks of rare rows parse; they never read all fields.
    assert not any("from_json" in line and "transaction_id,LongType" in line for line in lines[:parse])
