import pytest

from tests.sql_check import assert_same
from tierstream.plans import cards as C
from tierstream.plans import quality as Q
from tierstream.plans import sensors as S
from tierstream.plans import streams as ST
from tierstream.plans import transactions as T
from tierstream.plans import weights as W

TRANSACTION_JOBS = [
    (T.fraud_monitor_kpis, T.FRAUD_MONITOR_KPIS_SQL),
    (T.fraud_only_transactions, T.FRAUD_ONLY_TRANSACTIONS_SQL),
    (T.kpis_by_agency, T.KPIS_BY_AGENCY_SQL),
    (T.kpis_by_agency_day, T.KPIS_BY_AGENCY_DAY_SQL),
    (T.hourly_fraud_profile, T.HOURLY_FRAUD_PROFILE_SQL),
    (T.fraud_class_mix_by_agency, T.FRAUD_CLASS_MIX_BY_AGENCY_SQL),
    (T.risk_score_histogram, T.RISK_SCORE_HISTOGRAM_SQL),
    (T.top_agencies_by_blocked_amount, T.TOP_AGENCIES_BY_BLOCKED_AMOUNT_SQL),
    (T.fraud_counts_by_window, T.FRAUD_COUNTS_BY_WINDOW_SQL),
    (T.fraud_rate_sliding_windows, T.FRAUD_RATE_SLIDING_WINDOWS_SQL),
    (T.agency_burst_sessions, T.AGENCY_BURST_SESSIONS_SQL),
    (T.latest_rows_per_agency, T.LATEST_ROWS_PER_AGENCY_SQL),
    (T.fraud_monitor_latest_rows, T.FRAUD_MONITOR_LATEST_ROWS_SQL),
    (T.late_transactions, T.LATE_TRANSACTIONS_SQL),
    (T.transaction_id_collisions, T.TRANSACTION_ID_COLLISIONS_SQL),
    (T.amount_range_violations, T.AMOUNT_RANGE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("job,text", TRANSACTION_JOBS, ids=[j.__name__ for j, _ in TRANSACTION_JOBS])
def test_transaction_jobs_match_sql(spark, odd_dir, job, text):
    assert_same(job(spark, odd_dir), odd_dir, text)



OTHER_JOBS = [
    (S.misrouted_readings, S.MISROUTED_READINGS_SQL),
    (S.sensor_label_audit, S.SENSOR_LABEL_AUDIT_SQL),
    (S.sensor_range_violations, S.SENSOR_RANGE_VIOLATIONS_SQL),
    (S.anomaly_rate_by_node_hour, S.ANOMALY_RATE_BY_NODE_HOUR_SQL),
    (S.sensor_means_by_sensor, S.SENSOR_MEANS_BY_SENSOR_SQL),
    (S.fog_local_model_result, S.FOG_LOCAL_MODEL_SQL),
    (S.node_weight_trajectory, S.NODE_WEIGHT_TRAJECTORY_SQL),
    (S.federated_model_rounds, S.FEDERATED_MODEL_ROUNDS_SQL),
    (S.sensor_running_means, S.SENSOR_RUNNING_MEANS_SQL),
    (S.sensor_quality_report, S.SENSOR_QUALITY_REPORT_SQL),
    (W.cloud_global_model_result, W.CLOUD_GLOBAL_MODEL_SQL),
    (W.global_weight_deduplicated, W.GLOBAL_WEIGHT_DEDUPLICATED_SQL),
    (W.weight_replay_audit, W.WEIGHT_REPLAY_AUDIT_SQL),
    (W.weights_by_node, W.WEIGHTS_BY_NODE_SQL),
    (W.global_weight_by_round, W.GLOBAL_WEIGHT_BY_ROUND_SQL),
    (C.card_duplicate_records, C.CARD_DUPLICATE_RECORDS_SQL),
    (C.card_class_summary, C.CARD_CLASS_SUMMARY_SQL),
    (Q.offset_gaps, Q.OFFSET_GAPS_SQL),
    (Q.card_schema_share, Q.CARD_SCHEMA_SHARE_SQL),
    (Q.unknown_key_inventory, Q.UNKNOWN_KEY_INVENTORY_SQL),
    (Q.transaction_quality_report, Q.TRANSACTION_QUALITY_REPORT_SQL),
]

STREAM_JOBS = [
    (ST.dedupe_transaction_messages, ST.DEDUPE_TRANSACTION_MESSAGES_SQL),
    (ST.card_transaction_consumer, ST.CARD_TRANSACTION_CONSUMER_SQL),
    (ST.enriched_transaction_history, ST.ENRICHED_TRANSACTION_HISTORY_SQL),
    (ST.stream_latest_rows, ST.STREAM_LATEST_ROWS_SQL),
    (ST.upsert_transactions_by_id, ST.UPSERT_TRANSACTIONS_BY_ID_SQL),
    (ST.archive_feeds_by_day, ST.ARCHIVE_FEEDS_BY_DAY_SQL),
    (ST.land_sensor_readings, ST.LAND_SENSOR_READINGS_SQL),
    (ST.land_weight_messages, W.LAND_WEIGHT_MESSAGES_SQL),
    (ST.fog_local_model, S.FOG_LOCAL_MODEL_SQL),
    (ST.cloud_global_model, W.CLOUD_GLOBAL_MODEL_SQL),
    (ST.stream_local_means, S.STREAM_LOCAL_MEANS_SQL),
    (ST.stream_fraud_kpis, T.FRAUD_MONITOR_KPIS_SQL),
]


@pytest.mark.parametrize("job,text", OTHER_JOBS, ids=[j.__name__ for j, _ in OTHER_JOBS])
def test_other_jobs_match_sql(spark, odd_dir, job, text):
    assert_same(job(spark, odd_dir), odd_dir, text)


@pytest.mark.parametrize("job,text", STREAM_JOBS, ids=[j.__name__ for j, _ in STREAM_JOBS])
def test_stream_jobs_match_sql(spark, small_dir, job, text):
    assert_same(job(spark, small_dir), small_dir, text)
