"""Tests for approximate aggregates against exact results, and the duration model on a holdout."""

import math
import statistics
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from seqledger.jobs import laboratory_reports, object_reports
from seqledger.jobs.business_sql import CURRENT_RUNS_SQL
from seqledger.jobs.trial import CATCH_UP_TIME
from seqledger.reports.durations import PRIOR_SECONDS, DurationModel
from seqledger.storage.schema import Schema
from tests.comparing import run_sql
from tests.site import day, record, rows

EXAMPLES_SCHEMA = Schema("workflow_name, library_count bigint, actual_seconds double")


@pytest.fixture(params=["odd", "large"])
def source_dir(request, odd_dir, data_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_dir / "sf0.1")


def test_approx_object_counts_are_within_five_percent(spark, source_dir):
    query = """
        SELECT bucket, CAST(date_trunc('month', cdc_timestamp) AS DATE) AS change_month, count(*),
               count(DISTINCT object_key)
        FROM object_changes WHERE bucket <> '' AND object_key <> ''
        GROUP BY bucket, ROLLUP (change_month)"""
    exact_counts = {row[:2]: row[2:] for row in run_sql(source_dir, query)}
    estimates = object_reports.approx_object_cardinality(spark, source_dir).collect()
    assert len(estimates) == len(exact_counts)
    for bucket, month, change_count, estimate in estimates:
        exact_change_count, exact_object_count = exact_counts[bucket, month]
        assert change_count == exact_change_count
        assert abs(estimate - exact_object_count) <= max(0.05 * exact_object_count, 2)


def test_approx_size_quantiles_are_observed_values_within_rank_tolerance(
    spark, source_dir
):
    query = """
        SELECT bucket, storage_class, list(size_bytes ORDER BY size_bytes)
        FROM (SELECT DISTINCT * FROM object_changes)
        WHERE op = 'I' AND event_type = 'Created' AND size_bytes IS NOT NULL GROUP BY ALL"""
    sizes_by_group = {row[:2]: row[2] for row in run_sql(source_dir, query)}
    estimates = object_reports.approx_file_size_quantiles(spark, source_dir).collect()
    assert len(estimates) == len(sizes_by_group)
    for bucket, storage_class, count, *quantiles in estimates:
        sizes = sizes_by_group[bucket, storage_class]
        tolerance = 0.005 * count + 1
        assert count == len(sizes)
        assert quantiles == sorted(quantiles)
        for probability, size in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_duration_model_beats_median_baseline_on_holdout(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    query = f"""
        SELECT portal_run_id, workflow_name, epoch(run_end - run_start), run_start < '2025-02-15'
        FROM ({CURRENT_RUNS_SQL})
        WHERE is_deleted = 0 AND run_status = 'SUCCEEDED' AND run_end > run_start"""
    runs = run_sql(source_dir, query)
    training = [
        (name, seconds) for _, name, seconds, is_training in runs if is_training
    ]
    medians = {
        name: statistics.median(
            seconds for workflow, seconds in training if workflow == name
        )
        for name in dict(training)
    }
    scored = laboratory_reports.workflow_duration_model(spark, source_dir).collect()
    holdout = {
        run_id: seconds for run_id, _, seconds, is_training in runs if not is_training
    }
    assert {run.portal_run_id: run.actual_seconds for run in scored} == pytest.approx(
        holdout
    )

    def log_mae(predict) -> float:
        return statistics.mean(
            abs(math.log(predict(run) / run.actual_seconds)) for run in scored
        )

    assert log_mae(lambda r: r.predicted_seconds) < log_mae(
        lambda r: medians[r.workflow_name]
    )


def test_duration_model_is_robust_to_outliers(spark):
    examples = [("qc", 1, 100.0)] * 20 + [("qc", 2, 1e9), (None, 0, 5.0)]
    model = DurationModel.fit(EXAMPLES_SCHEMA.frame(spark, examples))
    test_rows = [("qc", 1, None), ("qc", 2, None), ("new", 9, None), (None, 0, None)]
    predictions = rows(
        model.predict(EXAMPLES_SCHEMA.frame(spark, test_rows)), "predicted_seconds"
    )
    assert all(100 <= round(prediction) < 110 for (prediction,) in predictions)


def test_duration_model_falls_back_to_prior_without_training_data(spark):
    model = DurationModel.fit(EXAMPLES_SCHEMA.frame(spark))
    predictions_df = model.predict(EXAMPLES_SCHEMA.frame(spark, [("qc", 3, None)]))
    assert rows(predictions_df, "predicted_seconds") == [
        (pytest.approx(PRIOR_SECONDS),)
    ]


def test_only_runs_far_exceeding_predicted_duration_are_overdue(spark, site):
    def make_run(name: str, op: str = "I", **hours_ago: int) -> list[dict]:
        times = {
            status: CATCH_UP_TIME - timedelta(hours=h)
            for status, h in hours_ago.items()
        }
        return [
            record("run", name, day(1), portal_run_id=name, definition_ref="d", op=op)
        ] + [
            record(
                "state",
                name + status,
                day(1),
                run_ref=name,
                status=status,
                state_timestamp=ts,
            )
            for status, ts in times.items()
        ]

    site.add(
        "workflow_changes",
        record("definition", "d", day(1), workflow_name="qc"),
        *make_run("usual", READY=50, SUCCEEDED=48),
        *make_run("failed", READY=50, FAILED=1),
        *make_run("stuck", READY=7),
        *make_run("slow", READY=5),
        *make_run("deleted", "D", READY=7),
        *make_run("never started", DRAFT=90),
        *make_run("mixed case", READY=50, Succeeded=48),
        *make_run("resolved", READY=50, FAILED=49, RESOLVED=48),
        *make_run("restarted and stuck", READY=50, FAILED=49, QUEUED=8, Running=7),
        *make_run("just restarted", READY=50, FAILED=49, RUNNING=1),
        *make_run("start recorded late", ABORTED=40, RUNNING=45),
        *make_run("untimed finish", READY=50),
        record(
            "state", "end", CATCH_UP_TIME, run_ref="untimed finish", status="SUCCEEDED"
        ),
    )
    columns = ("portal_run_id", "run_status", "elapsed_seconds", "predicted_seconds")
    overdue_df = laboratory_reports.overdue_workflow_runs(spark, str(site.source_dir))
    assert rows(overdue_df, *columns) == [
        ("restarted and stuck", "RUNNING", 8 * 3600, pytest.approx(2 * 3600)),
        ("stuck", "READY", 7 * 3600, pytest.approx(2 * 3600)),
    ]
    as_of = CATCH_UP_TIME - timedelta(hours=10)
    overdue_df = laboratory_reports.overdue_workflow_runs(
        spark, str(site.source_dir), at=as_of
    )
    assert rows(overdue_df, "portal_run_id") == [("failed",), ("untimed finish",)]
