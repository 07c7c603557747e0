"""Predict workflow run durations to detect overdue runs.

Durations vary multiplicatively, so the model is fitted in log space::

    ln(seconds) = typical(workflow) + slope * (size - typical size(workflow))

where size is ln(1 + number of libraries). The typical values are medians and the slope is fitted
to clipped residuals, so predictions are robust to outliers such as runs that hung for a week.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.files import checkpointed
from seqledger.functions.sql import literal, is_in, struct
from seqledger.functions.times import seconds_between
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.picking import aggregate
from seqledger.sources.feeds import CHANGE_ORDER, STARTED_STATUSES

# Default prediction when there is no training data.
PRIOR_SECONDS = 3600.0
# Log residuals are clipped to this magnitude, which corresponds to a factor of e.
RESIDUAL_LIMIT = 1.0
# Shrinks the slope toward zero when few runs differ in size.
RIDGE_PENALTY = 2.0

_SIZE_FEATURE = "ln(1 + library_count)"


def get_runs_with_library_count(
    runs_df: DataFrame, run_libraries_df: DataFrame
) -> DataFrame:
    """Return the current state of each non-deleted run with its ``library_count``."""
    library_counts_df = aggregate(
        run_libraries_df, ["portal_run_id"], "count(*) AS library_count"
    )
    return (
        runs_df.where("is_deleted = 0")
        .select("portal_run_id", "workflow_name", "run_status", "run_start", "run_end")
        .join(library_counts_df, "portal_run_id", "left")
        .fillna({"library_count": 0})
    )


def get_successful_runs(runs_df: DataFrame) -> DataFrame:
    """Filter ``get_runs_with_library_count`` to successful runs and add ``actual_seconds``."""
    return runs_df.where("run_status = 'SUCCEEDED' AND run_end > run_start").selectExpr(
        "*",
        f"CAST({seconds_between('run_start', 'run_end')} AS double) AS actual_seconds",
    )


def get_in_progress_runs(states_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the runs in progress at ``as_of``, with their ``run_status`` and ``run_start``.

    States are ordered by event time, falling back to the CDC timestamp, and statuses are
    case-insensitive. A run is in progress if its latest state is active (waiting or running).
    ``run_start`` is the first active state after the last inactive one, so a restart resets it.
    """
    event_time = "coalesce(state_timestamp, cdc_timestamp)"
    events_df = states_df.where(
        f"greatest({event_time}, cdc_timestamp) <= {literal(as_of)}"
    ).selectExpr(
        "portal_run_id",
        "upper(status) AS status",
        f"{struct((f'{event_time} AS time', *CHANGE_ORDER))} AS moment",
    )
    is_active = is_in("status", STARTED_STATUSES)
    last_inactive_df = aggregate(
        events_df.where(f"NOT {is_active}"), ["portal_run_id"], "max(moment) AS halt"
    )
    active_df = events_df.where(is_active).join(
        prepare_for_skew_join(last_inactive_df), "portal_run_id", "left"
    )
    return aggregate(
        active_df.where("halt IS NULL OR moment > halt"),
        ["portal_run_id"],
        "max_by(status, moment) AS run_status",
        "min(moment.time) AS run_start",
    )


def find_overdue_runs(
    runs_df: DataFrame, states_df: DataFrame, as_of: datetime, overdue_factor: float
) -> DataFrame:
    """Return in-progress runs that exceed ``overdue_factor`` times their predicted duration."""
    elapsed_sql = f"CAST({seconds_between('run_start', literal(as_of))} AS double) AS elapsed_seconds"
    features_df = runs_df.select("portal_run_id", "workflow_name", "library_count")
    in_progress_df = features_df.join(
        get_in_progress_runs(states_df, as_of), "portal_run_id"
    ).selectExpr("*", elapsed_sql)
    training_df = get_successful_runs(runs_df).where(f"run_end <= {literal(as_of)}")
    predictions_df = DurationModel.fit(training_df).predict(in_progress_df)
    return predictions_df.where(
        f"elapsed_seconds > {overdue_factor} * predicted_seconds"
    )


@dataclass(frozen=True)
class DurationModel:
    """A model with per-workflow medians, a shared slope and a fallback for unseen workflows."""

    workflows: DataFrame
    slope: float
    fallback: float

    @classmethod
    def fit(cls, training_df: DataFrame) -> DurationModel:
        """Fit the model to the output of ``get_successful_runs``."""
        median_sql = "approx_percentile(ln(actual_seconds), 0.5)"
        medians_df = aggregate(
            training_df,
            ["workflow_name"],
            f"{median_sql} AS typical",
            f"approx_percentile({_SIZE_FEATURE}, 0.5) AS typical_size",
        )
        medians_df = checkpointed(medians_df)
        centered_size = f"({_SIZE_FEATURE} - typical_size)"
        clipped_residual = f"greatest(-{RESIDUAL_LIMIT}, least({RESIDUAL_LIMIT}, ln(actual_seconds) - typical))"
        slope, fallback = (
            training_df.join(medians_df, "workflow_name", "left")
            .selectExpr(
                f"sum({centered_size} * {clipped_residual}) / (sum(pow({centered_size}, 2)) + {RIDGE_PENALTY})",
                median_sql,
            )
            .first()
        )
        if fallback is None:
            fallback = math.log(PRIOR_SECONDS)
        return cls(medians_df, slope or 0.0, fallback)

    def predict(self, runs_df: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to rows with a ``workflow_name`` and a ``library_count``."""
        log_prediction = F.col("typical") + self.slope * F.expr(
            f"{_SIZE_FEATURE} - typical_size"
        )
        return (
            runs_df.join(self.workflows, "workflow_name", "left")
            .withColumn(
                "predicted_seconds",
                F.exp(F.coalesce(log_prediction, F.lit(self.fallback))),
            )
            .drop("typical", "typical_size")
        )
