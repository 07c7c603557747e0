"""Run history reports: status periods, state transitions and point-in-time sample lookups."""

from pyspark.sql import DataFrame

from seqledger.business.periods import get_first_observations
from seqledger.functions.times import END_OF_TIME, period_end_columns, seconds_between
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.picking import aggregate, get_max_row_per_key
from seqledger.operators.timeline import Timeline
from seqledger.sources.feeds import CHANGE_ORDER, filter_source_table


def compute_status_periods(sequencing_feed: DataFrame) -> DataFrame:
    """Group each run's consecutive same-status changes into periods. Deletes get status DELETED."""
    sequences = filter_source_table(sequencing_feed, "sequence").where(
        "instrument_run_id <> ''"
    )
    changes = sequences.selectExpr(
        "instrument_run_id", *CHANGE_ORDER, "IF(op = 'D', 'DELETED', status) AS status"
    ).distinct()
    timeline = (
        Timeline.of(changes, ["instrument_run_id"], CHANGE_ORDER)
        .following("struct(status, cdc_timestamp)", "successor")
        .count_before("status IS DISTINCT FROM successor.status", "ended_periods")
    )
    is_open = "bool_or(successor IS NULL)"
    return aggregate(
        timeline.rows,
        [
            "instrument_run_id",
            "CAST(ended_periods + 1 AS int) AS period_number",
            "status",
        ],
        "count(*) AS change_count",
        "min(cdc_timestamp) AS effective_from",
        *period_end_columns(is_open, "max(successor.cdc_timestamp)"),
    )


def summarize_state_transitions(workflow_feed: DataFrame) -> DataFrame:
    """Summarize the frequency and duration of workflow run status transitions."""
    records = filter_source_table(workflow_feed, "state").select(
        "record_id", "op", "run_ref", "status", "state_timestamp", *CHANGE_ORDER
    )
    states = (
        get_max_row_per_key(records, ["record_id"], CHANGE_ORDER)
        .where("op <> 'D'")
        .selectExpr(
            "run_ref", "state_timestamp", "change_seq", "upper(status) AS status"
        )
        .dropna()
    )
    timeline = Timeline.of(states, ["run_ref"], ["state_timestamp", "change_seq"])
    transitions = timeline.following(
        "struct(status, state_timestamp)", "successor"
    ).rows
    duration_seconds = seconds_between("state_timestamp", "successor.state_timestamp")
    return aggregate(
        transitions.where("successor IS NOT NULL"),
        ["status AS from_status", "successor.status AS to_status"],
        "count(*) AS transitions",
        "count(DISTINCT run_ref) AS run_count",
        f"CAST(sum({duration_seconds}) AS double) / count(*) AS mean_seconds",
        f"CAST(max({duration_seconds}) AS double) AS max_seconds",
    )


def get_sample_as_of_association(
    associations: DataFrame, sample_observations: DataFrame
) -> DataFrame:
    """Return a library's sample as of its first association with each run, and its current sample.

    This as-of join sorts associations together with their library's period starts and forward-fills
    the sample. For a control library with many runs and periods, the cost therefore grows with
    their sum rather than their product.

    Args:
        associations: ``portal_run_id``, ``library_id`` and ``tied_at``.
        sample_observations: ``library_id``, ``sample_id`` and ``effective_from``.
    """
    period_starts = get_first_observations(
        sample_observations.selectExpr(
            "library_id", "sample_id AS id", "effective_from AS moment"
        ),
        "library_id",
        "id",
    )
    first_associations = aggregate(
        associations, ["library_id", "portal_run_id AS id"], "min(tied_at) AS moment"
    )
    events = period_starts.selectExpr("*", "false AS is_run").unionByName(
        first_associations.selectExpr("*", "true AS is_run")
    )
    timeline = Timeline.of(events, ["library_id"], ["moment", "is_run", "id"])
    current_samples = aggregate(
        timeline.rows.where("NOT is_run"),
        ["library_id"],
        "max_by(id, struct(moment, id)) AS sample_now",
    )
    run_samples = timeline.last_before("IF(is_run, NULL, id)", "sample").rows.where(
        "is_run"
    )
    joined = run_samples.join(
        prepare_for_skew_join(current_samples), "library_id", "left"
    ).selectExpr(
        "id AS portal_run_id",
        "library_id",
        "moment AS associated_at",
        f"IF(moment < {END_OF_TIME}, sample, NULL) AS sample_then",
        "sample_now",
    )
    return joined.selectExpr(
        "*", "coalesce(sample_then <> sample_now, false) AS reassigned"
    )
