"""Allocate compute costs to projects."""

from pyspark.sql import DataFrame

from seqledger.files import checkpointed
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.picking import aggregate


def allocate_cost_by_project(
    usage_df: DataFrame, run_libraries_df: DataFrame, projects_df: DataFrame
) -> DataFrame:
    """Return cost per month, project and unit, splitting each run's cost evenly by library.

    Unattributed cost is assigned to a null project to preserve the total. Before the join, usage
    lines are summed per run using exact decimal arithmetic, and libraries are counted per project.

    Args:
        usage_df: Staged usage lines.
        run_libraries_df: Distinct ``portal_run_id`` and ``library_id`` pairs.
        projects_df: One ``project_id`` per ``library_id``.
    """
    run_costs_df = aggregate(
        usage_df.where("cost IS NOT NULL"),
        ["trunc(billing_date, 'month') AS billing_month", "cost_unit", "portal_run_id"],
        "CAST(sum(CAST(cost AS decimal(38, 20))) AS double) AS cost",
    )
    pairs_df = checkpointed(run_libraries_df.select("portal_run_id", "library_id"))
    run_sizes_df = aggregate(pairs_df, ["portal_run_id"], "count(*) AS run_size")
    costs_with_size_df = checkpointed(
        run_costs_df.join(run_sizes_df, "portal_run_id", "left")
    )
    project_weights_df = aggregate(
        pairs_df.join(prepare_for_skew_join(projects_df), "library_id", "left"),
        ["portal_run_id", "project_id"],
        "count(*) AS libraries",
    )
    # Use an inner join and a union: an outer join cannot split the skewed partition of a run
    # with many projects.
    allocated_df = costs_with_size_df.join(
        project_weights_df, "portal_run_id"
    ).selectExpr("* EXCEPT (cost, libraries)", "cost * libraries / run_size AS cost")
    all_costs_df = allocated_df.unionByName(
        costs_with_size_df.where("run_size IS NULL"), allowMissingColumns=True
    )
    return aggregate(
        all_costs_df,
        ["billing_month", "project_id", "cost_unit"],
        "sum(cost) AS cost",
        "count_if(portal_run_id <> '') AS run_count",
    )
