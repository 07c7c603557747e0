"""Library reports: completeness, workflow coverage, file lineage and source conflicts."""

from pyspark.sql import DataFrame

from seqledger.functions import identifiers
from seqledger.functions.cells import clean
from seqledger.operators.joins import prepare_for_skew_join, union_all, filter_by_keys
from seqledger.operators.picking import aggregate, get_max_row_per_key
from seqledger.sources.feeds import CHANGE_ORDER, filter_source_table
from seqledger.sources.spreadsheets import get_latest_export
from seqledger.vault.laboratory_satellites import REGISTER_ATTRIBUTES


def compute_library_completeness(
    lims: DataFrame, fastq: DataFrame, bam: DataFrame, workflow: DataFrame
) -> DataFrame:
    """Check the marts for each sequenced library's FASTQs, BAMs and successful workflow runs."""
    metric_sources = {
        "fastq_files": fastq.select("library_id", "bucket", "object_key"),
        "bam_files": bam.where("format = 'bam'").select(
            "library_id", "bucket", "object_key"
        ),
        "succeeded_runs": workflow.where("workflow_status = 'SUCCEEDED'").select(
            "library_id", "portal_run_id"
        ),
    }
    libraries = aggregate(
        lims.where("library_id <> ''"),
        ["library_id"],
        "count(*) AS sequencing_runs",
        "min(sequencing_run_date) AS first_run_date",
    )
    for metric, source_df in metric_sources.items():
        counts = aggregate(
            source_df.distinct(), ["library_id"], f"count(*) AS {metric}"
        )
        libraries = libraries.join(counts, "library_id", "left")
    libraries = libraries.fillna(0, subset=list(metric_sources))
    return libraries.selectExpr(
        "*", f"least({', '.join(metric_sources)}) > 0 AS is_complete"
    )


def compute_workflow_coverage(
    runs: DataFrame, libraries: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return run-library pairs for known libraries, plus the unmatched runs and libraries."""
    linked = filter_by_keys(
        pairs.select("portal_run_id", "library_id").distinct(), libraries
    )
    unmatched_runs = runs.subtract(linked.select("portal_run_id").distinct())
    unmatched_libraries = libraries.subtract(linked.select("library_id").distinct())
    null_string = "CAST(NULL AS string)"
    return union_all(
        [
            linked.selectExpr("portal_run_id", "library_id", "'linked' AS coverage"),
            unmatched_runs.selectExpr(
                "*", f"{null_string} AS library_id", "'run_only' AS coverage"
            ),
            unmatched_libraries.selectExpr(
                "*", f"{null_string} AS portal_run_id", "'library_only' AS coverage"
            ),
        ]
    )


def compute_file_lineage(addresses: DataFrame, run_libraries: DataFrame) -> DataFrame:
    """Count the objects matched to each base library by workflow run lineage, by path, or by both.

    This avoids a fan-out join between objects and their run's libraries. Each object belongs to one
    run, so the lineage total is a sum of per-run counts. Only library IDs found in paths are
    checked against the run's libraries.
    """
    parsed_paths = addresses.distinct().selectExpr(
        f"{identifiers.workflow_run_id('object_key')} AS portal_run_id",
        f"{identifiers.internal_library_ids('object_key')} AS mentioned",
    )
    counts_per_run = aggregate(parsed_paths, ["portal_run_id"], "count(*) AS objects")
    path_counts = aggregate(
        parsed_paths.selectExpr("portal_run_id", "explode(mentioned) AS library_id"),
        ["portal_run_id", "library_id"],
        "count(*) AS objects",
    )
    base_library_expr = f"{identifiers.internal_library_id('library_id')} AS library_id"
    analysed = run_libraries.selectExpr(
        "portal_run_id", base_library_expr, "true AS analysed"
    )
    analysed = analysed.where("library_id IS NOT NULL").distinct()
    by_lineage = analysed.join(
        prepare_for_skew_join(counts_per_run), "portal_run_id"
    ).selectExpr(
        "library_id", "objects AS by_lineage", "0L AS by_path", "0L AS by_both"
    )
    by_path = path_counts.join(
        analysed, ["portal_run_id", "library_id"], "left"
    ).selectExpr(
        "library_id",
        "0L AS by_lineage",
        "objects AS by_path",
        "IF(analysed, objects, 0) AS by_both",
    )
    return aggregate(
        by_lineage.unionByName(by_path),
        ["library_id"],
        "sum(by_both) AS in_both",
        "sum(by_lineage - by_both) AS lineage_only",
        "sum(by_path - by_both) AS path_only",
    )


def find_source_conflicts(
    tracking_exports: DataFrame, register: DataFrame
) -> DataFrame:
    """Find attributes that differ between the latest tracking sheet and the latest register row."""
    columns = ("library_id", *REGISTER_ATTRIBUTES)
    cleaned_exprs = [f"nullif({clean(name)}, '') AS {name}" for name in columns]
    records = filter_source_table(register, "library").selectExpr(
        *cleaned_exprs, "op", *CHANGE_ORDER
    )
    register_rows = get_max_row_per_key(records, ["library_id"], CHANGE_ORDER).where(
        "op <> 'D'"
    )
    sheet_rows = get_latest_export(tracking_exports).selectExpr(*cleaned_exprs)
    joined = sheet_rows.alias("sheet").join(
        prepare_for_skew_join(register_rows).alias("register"), "library_id"
    )
    stack_args = ", ".join(
        f"'{name}', sheet.{name}, register.{name}" for name in REGISTER_ATTRIBUTES
    )
    stack_expr = f"stack({len(REGISTER_ATTRIBUTES)}, {stack_args})"
    return (
        joined.selectExpr(
            "library_id", f"{stack_expr} AS (attribute, sheet_value, register_value)"
        )
        .where("sheet_value IS DISTINCT FROM register_value")
        .distinct()
    )
