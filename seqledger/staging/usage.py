"""Stage the compute platform's usage report and identify values that fail to cast."""

from pyspark.sql import DataFrame

from seqledger.functions import cells
from seqledger.functions.cells import clean
from seqledger.functions.hashing import hash_diff
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.picking import aggregate
from seqledger.plans.model import ComputedModel
from seqledger.quality.checks import accepted_values, not_null
from seqledger.sources.schemas import USAGE_COLUMNS
from seqledger.staging.sheets import LINEAGE_COLUMNS
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable

TYPED_COLUMNS = Schema(
    """quantity decimal(38,20), price_per_unit decimal(25,20), cost decimal(25,20),
    usage_timestamp date, billing_date date, id_matches_reference boolean"""
)


def get_first_reported_lines(exports_df: DataFrame) -> DataFrame:
    """Return each usage line's typed rows from the first export containing it, keeping duplicates."""
    # Filter on the concatenated row: with a predicate per cleaned cell, the optimizer would
    # propagate constraints for every combination of the column aliases below.
    concat_expr = f"concat_ws('', {', '.join(USAGE_COLUMNS.names)})"
    lines_df = exports_df.where(cells.filled(clean(concat_expr))).selectExpr(
        "*",
        f"coalesce({clean('usage_id')}, '') AS line_id",
        f"coalesce({clean('billing_date')}, '') AS line_date",
    )
    line_key = ["line_id", "line_date"]
    first_exports_df = aggregate(lines_df, line_key, "min(exported_at) AS exported_at")
    return lines_df.join(
        prepare_for_skew_join(first_exports_df), [*line_key, "exported_at"], "left_semi"
    ).selectExpr(
        f"{hash_diff(*line_key)} AS usage_hash",
        *(f"{_cast_column_sql(name)} AS {name}" for name in USAGE_COLUMNS.names),
        "exported_at AS load_datetime",
        "'usage_report' AS record_source",
    )


def find_cast_failures(exports_df: DataFrame) -> DataFrame:
    """Return the distinct non-empty values that staging would cast to null, with the reason."""
    stack_args = ", ".join(
        f"'{name}', IF({_cast_column_sql(name)} IS NULL, {clean(name)}, NULL), {'decimal' in data_type}"
        for name, data_type in TYPED_COLUMNS.types.items()
    )
    failures_df = exports_df.selectExpr(
        "exported_at",
        f"stack({len(TYPED_COLUMNS.names)}, {stack_args}) AS (column_name, bad_value, is_number)",
    ).where("bad_value <> ''")
    is_well_formed = (
        f"is_number AND {cells.matches_pattern('bad_value', cells.DECIMAL_PATTERN)}"
    )
    return aggregate(
        failures_df,
        [
            "column_name",
            "bad_value",
            f"IF({is_well_formed}, 'overflow', 'malformed') AS reason",
        ],
        "count(*) AS cell_count",
        "min(exported_at) AS first_exported_at",
    )


def _cast_column_sql(name: str) -> str:
    match TYPED_COLUMNS.types.get(name):
        case None:
            return clean(name)
        case "date":
            return cells.strict_date(clean(name))
        case "boolean":
            return cells.strict_boolean(clean(name))
        case decimal_type:
            return cells.parse_decimal(clean(name), decimal_type)


_USAGE_REPORT_SPEC = TableSpec(
    "stage_usage_report",
    Schema("usage_hash") + USAGE_COLUMNS + TYPED_COLUMNS + LINEAGE_COLUMNS,
    key=("usage_hash",),
    key_repeats=True,
)
STAGE_USAGE_REPORT = ComputedModel(
    _USAGE_REPORT_SPEC,
    lambda inputs: get_first_reported_lines(inputs.exports("usage_report")),
    write=StoredTable.append_unseen,
    tests=(
        *not_null(_USAGE_REPORT_SPEC, "usage_hash", "load_datetime", "record_source"),
        accepted_values(_USAGE_REPORT_SPEC, "record_source", ["usage_report"]),
    ),
    sources=("usage_report",),
)
