"""Staging models for the library tracking sheet, the legacy run sheet and the run aliases."""

from datetime import datetime

from pyspark.sql import DataFrame

from seqledger.functions.cells import (
    any_non_empty,
    clean,
    clean_columns,
    strict_date,
    strict_integer,
)
from seqledger.functions.sql import literal
from seqledger.operators.picking import aggregate
from seqledger.plans.load import Inputs
from seqledger.plans.model import ComputedModel, Model, Writer
from seqledger.sources.schemas import (
    LIMS_COLUMNS,
    RUN_ALIASES,
    SOURCE_SCHEMAS,
    TRACKING_COLUMNS,
)
from seqledger.sources.spreadsheets import read_sheet
from seqledger.storage.layout import TableSpec
from seqledger.storage.schema import Schema
from seqledger.storage.table import StoredTable

LINEAGE_COLUMNS = Schema("load_datetime timestamp_ntz, record_source")

# The run sheet has only dates, so load_datetime is set to this hour on each row's date.
RUN_SHEET_HOUR = 11
RUN_SHEET_MIN_DATETIME = datetime(1900, 1, 1)


class TrackingHistory(Model):
    """History of tracking sheet row versions, each timestamped by its first export.

    Each export is a full snapshot of the sheet. The earliest is loaded as is, including
    duplicates; later exports are deduplicated and add only rows that are not yet stored.
    """

    table = TableSpec(
        "stage_tracking_sheet",
        TRACKING_COLUMNS + LINEAGE_COLUMNS,
        key=TRACKING_COLUMNS.names,
        key_repeats=True,
    )

    def has_news(self, inputs: Inputs) -> bool:
        return inputs.has_new_rows("tracking_sheet")

    def sightings(self, inputs: Inputs) -> DataFrame:
        return (
            inputs.exports("tracking_sheet")
            .where(any_non_empty(TRACKING_COLUMNS.without("sheet_name").names))
            .selectExpr(
                *clean_columns(*TRACKING_COLUMNS.names),
                "exported_at AS load_datetime",
                "'tracking_sheet' AS record_source",
            )
        )

    def rows(self, inputs: Inputs) -> DataFrame:
        cleaned_df = self.sightings(inputs)
        if inputs.horizon is not None:
            return _deduplicate_row_versions(cleaned_df)
        exports_df = inputs.sources.read("tracking_sheet")
        min_exported_at = literal(exports_df.selectExpr("min(exported_at)").first()[0])
        later_versions_df = _deduplicate_row_versions(cleaned_df).where(
            f"load_datetime > {min_exported_at}"
        )
        return cleaned_df.where(f"load_datetime = {min_exported_at}").unionByName(
            later_versions_df
        )

    def new_forms(self, inputs: Inputs) -> DataFrame:
        """Return the row versions first exported since a downstream model's high-water mark."""
        if self in inputs.stored:
            return inputs.new_rows(self)
        versions_df = _deduplicate_row_versions(self.sightings(inputs.unbounded))
        return versions_df.where(inputs.window("load_datetime"))

    def writer(self, inputs: Inputs) -> Writer:
        return StoredTable.append_unseen


def _deduplicate_row_versions(df: DataFrame) -> DataFrame:
    key_columns = [*TRACKING_COLUMNS.names, "record_source"]
    return aggregate(df, key_columns, "min(load_datetime) AS load_datetime")


def parse_run_sheet(sheet_df: DataFrame) -> DataFrame:
    """Drop blank run sheet rows, clean the cells, and cast the run number and date."""
    date_expr = strict_date(clean("lims_timestamp"))
    column_exprs = {name: clean(name) for name in LIMS_COLUMNS.names} | {
        "run_number": strict_integer(clean("run_number")),
        "lims_timestamp": date_expr,
        "load_datetime": f"CAST({date_expr} AS timestamp_ntz) + INTERVAL {RUN_SHEET_HOUR} HOURS",
        "record_source": "'lims_sheet'",
    }
    non_blank_df = sheet_df.where(any_non_empty(LIMS_COLUMNS.names))
    return non_blank_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def _get_new_run_sheet_rows(inputs: Inputs) -> DataFrame:
    """Return all rows on the initial load, then only rows dated after the latest stored row."""
    df = parse_run_sheet(inputs.sources.read("lims_sheet"))
    if inputs.target is None:
        return df
    max_load_datetime = inputs.target.read().selectExpr("max(load_datetime)").first()[0]
    return df.where(
        f"load_datetime > {literal(max_load_datetime or RUN_SHEET_MIN_DATETIME)}"
    )


def build_raw_sheet_spec(sheet_name: str) -> TableSpec:
    """Build the spec of the raw table that stores a sheet's CSV exports as unmodified strings."""
    return TableSpec(f"raw_{sheet_name}", SOURCE_SCHEMAS[sheet_name])


def ingest_csv(table: StoredTable, csv_path: str) -> None:
    """Overwrite a ``build_raw_sheet_spec`` table from CSV. A malformed file leaves it unchanged."""
    table.replace(read_sheet(table.spark, csv_path, table.spec.schema))


STAGE_TRACKING_SHEET = TrackingHistory()
STAGE_LIMS_SHEET = ComputedModel(
    TableSpec(
        "stage_lims_sheet",
        LIMS_COLUMNS + Schema("run_number int, lims_timestamp date") + LINEAGE_COLUMNS,
    ),
    _get_new_run_sheet_rows,
    write=StoredTable.append,
)
STAGE_RUN_ALIASES = ComputedModel(
    TableSpec("stage_run_aliases", RUN_ALIASES),
    lambda inputs: inputs.sources.read("run_aliases"),
)
