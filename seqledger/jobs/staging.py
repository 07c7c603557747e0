"""Jobs that stage the spreadsheets."""

from pyspark.sql import DataFrame, SparkSession

from seqledger.functions.cells import clean
from seqledger.functions.sql import is_in
from seqledger.jobs.trial import CATCH_UP, GO_LIVE, replay_loads, create_temp_warehouse
from seqledger.plans.warehouse import Warehouse
from seqledger.quality.checks import raise_on_failures
from seqledger.sources.tables import Sources
from seqledger.staging.sheets import STAGE_LIMS_SHEET, STAGE_TRACKING_SHEET
from seqledger.staging.usage import STAGE_USAGE_REPORT

# Run sheet tabs that were already closed at the time of the initial load.
CLOSED_TABS = ("2021", "2022", "2023")


def stage_tracking_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the first tracking sheet export in full, then the changes from each later export."""
    return replay_loads(spark, source_dir, [STAGE_TRACKING_SHEET]).read(
        STAGE_TRACKING_SHEET
    )


def stage_lims_sheet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast and stage the run sheet's closed tabs, then append rows past their high-water mark."""
    warehouse = create_temp_warehouse(spark, source_dir)
    closed_tabs_df = warehouse.sources.read("lims_sheet").where(
        is_in(clean("sheet_name"), CLOSED_TABS)
    )
    initial_sources = Sources(spark, source_dir, given={"lims_sheet": closed_tabs_df})
    Warehouse(warehouse.folder, initial_sources).run([STAGE_LIMS_SHEET], GO_LIVE)
    warehouse.run([STAGE_LIMS_SHEET], CATCH_UP)
    return warehouse.read(STAGE_LIMS_SHEET)


def stage_usage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast, stage and validate the usage report, keeping each line item as first reported."""
    warehouse = replay_loads(spark, source_dir, [STAGE_USAGE_REPORT])
    raise_on_failures(warehouse.check(STAGE_USAGE_REPORT.checks()))
    return warehouse.read(STAGE_USAGE_REPORT)
