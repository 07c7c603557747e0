"""End-to-end tests on a full warehouse, built once from edge-case source data."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from seqledger import MODELS, Load, Sources, Upstream, Warehouse, build
from seqledger.business.effectivity import EFFECTIVITY_SATELLITES, LIBRARY_PERIODS
from seqledger.catalog import LAYERS, select
from seqledger.jobs import marts_sql
from seqledger.jobs.operations import warehouse_test_suite
from seqledger.jobs.trial import (
    CATCH_UP,
    CATCH_UP_TIME,
    FULL_LOAD,
    GO_LIVE,
    build_preview_inputs,
)
from seqledger.plans.warehouse import TEST_RESULTS
from seqledger.quality.checks import ChecksFailedError, raise_on_failures
from seqledger.staging.sheets import LINEAGE_COLUMNS
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.site import rows


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(
        str(tmp_path_factory.mktemp("warehouse")), Sources(spark, odd_dir)
    )
    build(warehouse, CATCH_UP_TIME, legacy=True)
    return warehouse


def collect_model_rows(
    warehouse: Warehouse, models=MODELS, exclude=lambda model: ()
) -> dict:
    with ThreadPoolExecutor(8) as pool:
        tables = pool.map(
            lambda model: rows(warehouse.read(model).drop(*exclude(model))), models
        )
        return dict(zip(models, tables, strict=True))


def load_history(model) -> tuple[str, ...]:
    """Return the load metadata columns, including the record source for effectivity periods."""
    has_periods = model in (LIBRARY_PERIODS, *EFFECTIVITY_SATELLITES)
    return (*LINEAGE_COLUMNS.names, "first_load") if has_periods else ("load_datetime",)


@pytest.mark.parametrize(
    ("mart", "statement"),
    {
        "mart_lims": marts_sql.LABORATORY_LISTING_SQL,
        "mart_fastq": marts_sql.FASTQ_FILES_SQL,
        "mart_bam": marts_sql.ALIGNMENT_FILES_SQL,
        "mart_workflow": marts_sql.WORKFLOW_LISTING_SQL,
        "mart_workflow_output": marts_sql.OUTPUT_FOLDERS_SQL,
    }.items(),
    ids=lambda value: value if value.startswith("mart_") else "",
)
def test_marts_built_from_stored_vault_match_reference_sql(
    built, odd_dir, mart, statement
):
    assert_matches_sql(built.read(*select([mart])), odd_dir, statement)


@pytest.mark.parametrize(
    "model", select(["indexes", "business_vault"]), ids=lambda m: m.table.name
)
def test_derived_model_matches_stored_table(spark, built, odd_dir, model):
    derived_df = (
        build_preview_inputs(spark, odd_dir)
        .read(model)
        .select(*model.table.schema.names)
    )
    assert_same_rows(derived_df.collect(), built.read(model).collect())


def test_checks_fail_only_on_known_source_defects(built):
    results_df = built.table(TEST_RESULTS).read()
    assert results_df.count() == sum(len(model.checks()) for model in MODELS)
    assert set(rows(results_df.where("NOT passed"), "model", "check_name")) <= {
        ("link_library_sequencing_run", "relationship(library_hk)"),
        ("link_library_workflow_run", "relationship(library_hk)"),
        ("same_as_library", "relationship(base_library_hk)"),
        ("sat_object_legacy", "relationship(s3object_hk)"),
        ("sat_object_legacy", "unique(s3object_hk, load_datetime)"),
    }
    with pytest.raises(ChecksFailedError, match="sat_object_legacy: unique"):
        raise_on_failures(results_df)


def test_stored_check_results_match_python_reference(built):
    rows_by_table = {
        model.table: records for model, records in collect_model_rows(built).items()
    }

    def get_values(table, *columns) -> list[tuple]:
        column_indices = [table.schema.names.index(column) for column in columns]
        return [
            tuple(row[index] for index in column_indices)
            for row in rows_by_table[table]
        ]

    def count_failures(check) -> int:
        values = get_values(check.table, *check.columns)
        if check.kind == "not_null":
            return values.count((None,))
        if check.kind == "unique":
            return sum(
                count > 1
                for value, count in Counter(values).items()
                if value != (None,)
            )
        allowed = {
            (None,),
            *(get_values(*check.parent) if check.parent else [("usage_report",)]),
        }
        return sum(value not in allowed for value in values)

    results_df = built.table(TEST_RESULTS).read()
    assert rows(
        results_df, "model", "check_name", "checked_rows", "failures"
    ) == sorted(
        (
            model.table.name,
            check.name,
            len(rows_by_table[model.table]),
            count_failures(check),
        )
        for model in MODELS
        for check in model.checks()
    )


def test_single_failed_check_fails_suite(spark, site):
    site.add(
        "legacy_objects",
        *({"id": n, "bucket": "old", "object_key": "twice"} for n in (1, 2))
    )
    results = warehouse_test_suite(spark, str(site.source_dir))
    assert rows(results.where("NOT passed"), "model", "kind") == [
        ("sat_object_legacy", "unique")
    ]
    assert set(rows(results, "suite_passed")) == {(False,)}


def test_reload_is_idempotent(built):
    before = collect_model_rows(built)
    built.run(MODELS, FULL_LOAD)
    after = collect_model_rows(built)
    assert [model for model in MODELS if before[model] != after[model]] == []


def test_incremental_business_vault_loads_match_full_refresh(spark, odd_dir, tmp_path):
    warehouse = Warehouse(str(tmp_path), Sources(spark, odd_dir))
    derived_models = select(["business_vault", "marts"])
    for load in (Load(datetime(2024, 11, 15)), GO_LIVE, CATCH_UP):
        warehouse.run(derived_models, load)
    incremental = collect_model_rows(warehouse, derived_models, load_history)
    warehouse.run(derived_models, FULL_LOAD, Upstream.STORED, full_refresh=True)
    rebuilt = collect_model_rows(warehouse, derived_models, load_history)
    assert [
        model for model in derived_models if incremental[model] != rebuilt[model]
    ] == []


def test_plus_selector_includes_downstream_models():
    assert [
        model.table.name for model in select(["sat_object_history+", "mart_bam"])
    ] == [
        *("sat_object_history", "sat_object_current"),
        *("mart_fastq", "mart_bam", "mart_workflow_output"),
    ]


def test_empty_sources_build_empty_warehouse_that_passes_checks(site):
    results_df = build(site.warehouse, CATCH_UP_TIME, legacy=True)
    assert set(rows(results_df, "checked_rows", "failures", "passed")) == {(0, 0, True)}
    assert all(site.warehouse.read(mart).isEmpty() for mart in LAYERS["marts"])
