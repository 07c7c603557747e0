"""Physical plan properties that determine whether loads scale to large, skewed data."""

import re
from datetime import timedelta
from functools import partial
from itertools import count
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame

from seqledger import MODELS, Inputs, Load, Sources, Upstream, files
from seqledger.business.object_paths import OBJECT_BY_LIBRARY, OBJECT_BY_RUN
from seqledger.jobs.marts import mart_lims
from seqledger.jobs.operations import object_vault_compaction
from seqledger.jobs.trial import build_preview_inputs
from seqledger.marts.files import MART_BAM, MART_FASTQ, MART_WORKFLOW_OUTPUT
from seqledger.marts.objects import OBJECT_CATALOG
from seqledger.operators import affected
from seqledger.operators.affected import AffectedRows
from seqledger.operators.joins import filter_by_keys
from seqledger.search.index import PathIndex
from seqledger.sources.objects import select_addresses
from seqledger.vault.hubs import HUB_OBJECT
from seqledger.vault.object_satellites import SAT_OBJECT_HISTORY
from tests.site import day, job_ids, object_change, count_shuffles

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def find_plan_subtrees(plan_text: str, operator_pattern: str) -> list[str]:
    """Return the subtree rooted at each plan operator that matches the pattern."""
    lines = plan_text.splitlines()
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines] + [0]
    return [
        "".join(
            lines[i : next(end for end in count(i + 1) if depths[end] <= depths[i])]
        )
        for i, line in enumerate(lines)
        if re.search(operator_pattern, line)
    ]


def test_model_plans_avoid_unscalable_operators(spark, odd_dir, plan, configure):
    configure(NO_BROADCAST_CONF)
    inputs = build_preview_inputs(spark, odd_dir)
    for model in MODELS:
        text = plan(inputs.read(model))
        assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", text), model
        # Only the few rows that span timeline segments may be broadcast.
        assert all(
            "segment" in join for join in re.findall("BroadcastHashJoin.*", text)
        ), model


def test_scan_pushes_down_load_window_and_prunes_columns(spark, odd_dir, plan):
    text = plan(
        HUB_OBJECT.rows(Inputs(Sources(spark, odd_dir), Load(day(9)), horizon=day(8)))
    )
    assert "GreaterThan(cdc_timestamp,2025-01-08T00:00)" in text
    assert (
        "ReadSchema: struct<cdc_timestamp:timestamp_ntz,bucket:string,object_key:string>"
        in text
    )


def test_latest_change_is_partially_aggregated_before_single_shuffle(
    spark, odd_dir, plan
):
    text = plan(build_preview_inputs(spark, odd_dir).read(SAT_OBJECT_HISTORY))
    assert re.findall("Exchange|partial_max|Window", text) == [
        "Exchange",
        "partial_max",
    ]


@pytest.mark.parametrize("model", [HUB_OBJECT, SAT_OBJECT_HISTORY], ids=repr)
def test_hash_columns_are_computed_after_bucket_shuffle(spark, site, plan, model):
    site.add("object_changes", object_change("a", day(1)))
    stored = {model: site.warehouse.table(model.table)}
    text = plan(model.rows(Inputs(site.warehouse.sources, Load(day(1)), stored=stored)))
    (shuffle_subtree,) = find_plan_subtrees(text, r"Exchange hashpartitioning\(sha2")
    assert "s3object_hk" not in shuffle_subtree and "hash_diff" not in shuffle_subtree
    assert count_shuffles(spark, lambda: site.load(model.table.name, day(1))) == 2


def test_file_mart_pushes_format_filter_down_to_stored_tables(site, plan):
    site.add("object_changes", object_change("L0000001.bam", day(1)))
    site.load("mart_bam", day(1))
    stored = {model: site.warehouse.table(model.table) for model in MART_BAM.upstream}
    text = plan(
        MART_BAM.rows(Inputs(site.warehouse.sources, Load(day(1)), stored=stored))
    )
    assert "StringEndsWith(object_key,bam)" in text
    assert text.count("In(ext1, [bai,bam])") == 2
    assert "hub_object" not in text and "object_changes.parquet" not in text


@pytest.mark.parametrize("model", [OBJECT_BY_RUN, OBJECT_BY_LIBRARY], ids=repr)
def test_parsing_paths_from_stored_hub_avoids_shuffle(site, plan, model):
    site.add("object_changes", object_change("a", day(1)))
    site.load("hub_object", day(1))
    stored = {HUB_OBJECT: site.warehouse.table(HUB_OBJECT.table)}
    text = plan(model.rows(Inputs(site.warehouse.sources, Load(day(1)), stored=stored)))
    assert "FileScan" in text and "Exchange" not in text


def test_merged_table_reads_avoid_shuffle_and_full_scan(site, plan, configure):
    configure(NO_BROADCAST_CONF)
    for day_num, names in ((1, range(100)), (2, (7, 100))):
        site.add(
            "object_changes",
            *(object_change(str(name), day(day_num)) for name in names),
        )
        site.load("hub_object", day(day_num))
    table = site.warehouse.table(HUB_OBJECT.table)
    assert "hashpartitioning" not in plan(table.read())
    assert table.read().count() == 101
    assert len(table.read(since=day(2)).inputFiles()) == 2
    matched_df = table.read(
        among=AffectedRows.by(table.read().where("object_key = '7'"), "s3object_hk")
    )
    assert "hashpartitioning" not in plan(matched_df)
    assert matched_df.count() == 1


def test_object_periods_are_upserted_without_shuffle(
    spark, site, monkeypatch, configure
):
    monkeypatch.setattr(affected, "MAX_BROADCAST_BYTES", 0)
    configure(NO_BROADCAST_CONF)
    for day_num in (1, 2, 3):
        make_change = partial(object_change, "a", day(day_num), size_bytes=day_num)
        site.add("object_changes", make_change(), make_change(version_id=None))
        site.load("sat_object_history", day(day_num))
        load = partial(site.load, "sat_object_current", day(day_num), Upstream.STORED)
        assert count_shuffles(spark, load) == 0
    assert site.stored("sat_object_current", "size_bytes", "is_current") == [
        (1, 0),
        (2, 0),
        (3, 1),
    ]


def test_batch_is_checkpointed_only_when_load_overlaps_history(site, monkeypatch):
    checkpoint_spy = Mock(wraps=files.checkpointed)
    monkeypatch.setattr(files, "checkpointed", checkpoint_spy)
    site.add("object_changes", *(object_change(str(n), day(n)) for n in range(1, 6)))
    loads = [
        (Load(day(1)), 1, 0),
        (Load(day(2)), 2, 0),
        (Load(day(3), lookback=timedelta(days=2)), 3, 1),
        (Load(day(4), open_ended=True), 5, 1),
        (Load(day(5)), 5, 2),
    ]
    for load, n_rows, n_checkpoints in loads:
        site.warehouse.run([SAT_OBJECT_HISTORY], load)
        assert len(site.stored("sat_object_history")) == n_rows
        assert checkpoint_spy.call_count == n_checkpoints


def test_bucketed_object_tables_join_without_shuffle(site, plan, configure):
    configure(NO_BROADCAST_CONF)
    marts = (MART_BAM, MART_FASTQ, MART_WORKFLOW_OUTPUT, OBJECT_CATALOG)
    extensions = ("bam", "fastq.gz")
    paths = [
        f"v1/2025010100000000/L000000{n}.{ext}" for n in range(9) for ext in extensions
    ]
    site.add(
        "legacy_objects",
        *({"id": 1, "bucket": "old", "object_key": key} for key in paths),
    )
    upstream = {model for mart in marts for model in mart.upstream}
    for day_num in (1, 2):
        changes = (
            object_change(path, day(day_num), size_bytes=day_num) for path in paths
        )
        site.add("object_changes", *changes)
        site.warehouse.run(list(upstream), Load(day(day_num), legacy=day_num == 1))
    stored = {model: site.warehouse.table(model.table) for model in upstream}
    inputs = Inputs(site.warehouse.sources, Load(day(2)), stored=stored)
    assert "Exchange" not in plan(OBJECT_CATALOG.rows(inputs))
    for mart, n_rows in zip(marts, (18, 18, 2, 36)):
        text = plan(mart.rows(inputs))
        joins = find_plan_subtrees(text, r"SortMergeJoin \[s3object_hk")
        assert joins and not any("Exchange" in join for join in joins)
        assert len(mart.rows(inputs).collect()) == n_rows


def test_compaction_profile_does_not_shuffle_by_hash_key(spark, site, plan):
    site.add(
        "object_changes", *(object_change("a", day(2), version_id=v) for v in "12")
    )
    profile = object_vault_compaction(spark, str(site.source_dir))
    assert not re.search(r"Exchange hashpartitioning\(.*s3object_hk", plan(profile))
    history = profile.where("model = 'sat_object_history'").first()
    assert (history.row_count, history.object_count) == (2, 1)


def test_lims_mart_and_its_seven_tables_have_bounded_job_count(spark, odd_dir):
    with job_ids(spark) as jobs:
        mart_lims(spark, odd_dir)
    assert 7 < len(jobs) <= 40


def test_search_applies_partial_limit_before_ranking_shuffle(
    spark, odd_dir, tmp_path, plan
):
    objects = select_addresses(Sources(spark, odd_dir).read("object_changes"))
    text = plan(PathIndex.build(objects, str(tmp_path)).search(["bam"]))
    assert re.search(
        r"(?s)Exchange hashpartitioning\(search_text.*WindowGroupLimit.*Partial", text
    )


def test_skewed_join_key_is_split_even_between_aggregations(spark, plan, configure):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    facts = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS ref", "xxhash64(id) AS value"
    )
    result = filter_by_keys(facts, facts.select("ref")).groupBy("ref").max("value")
    assert len(result.collect()) == 60_001
    assert "SortMergeJoin(skew=true)" in plan(result)
