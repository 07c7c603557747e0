"""Generate edge-case rows that satisfy only the sources' minimal data contracts.

All values, including the malformed text, are synthetic. They are sampled from small pools to
produce duplicate keys, ties in sort order and timestamps exactly on load boundaries.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from seqledger.sources.schemas import LANDING_LOGS, REQUIRED_SOURCES
from tests.site import write_source

ROWS_PER_SOURCE = 300

TIMESTAMPS = [
    datetime(2024, 10, 1),
    datetime(2024, 10, 6, 2, 30, 0, 120000),
    datetime(2024, 12, 31, 23, 59, 59, 999950),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 0, 0, 0, 1),
    datetime(2025, 2, 1),
    datetime(2025, 5, 1),
    datetime(2029, 6, 1, 12),
]
RUN_IDS = [
    "20250101aaaaaaaa",
    "20250102bbbbbbbb",
    "20250103CCCCCCCC",
    " 20250101aaaaaaaa",
    "r",
    "",
]
FLOWCELL_RUN_IDS = [
    "250213_A90002_0022_AHNQ03K1ZZ",
    "20241019_LH90001_0009_AHTAFGAGZZ",
    "251341_A90002_0022_AHNQ03K1ZZ",
    "700101_A90002_0022_AHNQ03K1ZZ ",
    "",
]
LIBRARY_IDS = [
    *(
        "L7000001",
        " L7000001\r\n",
        "L70\n00002",
        "L7000002\t",
        "LPRJ700003",
        "l7000001",
        "",
        " ",
    ),
    *(
        "L7000001_topup",
        "L7000001_rerun",
        "L7000001_topup2",
        "L7000002_Topup",
        "X_topup",
        "EXT-1",
    ),
]
PATHS = [
    f"byob-icav2/oak/analysis/qc/{RUN_IDS[0]}/L7000001__L7000002/L7000001.bam",
    f"byob-icav2/o\nak/primary/{FLOWCELL_RUN_IDS[0]}/{RUN_IDS[1]}/x{RUN_IDS[0]}/Undetermined_R1.fastq.gz",
    f"v1/{FLOWCELL_RUN_IDS[1]}/{RUN_IDS[2]}/dir\\LPRJ700003.fastq.ora",
    f"v1/{RUN_IDS[0]}/{FLOWCELL_RUN_IDS[2]}/fastq.gz",
    f"v1x/{RUN_IDS[0]}/CPCT12345678TII_GARV_0001_T_ICGC_0002.bam.bai",
    "_".join(["L7000001"] * 9 + ["L7000002", "LPRJ700003"]) + "/bam",
    *(
        "/L7000001.bam",
        "a/L7000001.bam/",
        "..",
        "/",
        "a/.hidden..x.y.z",
        "ü/İK Tumor.BAM",
        "",
    ),
    *(
        "a/.iap_upload_test.tmp",
        "a/.iap\nxaccount-test.tmp",
        "a/.iap_upload_test.tmp\n",
    ),
]
DATES = [
    "2024-02-29",
    "2023-02-29",
    " 2022-05-0\n1",
    "2024-1-2",
    "2025-03-01",
    "2024-02-29T",
    "",
]
NUMBERS = [
    *(
        "7",
        "007",
        "-1.5",
        "+1",
        "1e3",
        "1.",
        "٣",
        "1234567890",
        "99999.999999999999999999995",
    ),
    *(
        "0.000000000000000000005",
        "-0.0000000000000000000149999",
        "1" + "0" * 18,
        " 2.50\r\n",
        "",
    ),
]
BOOLEAN_STRINGS = [
    "true",
    "true",
    "true",
    "false",
    "YES",
    "t",
    "Off",
    "0",
    " true",
    "true\n",
    "maybe",
    "",
]
TEXTS = [
    "a",
    "b",
    "B",
    " a ",
    "a\r\n",
    "\ta",
    "é",
    "～",
    "\U0001f9ec",
    "",
    " ",
    'x,"y"\\',
]
RECORD_IDS = ["r1", "r2", "r3", "r4", "r5", "r6", "r7", "r8", " r1", ""]

VALUE_POOLS_BY_COLUMN = {
    "op": ["I", "I", "U", "D", "X"],
    "record_id": RECORD_IDS,
    "library_id": LIBRARY_IDS,
    "bucket": ["odd-fed", "odd-fed", "Odd-Fed", ""],
    "object_key": PATHS,
    "version_id": ["v1", "v2", "null", ""],
    "event_type": ["Created", "Created", "Deleted", "deleted"],
    "status": ["SUCCEEDED", "succeeded", "FAILED", "READY", "RUNNING", "DELETED", ""],
    "end_status": ["Succeeded", "Failed;;no disk", "Aborted;;", ";;a;;b", ""],
    "sheet_name": ["2022", " 2023\n", "2024", ""],
    "notes": ["é" * 600, "é" * 601, ""],
    "partition_0": ["2024", "2025", "25"],
    "partition_1": ["01", "02", "12", "1"],
    "partition_2": ["01", "08", "30", "31"],
    **dict.fromkeys(("portal_run_id", "base_portal_run_id"), RUN_IDS),
    "alias_portal_run_id": [*RUN_IDS, "alias-1", "alias-2"],
    **dict.fromkeys(("instrument_run_id", "illumina_id"), FLOWCELL_RUN_IDS),
    **dict.fromkeys(("lims_timestamp", "usage_timestamp", "billing_date"), DATES),
    **dict.fromkeys(("run_number", "quantity", "price_per_unit", "cost"), NUMBERS),
    **dict.fromkeys(
        (
            "is_current_state",
            "is_delete_marker",
            "is_accessible",
            "id_matches_reference",
        ),
        BOOLEAN_STRINGS,
    ),
}
VALUE_POOLS_BY_TYPE = {
    "string": TEXTS,
    "timestamp_ntz": TIMESTAMPS,
    "bigint": [0, 5, 2**62],
    "smallint": [0, 1],
}
NON_NULLABLE_COLUMNS = {
    *(
        "op",
        "cdc_timestamp",
        "source_table",
        "record_id",
        "s3_object_id",
        "exported_at",
    ),
    *("partition_0", "partition_1", "partition_2", "workflow_id", "libraryrun_id"),
}
FIRST_ID = 10**9


def write_edge_case_sources(output_dir: Path, extract_dir: Path, seed: int) -> str:
    """Copy an extract's source tables to `output_dir` with edge-case rows appended."""
    rng = random.Random(seed)
    for source in REQUIRED_SOURCES:
        base_rows = pq.read_table(extract_dir / f"{source}.parquet").to_pylist()
        write_source(
            output_dir / f"{source}.parquet",
            source,
            base_rows + _generate_edge_case_rows(source, base_rows, rng),
        )
    for log in LANDING_LOGS.values():
        change_seqs = rng.sample(range(FIRST_ID - 9, FIRST_ID + ROWS_PER_SOURCE), 150)
        edge_case_rows = [
            {"change_seq": seq, "landed_at": rng.choice(TIMESTAMPS)}
            for seq in change_seqs
        ]
        base_rows = pq.read_table(extract_dir / f"{log}.parquet").to_pylist()
        write_source(output_dir / f"{log}.parquet", log, base_rows + edge_case_rows)
    return str(output_dir)


def _generate_edge_case_rows(
    source: str, base_rows: list[dict], rng: random.Random
) -> list[dict]:
    """Generate new rows, near-duplicates with two columns resampled, and exact duplicates."""
    types = REQUIRED_SOURCES[source].types
    pools = {
        name: _get_value_pool(source, name, data_type, base_rows)
        for name, data_type in types.items()
    }
    generated_rows: list[dict] = []
    for row_id in range(FIRST_ID, FIRST_ID + ROWS_PER_SOURCE):
        is_new = not generated_rows or rng.random() < 0.5
        columns_to_sample = list(pools) if is_new else rng.sample(list(pools), 2)
        row = {} if is_new else dict(rng.choice(generated_rows))
        row |= {name: rng.choice(pools[name]) for name in columns_to_sample}
        row |= {name: row_id for name in ("change_seq", "id") if name in types}
        generated_rows += [row] * (2 if "id" not in types and rng.random() < 0.1 else 1)
    return generated_rows


def _get_value_pool(
    source: str, column: str, data_type: str, base_rows: list[dict]
) -> list:
    if column == "source_table":
        # Add "comment" explicitly because the smallest extract has no sequencing run comments.
        values = sorted({"comment", *(row[column] for row in base_rows)})
    elif column.endswith("_ref"):
        values = [*RECORD_IDS, "dangling"]
    elif column in ("workflow_id", "libraryrun_id"):
        values = list(range(FIRST_ID - 5, FIRST_ID + 30))
    elif (source, column) == ("legacy_objects", "bucket"):
        values = ["odd-fed", "odd-retired", ""]
    else:
        values = VALUE_POOLS_BY_COLUMN.get(column, VALUE_POOLS_BY_TYPE[data_type])
    return values if column in NON_NULLABLE_COLUMNS else [*values, None]
