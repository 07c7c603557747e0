"""Tests for cleaning, casting, hashing and ID extraction. The malformed values are synthetic."""

import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from seqledger.functions import cells, identifiers
from seqledger.functions.hashing import hash_diff, hash_key, object_uri
from seqledger.functions.sql import literal
from seqledger.functions.times import seconds_between
from seqledger.storage.schema import Schema
from tests.site import sha


@pytest.fixture
def apply(spark):
    """Return a function that maps each input to the result of a SQL expression over ``cell``."""

    def evaluate(expression: str, values) -> dict:
        df = Schema("cell").frame(spark, [(value,) for value in values])
        return dict(df.selectExpr("cell", expression).collect())

    return evaluate


@pytest.mark.parametrize(
    ("builder", "expected"),
    [
        (
            cells.clean,
            {" a\r\nb \n": "ab", "\ta\xa0": "\ta\xa0", " \n": "", None: None},
        ),
        (
            cells.strict_integer,
            {"007": 7, "1234567890": None, "-1": None, "1\n": None, "٣": None},
        ),
        (
            cells.strict_date,
            {"2024-02-29": date(2024, 2, 29)}
            | dict.fromkeys(
                ["2023-02-29", "2024-2-9", "2024-02-29 ", "0000-01-01", "", None]
            ),
        ),
        (cells.strict_boolean, {"true": True, "false": False, "True": None, "": None}),
        (
            cells.lenient_boolean,
            {
                "ON": True,
                "y": True,
                "0": False,
                "No": False,
                " t": None,
                "true\n": None,
                "": None,
            },
        ),
        (
            lambda cell: cells.parse_decimal(cell, "decimal(4,2)"),
            {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01")}
            | dict.fromkeys(["99.995", "1e1", "+1", ".5", "1."]),
        ),
        (
            identifiers.sequencing_run_date,
            {
                "700213_A90002_0022_AHNQ03K1ZZ": date(2070, 2, 13),
                "20241019_LH90001_0009_AHTAFGAGZZ_again": date(2024, 10, 19),
                "250230_A90002_0022_AHNQ03K1ZZ": None,
                "20241019_A90001_0009_AHTAFGAGZZ": None,
            },
        ),
        (
            identifiers.workflow_run_id,
            {
                "a/20250101aaaaaaaa/20250102bbbbbbbb/": "20250101aaaaaaaa",
                "20250101aaaaaaaa/": None,
            },
        ),
        (
            identifiers.workflow_run_folder,
            {
                "a\n/20250101aaaaaaaa/x20250102bbbbbbbb/c": "a\n/20250101aaaaaaaa/x20250102bbbbbbbb/"
            }
            | {"a/b/c": ""},
        ),
        (identifiers.cohort_id, {"x/byob-icav2/oak/y": "oak", "byob-icav2/oak": None}),
        (
            identifiers.base_library_id,
            {"LPRJ000061_topup2": "LPRJ000061", "EXT-1_topup": ""},
        ),
        (
            identifiers.read_library_id,
            {"Undetermined_L0000001": "Undetermined", "L001": None},
        ),
    ],
)
def test_expression(apply, builder, expected):
    assert apply(builder("cell"), expected) == expected


def test_all_library_id_formats_are_indexed(apply):
    library_ids = [
        *(
            "L0000001",
            "LPRJ000001",
            "LCCR000001",
            "LMDX000001",
            "LTGX000001",
            "Undetermined",
        ),
        *(
            f"{study}12345678T2"
            for study in ("CPCT", "DRUP", "CORE", "ACTN", "WIDE", "GAYA")
        ),
        *("GARV_0001_T", "ICGC_0002"),
    ]
    actual = apply(
        identifiers.indexed_library_ids("concat('x', cell, '.bam')"), library_ids
    )
    assert actual == {library_id: [library_id] for library_id in library_ids}


def test_indexes_only_first_ten_library_id_matches_counting_duplicates(apply):
    path = "/".join(["L0000001"] * 9 + ["L0000002", "L0000003"])
    assert apply(identifiers.indexed_library_ids("cell"), [path])[path] == [
        "L0000001",
        "L0000002",
    ]


def test_file_names_and_extensions_match_python_reference(apply):
    rng = random.Random(0)
    paths = {"".join(rng.choices("aé./\\\n", k=rng.randint(1, 8))) for _ in range(400)}
    name = identifiers.file_name("cell")
    extensions = ", ".join(
        identifiers.extension(name, position) for position in (1, 2, 3, 4)
    )

    def parse(path: str) -> list[str | None]:
        basename = re.sub(r"(?s)^.+[/\\]", "", path)
        reversed_parts = [*reversed(basename.split(".")), "", "", ""][:4]
        return [part or None for part in (basename, *reversed_parts)]

    assert apply(f"array({name}, {extensions})", paths) == {
        path: parse(path) for path in paths
    }


def test_hashes_use_string_representation_of_each_value(spark):
    dst_gap_time = datetime(2024, 10, 6, 2, 30, 0, 120000)
    values = map(
        literal, ["é", None, 12, date(2025, 1, 2), dst_gap_time, datetime(2025, 1, 1)]
    )
    strings = [
        "é",
        "",
        "12",
        "2025-01-02",
        "2024-10-06 02:30:00.12",
        "2025-01-01 00:00:00",
    ]
    uri_hash = hash_key(object_uri("'b'", "'k/x'"))
    assert spark.sql(f"SELECT {hash_diff(*values)}, {uri_hash}").first() == (
        sha("".join(map(sha, strings))),
        sha("s3://b/k/x"),
    )


def test_durations_ignore_daylight_saving(spark):
    start = literal(datetime(2024, 10, 6, 1))
    end = literal(datetime(2024, 10, 6, 4, 0, 0, 50))
    assert spark.sql(f"SELECT {seconds_between(start, end)}").first()[0] == Decimal(
        "10800.00005"
    )


def test_string_literals_preserve_special_characters(apply):
    values = ["it's", "back\\slash\\", "${env:HOME}", "%_\\%", "line\nbreak"]
    assert apply("cell", values) == {value: value for value in values}
