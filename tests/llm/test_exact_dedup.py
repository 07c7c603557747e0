"""Tests for streaming exact deduplication across batches, restarts and hash collisions."""

import hashlib
import re
from collections import defaultdict
from pathlib import Path

import pytest

from seqledger.llm.exact_dedup import (
    DedupStream,
    exact_duplicates,
    find_exact_duplicates_in_files,
)
from tests.llm.corpora import (
    get_texts_by_id,
    frame,
    collect_by_doc_id,
    make_rows_with_edge_cases,
    write,
)

DEDUP_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def reference_exact_dedup(texts: dict[int, str]) -> dict[int, tuple]:
    """Deduplicate by whitespace-normalized text, marking the first in input order as kept."""
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return {
        member_id: (ids[0], len(ids), member_id == ids[0])
        for ids in groups.values()
        for member_id in ids
    }


def test_keeps_smallest_id_among_duplicates(spark):
    rows = make_rows_with_edge_cases(
        ["a b", "a \t\nb", "a b ", " a b", "A b", "a\u00a0b", *["hot"] * 500]
    )
    assert collect_by_doc_id(
        exact_duplicates(frame(spark, rows)), *DEDUP_RESULT_COLUMNS
    ) == reference_exact_dedup(get_texts_by_id(rows))


def test_resolves_hash_collisions_by_content_across_restarts(spark, tmp_path):
    ingested_texts = {}
    for batch_id, ids in enumerate([range(100, 140), range(0, 90)]):
        batch = {doc_id: f"text{' ' * (1 + doc_id % 3)}{doc_id % 50}" for doc_id in ids}
        write(tmp_path / "landing" / f"{batch_id}.parquet", batch.items())
        stream = DedupStream(
            spark, f"{tmp_path}/landing", f"{tmp_path}/own", digest_length=1
        )
        stream.start().awaitTermination()
        ingested_texts |= batch
    assert collect_by_doc_id(
        stream.verdicts(), *DEDUP_RESULT_COLUMNS
    ) == reference_exact_dedup(ingested_texts)


def test_batch_replay_after_crash_is_idempotent(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing [new]"
    write(
        landing_dir / "first.parquet",
        [(7, "same"), (8, "same"), (8, "same"), (None, "same")],
    )
    stream = DedupStream(spark, str(landing_dir), str(tmp_path / "own"))
    process_batch = DedupStream._settle

    def process_batch_then_crash(*args):
        process_batch(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(DedupStream, "_settle", process_batch_then_crash)
        stream.start().awaitTermination()
    query = stream.start()
    query.awaitTermination()
    digest = hashlib.sha256(b"same").hexdigest()
    assert collect_by_doc_id(stream.verdicts(), *DEDUP_RESULT_COLUMNS, "digest") == {
        7: (7, 2, True, digest),
        8: (7, 2, False, digest),
    }
    assert len(list(Path(stream.folder).glob("log/*/_SUCCESS"))) == 2
    (state_operator,) = query.recentProgress[0]["stateOperators"]
    assert any(name.startswith("rocksdb") for name in state_operator["customMetrics"])


def test_digest_match_does_not_read_unrelated_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    write(landing_dir / "hit.parquet", [(1, "same")])
    write(landing_dir / "unrelated.parquet", [(2, "other")])
    stream = DedupStream(spark, str(landing_dir), str(tmp_path / "own"))
    stream.start().awaitTermination()
    # Corrupt the file so that any attempt to read it fails.
    (landing_dir / "unrelated.parquet").write_bytes(b"no longer Parquet")
    write(landing_dir / "new.parquet", [(0, "same")])
    stream.start().awaitTermination()
    assert collect_by_doc_id(stream.verdicts(), "keep_id") == {
        0: (1,),
        1: (1,),
        2: (2,),
    }


def test_file_rows_with_same_id_count_as_one_document(spark, tmp_path):
    rows = [(1, "apple"), (1, "pear"), (2, "apple"), (3, "pear"), (None, "pear")]
    frame(spark, rows).write.parquet(str(tmp_path / "landed"))
    result_df = find_exact_duplicates_in_files(spark, str(tmp_path / "landed"))
    actual = result_df.select("doc_id", "keep_id", "group_size").collect()
    assert sorted(map(tuple, actual)) == [(1, 1, 2), (2, 2, 1), (3, 1, 2)]
