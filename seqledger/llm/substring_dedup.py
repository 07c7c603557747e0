"""Exact substring deduplication using sharded suffix automata.

Reference sections are those containing the first occurrence of a repeated passage. They are
partitioned into shards of bounded size, and executors build a suffix automaton for each shard.
Documents then probe the automata, and matching statistics computed on the actual words determine
which spans are removed.

Probing every shard with every document would be quadratic in the corpus size, so fingerprints route
each section only to the shards that can match it; see ``section_routing``.
"""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.llm.corpus import WORD_PATTERN, encode_texts, select_texts
from seqledger.llm.section_routing import find_earlier_sections
from seqledger.llm.suffix_automaton import SuffixAutomaton
from seqledger.llm.tasks import Rows, map_groups, map_rows
from seqledger.llm.workspace import broadcast_if_small, stored, workspace
from seqledger.operators.joins import prepare_for_skew_join

Span = tuple[int, int]

_SECTIONS_PER_PROBE_BATCH = 1024
_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_SHARD_SCHEMA = "shard long, automaton binary, contents array<array<long>>"
_RESULT_SCHEMA = (
    "doc_id long, text binary, n_words long, n_removed long,"
    " removed_spans array<struct<start: long, stop: long>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 20,
    section_size: int = 256,
    sections_per_shard: int = 256,
    max_broadcast_bytes: int = 64 * 1024**2,
) -> DataFrame:
    """Remove passages that occur earlier in the corpus.

    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed``
    and ``removed_spans``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it
    falls in a window of ``min_words`` words that also starts earlier, either in a smaller ``doc_id``
    or in the same document. Windows are matched against the original input. ``removed_spans`` are
    maximal and use zero-based word offsets with an exclusive ``stop``. Whitespace in the remaining
    text is preserved.

    A shard holds about ``sections_per_shard`` sections of ``section_size`` words, so its size is
    independent of document length. The automata are broadcast if their total size is at most
    ``max_broadcast_bytes``; otherwise each is sent only to the tasks that probe it.

    Fingerprint collisions never cause false removals. They can hide a duplicate only by misrouting
    every window that two sections share. Nothing is removed from null, empty or short texts. Ids are
    handled as described in ``seqledger.llm.corpus``.
    """
    texts = select_texts(docs)
    with workspace(docs.sparkSession, "passages") as materialize:
        routes = materialize(find_earlier_sections(texts, min_words, section_size))
        roles = materialize(_assign_section_roles(routes, sections_per_shard))
        sections = materialize(
            _with_section_words(roles, texts, section_size + min_words - 1)
        )
        reference_sections = sections.where("is_reference").select(
            "shard", "doc_id", "start", "words"
        )
        shards = materialize(
            map_groups(reference_sections, "shard", _build_shard, _SHARD_SCHEMA)
        )
        (n_bytes,) = shards.selectExpr("coalesce(sum(length(automaton)), 0)").first()
        if n_bytes <= max_broadcast_bytes:
            shards = F.broadcast(shards)
        probe_batches = _batch_probe_sections(sections.where("NOT is_reference")).join(
            shards, "shard"
        )
        spans = map_rows(
            probe_batches.select("automaton", "contents", "visitors"),
            partial(_probe_shards, min_words),
            "doc_id long, span array<long>",
        )
        spans_by_doc = stored(
            spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans")), "cuts"
        )
    spans_by_doc = broadcast_if_small(spans_by_doc, "size(spans)")
    result = map_rows(
        encode_texts(texts).join(spans_by_doc, "doc_id", "left"),
        _remove_spans,
        _RESULT_SCHEMA,
    )
    return stored(result.withColumn("text", F.col("text").cast("string")), "shortened")


def _assign_section_roles(routes: DataFrame, sections_per_shard: int) -> DataFrame:
    """Return the ``roles`` of each document's sections.

    A section is a reference in at most one shard and may probe any number of shards.
    """
    n_sections = routes.select("earlier_id", "earlier_start").distinct().count()
    n_shards = max(1, math.ceil(n_sections / sections_per_shard))
    roles = routes.selectExpr(
        f"pmod(xxhash64(earlier_id, earlier_start), {n_shards}) AS shard",
        "stack(2, earlier_id, earlier_start, true, doc_id, start, false)"
        " AS (doc_id, start, is_reference)",
    )
    role = F.struct("start", "shard", "is_reference")
    return roles.groupBy("doc_id").agg(F.collect_set(role).alias("roles"))


def _with_section_words(roles: DataFrame, texts: DataFrame, n_words: int) -> DataFrame:
    """Explode to one row per role and add the section's space-separated ``words``."""
    words = F.slice("all_words", F.col("start").cast("int") + 1, n_words)
    return (
        texts.join(broadcast_if_small(roles, "size(roles)"), "doc_id")
        .select(
            "doc_id",
            "roles",
            F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("all_words"),
        )
        .select("doc_id", "all_words", F.inline("roles"))
        .withColumn("words", F.array_join(words, " ").cast("binary"))
        .drop("all_words")
    )


def _batch_probe_sections(probe_sections: DataFrame) -> DataFrame:
    """Group probe sections into bounded batches per ``shard``, splitting hot shards as needed."""
    n_batches = F.ceil(F.count("*") / _SECTIONS_PER_PROBE_BATCH).alias("n_lists")
    return (
        probe_sections.join(
            prepare_for_skew_join(probe_sections.groupBy("shard").agg(n_batches)),
            "shard",
        )
        .groupBy("shard", F.pmod(F.xxhash64("start", "doc_id"), F.col("n_lists")))
        .agg(F.collect_list(F.struct("doc_id", "start", "words")).alias("visitors"))
    )


def _build_shard(shard: int, sections: Rows) -> Rows:
    """Build one automaton over the sections in corpus order, recording each section's offset."""
    symbols = []
    section_offsets = []
    interned_words = {}
    for section_index, (doc_id, start, words) in enumerate(sorted(sections)):
        section_offsets.append([doc_id, start, len(symbols)])
        symbols += [interned_words.setdefault(word, word) for word in words.split()]
        # An integer sentinel never equals a word, so matches cannot cross section boundaries.
        symbols.append(section_index)
    yield shard, SuffixAutomaton.of(symbols).to_bytes(), section_offsets


def _probe_shards(min_words: int, visits: Rows) -> Rows:
    for automaton_bytes, section_offsets, probe_sections in visits:
        automaton = SuffixAutomaton.from_bytes(automaton_bytes)
        for doc_id, start, words in map(dict.values, probe_sections):
            windows = _find_repeated_windows(
                automaton, section_offsets, doc_id, start, words, min_words
            )
            for span in _merge_spans(windows):
                yield doc_id, span
        del automaton


def _find_repeated_windows(
    automaton: SuffixAutomaton,
    section_offsets: list[list[int]],
    doc_id: int,
    start: int,
    words: bytes,
    width: int,
) -> Iterator[Span]:
    """Yield the section's windows that occur in the shard at an earlier corpus position."""
    section_index = bisect_left(section_offsets, [doc_id, start])
    *section_key, boundary = (
        section_offsets[section_index]
        if section_index < len(section_offsets)
        else [math.inf]
    )
    in_shard = section_key == [doc_id, start]
    statistics = automaton.matching_statistics(words.split(), width)
    for end, (match_length, first_end) in enumerate(statistics):
        if match_length == width and first_end < boundary + end * in_shard:
            yield start + end + 1 - width, start + end + 1


def _merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    merged: list[list[int]] = []
    for start, stop in spans:
        if not merged or start > merged[-1][1]:
            merged.append([start, stop])
        elif stop > merged[-1][1]:
            merged[-1][1] = stop
    return [(start, stop) for start, stop in merged]


def _remove_spans(documents: Rows) -> Rows:
    for doc_id, text, spans in documents:
        is_whitespace = _IS_WHITESPACE.take(np.frombuffer(b" " + text, np.uint8))
        offsets = np.append(
            np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
        )
        removed_spans = _merge_spans(sorted(spans or ()))
        bounds = [
            0,
            *(offsets[word_index] for span in removed_spans for word_index in span),
            len(text),
        ]
        remaining_text = b"".join(
            text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2])
        )
        yield doc_id, remaining_text, len(offsets) - 1, sum(
            stop - start for start, stop in removed_spans
        ), removed_spans
