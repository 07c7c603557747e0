"""Regex-based secret scanning, prefiltered by a trigram index.

Each rule's pattern is compiled to a Boolean trigram query. The posting lists of those trigrams are
intersected, and the pattern runs only on the resulting candidate documents. A rule with no required
trigram falls back to a full scan. All steps use built-in Spark functions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqledger.llm import trigram_index
from seqledger.llm.corpus import select_texts
from seqledger.llm.trigram_query import MATCH_ALL, build_trigram_query, trigrams_in
from seqledger.llm.workspace import broadcast_if_small, stored


class SecretRule(NamedTuple):
    """A detection rule for one type of secret.

    Attributes:
        kind: The label assigned to matching spans.
        pattern: A regular expression in Spark's syntax. It must not match the empty string.
        group: The capture group containing the secret, by default the whole match. It must end
            where the match ends; use a lookahead for any trailing context.
        min_length: The minimum secret length. Matches with a shorter secret are dropped, and their
            text is not rescanned.
        whole_match: Whether the span covers the whole match, including context before the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identifiable by their documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+"
    ),
    SecretRule("github", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"(?<!\w)AIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?<!\w)[Bb]earer ([\w.~+/-]{20,}=*)", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", group=1),
)
RULES = (*BASE_RULES, *FORMAT_RULES)


def index_documents(docs: DataFrame) -> DataFrame:
    """Build a full trigram index, which can be persisted and reused for scans with any rules."""
    return trigram_index.postings(select_texts(docs))


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return the secret ``spans`` (``kind``, ``start``, ``end``) for each ``doc_id``.

    Each rule yields its leftmost non-overlapping matches; spans from different rules may overlap.
    Offsets are zero-based code point positions with an exclusive end. Spans are sorted by start,
    then by rule order. ``index`` must be the output of ``index_documents`` for the same documents.
    If it is omitted, only the trigrams required by ``rules`` are indexed.

    Texts that are null, empty or free of secrets have no spans. Texts are scanned in full regardless
    of length. Missing and duplicate ids, extra columns and empty tables are handled as described in
    ``seqledger.llm.corpus``.
    """
    return _find_spans(select_texts(docs), rules, index)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Return each ``doc_id`` with its redacted ``text`` and the number of masks, ``n_masked``.

    Overlapping or adjacent spans share one mask. Edge cases are handled as in ``find_secrets``.
    """
    texts = select_texts(docs)
    spans = _find_spans(texts, rules, None).select("doc_id", F.inline("spans"))
    span_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.expr(
        "IF(start <= reached, NULL, struct(coalesce(reached, 0) AS start, start AS end))"
    )
    unmasked_ranges = (
        spans.withColumn("reached", prev_max_end)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(gap)).alias("gaps"), F.max("end").alias("tail")
        )
    )
    unmasked_ranges = broadcast_if_small(
        stored(unmasked_ranges, "secrets"), weight="size(gaps)"
    )
    unmasked_parts = F.expr(
        "transform(gaps, gap -> substr(text, gap.start + 1, gap.end - gap.start))"
    )
    redacted_text = F.array_join(
        F.array_append(unmasked_parts, F.expr("substr(text, tail + 1)")), mask
    )
    return texts.join(unmasked_ranges, "doc_id", "left").select(
        "doc_id",
        F.coalesce(redacted_text, "text").alias("text"),
        F.coalesce(F.array_size("gaps"), F.lit(0)).alias("n_masked"),
    )


def _find_spans(
    texts: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Find secret spans, shuffling only match lengths and using their running sum as offsets."""
    if not rules:
        raise ValueError("a scan needs at least one rule")
    texts, is_candidate = _join_index_candidates(texts, rules, index)
    rule_matches = (
        _extract_matches(rule_index, rule, is_candidate[rule])
        for rule_index, rule in enumerate(rules)
    )
    matches = texts.select(
        "doc_id", F.inline_outer(F.flatten(F.array_compact(F.array(*rule_matches))))
    )
    match_window = Window.partitionBy("doc_id", "rule").orderBy("position")
    with_offsets = matches.repartition("doc_id").withColumn(
        "end", F.sum("advance").over(match_window)
    )
    span = F.struct(
        (F.col("end") - F.col("length")).alias("start"), "rule", "kind", "end"
    )
    sorted_spans = F.sort_array(F.collect_list(F.when(F.col("is_long_enough"), span)))
    output_fields = ("kind", "start", "end")
    spans = F.transform(
        sorted_spans,
        lambda s: F.struct(*(s[name].alias(name) for name in output_fields)),
    )
    return with_offsets.groupBy("doc_id").agg(spans.alias("spans"))


def _join_index_candidates(
    texts: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> tuple[DataFrame, dict[SecretRule, Column]]:
    """Return the texts joined to the index lookup results, and a candidate predicate per rule."""
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    index_queries = {
        rule: query for rule, query in queries.items() if query != MATCH_ALL
    }
    is_candidate = dict.fromkeys(rules, F.lit(True))
    if not index_queries:
        return texts, is_candidate
    if index is None:
        index = trigram_index.postings(
            texts, set().union(*map(trigrams_in, index_queries.values()))
        )
    blocks = stored(
        trigram_index.find_candidate_blocks(index, list(index_queries.values())),
        "candidates",
    )
    blocks = broadcast_if_small(blocks, weight="1 + size(admitted) div 4")
    is_candidate |= {
        rule: trigram_index.matches_query(i) for i, rule in enumerate(index_queries)
    }
    with_block_id = texts.withColumn("block", F.expr(trigram_index.BLOCK_ID_EXPR))
    return with_block_id.join(blocks, "block", "left"), is_candidate


def _extract_matches(rule_index: int, rule: SecretRule, is_candidate: Column) -> Column:
    """Return an array column of the rule's matches, or null if there are none.

    ``advance`` is the distance from the end of the previous match to the end of the current one.
    """
    segments = F.regexp_extract_all("text", F.lit(rf"\G(?s:.*?)(?:{rule.pattern})"), 0)
    secrets = F.regexp_extract_all("text", F.lit(rule.pattern), rule.group)
    match_arrays = [segments.alias("stretch"), secrets.alias("secret")]
    if rule.whole_match:
        match_arrays.append(
            F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("whole")
        )

    def build_match_struct(match: Column, position: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            position.alias("position"),
            F.length(match["stretch"]).alias("advance"),
            F.length(match["whole" if rule.whole_match else "secret"]).alias("length"),
            (F.length(match["secret"]) >= rule.min_length).alias("is_long_enough"),
        )

    matches = F.transform(F.arrays_zip(*match_arrays), build_match_struct)
    return F.when(is_candidate & F.col("text").rlike(rule.pattern), matches)
