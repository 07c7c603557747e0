"""Allow or block pages by host and path rules, without joining the pages to the rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqledger.llm.cascade import BloomCascade, apply_cascades
from seqledger.llm.corpus import ascii_lower

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_cascade_bytes: int = 256 * 1024**2,
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host follows the first ``://`` of ``url`` and is ASCII-lowercased; the path ends at ``?`` or
    ``#``. A ``(host, path, verdict)`` row of ``rules`` matches its host and all subdomains by path
    prefix. The longest rule wins, with ties broken by the longer host. A rule listed with both
    verdicts blocks. Pages that match no rule get the ``default`` verdict.

    Each page is expanded into candidate rule keys. One Bloom filter cascade, built over the keys of
    all pages, tests which keys are rules; a second tests which rules block. ``pages`` is therefore
    read more than once and must not change between reads. Each cascade is limited to
    ``max_cascade_bytes``; larger rule sets are sharded across several cascades, which are applied
    in sequence with the same result.

    A null URL, or one without ``://``, has an empty host and path. Rows are evaluated independently,
    so null and duplicate ids pass through, and other columns are ignored. Rules without a host or a
    known verdict are ignored; a null rule path matches every path. Either table may be empty.
    """
    rules = _filter_valid_rules(rules)
    max_host_length, path_lengths = rules.agg(
        F.coalesce(F.max(F.length("host")), F.lit(0)), F.collect_set(F.length("path"))
    ).first()
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_df = pages.select(
        "page_id",
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    candidate_keys = _candidate_rule_keys(max_host_length, path_lengths)
    all_keys_df = parsed_df.select(F.explode(candidate_keys).alias("key"))

    def match_rules(df: DataFrame, cascade: BloomCascade) -> DataFrame:
        df = df.withColumn(
            "fit", cascade.first_listed(_sort_by_specificity(candidate_keys))
        )
        best_rule = F.get(
            _sort_by_specificity(F.array_compact(F.array("rule", "fit"))), 0
        )
        return df.withColumn("rule", best_rule).drop("fit")

    def mark_blocked(df: DataFrame, cascade: BloomCascade) -> DataFrame:
        is_blocked = cascade.first_listed(F.array_compact(F.array("rule"))).isNotNull()
        return df.withColumn(
            "verdict", F.when(is_blocked, BLOCK).otherwise(F.col("verdict"))
        )

    rule_cascades = BloomCascade.covering(rules, all_keys_df, max_cascade_bytes)
    with_rule_df = apply_cascades(
        parsed_df.withColumn("rule", F.lit(None).cast("string")),
        rule_cascades,
        match_rules,
    )
    with_verdict_df = with_rule_df.withColumn(
        "verdict", F.when(F.isnull("rule"), default).otherwise(ALLOW)
    )
    blocklist_cascades = BloomCascade.covering(
        rules.where(rules.verdict == BLOCK), rules, max_cascade_bytes
    )
    return apply_cascades(with_verdict_df, blocklist_cascades, mark_blocked)


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Normalize rules, drop invalid ones and add a ``key`` whose first slash starts the path."""
    host = ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return (
        rules.select(host.alias("host"), path.alias("path"), "verdict")
        .where("host RLIKE '^[^/]+$' AND (path = '' OR startswith(path, '/'))")
        .where(F.col("verdict").isin(ALLOW, BLOCK))
        .withColumn("key", F.concat("host", "path"))
    )


def _candidate_rule_keys(max_host_length: int, path_lengths: list[int]) -> Column:
    """Combine the host and its parent domains with every path prefix that a rule could have."""
    # Any domain truncated here is still longer than every rule's host, so it cannot match one.
    host = F.right("host", F.lit(max_host_length + 1))
    lengths = F.lit(path_lengths or [0])
    n_lengths = len(path_lengths) or 1

    # Use one flat transform, since Spark cannot pass the result of nested ones to a Python UDF.
    def build_key(index: Column) -> Column:
        n_labels = F.floor(index / n_lengths).cast("int") + 1
        domain = F.call_function("substring_index", host, F.lit("."), -n_labels)
        return F.concat(domain, F.left("path", lengths[index % n_lengths]))

    n_keys = F.size(F.split(host, r"\.")) * n_lengths
    return F.transform(F.sequence(F.lit(0), n_keys - 1), build_key)


def _sort_by_specificity(rules: Column) -> Column:
    def build_sort_key(rule: Column) -> Column:
        host = F.substring_index(rule, "/", 1)
        return F.struct(F.length(rule), F.length(host), rule.alias("rule"))

    return F.sort_array(F.transform(rules, build_sort_key), asc=False)["rule"]
