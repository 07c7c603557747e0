"""Detect the license of every file in a directory tree using only DataFrame functions.

Each line and each paragraph of a file is treated as a *passage*, so notices are detected in
headers, footers and license files alike. Passages and templates are represented as sparse TF-IDF
vectors, and their cosine similarity is computed by joining on terms. A file without a notice
inherits its license from the nearest ancestor folder that contains a license file.
"""

import json
import math
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqledger.functions.sql import literal
from seqledger.llm.corpus import let, deduplicate_by_id
from seqledger.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    FAMILY_WORDS,
    TEMPLATES,
    VARIANT_WORDS,
    LicenseTemplate,
)
from seqledger.llm.workspace import stored, workspace
from seqledger.operators.joins import prepare_for_skew_join
from seqledger.operators.picking import (
    aggregate,
    get_max_row_per_key,
    get_min_row_per_key,
)

UNRECOGNISED = "NOASSERTION"

# Matches a word or a version number. "3.0" and "3" normalize to the same term.
_TERM_PATTERN = r"([a-zà-ÿ]+|[0-9]+(?:\.[1-9][0-9]*)?)(?:\.0)?"
# Stop words do not distinguish between licenses, so they are excluded from the terms.
_STOP_WORDS = (
    """a an and any are as at be by for from if in is it its may nor not of or that the
    this to was with you your""".split()
)
# For a term that occurs n times, the squared weight (1 + ln n) ** 2 is at most n times this value.
_MAX_WEIGHT_PER_OCCURRENCE = 4 / math.e
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_VERSION_PATTERN = r"[0-9](\.[0-9]+)?"
# The Lesser General Public License was formerly the Library General Public License.
_SPELLING_REPLACEMENTS = {"licenc": "licens", "library general": "lesser general"}
# Phrases that declare a license (recognized or not), and phrases that negate such a declaration.
_NOTICE_PATTERN = r"spdx-license-identifier|licen[cs]ed\s+under|(released|distributed) under.{0,80}licen"
_NEGATED_NOTICE_PATTERN = (
    r"(?i)\b(not|never|no longer)\s+(\w+\s+)?(licen[cs]ed|released|distributed)\s+under"
)
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[^/]*|\.(txt|md|rst|lesser|lib))?$"
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_cosine: float = 0.7,
) -> DataFrame:
    """Return the ``license`` and its provenance for each ``(doc_id, path, text)`` file.

    A passage votes for the license of its most similar template if they share more than one term
    and their cosine similarity is at least ``min_cosine``; longer passages carry more weight. The
    passage must contain the template's family name and version, match its variant, and not negate
    the license. The license with the most votes wins, with ties broken by name. Any license takes
    precedence over a bare "all rights reserved".

    ``origin`` is 'own', 'inherited' or 'none'. ``declared_by`` is the file containing the notice,
    and ``cosine`` is the similarity of its best passage. An unmatched notice or license file yields
    NOASSERTION rather than inheriting from an ancestor folder. If a folder has several license
    files, the recognized one with the smallest ID is used. Paths are split on slashes, ignoring
    empty segments.

    Null or empty text has no notice, and text length is unlimited. A file with a null path neither
    inherits nor propagates a license. IDs follow the rules of ``seqledger.llm.corpus``.
    """
    files = deduplicate_by_id(
        files.selectExpr("doc_id", "string(path)", "string(text)")
    )
    declared_df = _detect_declared_licenses(
        files, _TemplateVectors(templates), min_cosine
    )
    segments = F.array_remove(F.split("path", "/"), "")
    folder = F.array_join(
        F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0))), "/"
    )
    is_license_file = F.col("path").rlike(_LICENSE_FILE_PATTERN)
    license_name = F.coalesce(
        "license", F.when(is_license_file | F.col("has_notice"), UNRECOGNISED)
    )
    own_license = F.struct(
        license_name.alias("license"), F.col("doc_id").alias("declared_by"), "cosine"
    )
    has_notice = let(
        F.lower("text"),
        lambda text: text.contains("licen") & text.rlike(_NOTICE_PATTERN),
    )
    flagged_df = stored(
        files.select("doc_id", "path", has_notice.alias("has_notice")), "marked"
    )
    own_licenses_df = flagged_df.join(declared_df, "doc_id", "left").select(
        "doc_id",
        "path",
        folder.alias("folder"),
        F.when(license_name.isNotNull(), own_license).alias("own"),
    )
    inherited_df = _find_nearest_license(
        own_licenses_df.select("folder").distinct(),
        own_licenses_df.where(is_license_file),
    )
    origin_expr = "CASE WHEN own IS NOT NULL THEN 'own' WHEN above IS NOT NULL THEN 'inherited' END"
    return (
        own_licenses_df.join(prepare_for_skew_join(inherited_df), "folder", "left")
        .withColumn("found", F.coalesce("own", "above"))
        .selectExpr(
            "doc_id", "path", "found.*", f"coalesce({origin_expr}, 'none') AS origin"
        )
    )


class _TemplateVectors:
    """L2-normalized TF-IDF vectors of the templates. IDF is computed from the templates only."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        term_counts = [
            Counter(_tokenize_template(template.text)) for template in templates
        ]
        if not term_counts or not all(term_counts):
            raise ValueError("there must be templates, and each must hold a word")
        doc_freqs = Counter(term for counts in term_counts for term in counts)
        self.idf = {
            term: 1 + math.log((1 + len(term_counts)) / (1 + n))
            for term, n in doc_freqs.items()
        }
        self.unknown_idf = max(self.idf.values())
        self.templates = templates
        self.vectors = [self._unit_vector(counts) for counts in term_counts]

    def rarities(self, spark: SparkSession) -> DataFrame:
        rows = [{"term": term, "idf": idf} for term, idf in self.idf.items()]
        return _create_literal_df(spark, "term string, idf double", rows)

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return each template's term weights, with the required terms and variant count to match."""
        rows = [
            {
                "template": template_id,
                "license": template.license,
                "only_supports": template.only_supports,
                "n_required": sum(map(_is_required_term, vector)),
                "n_variants": sum(term in VARIANT_WORDS for term in vector),
                "term": term,
                "is_required": _is_required_term(term),
                "share": weight,
            }
            for template_id, (template, vector) in enumerate(
                zip(self.templates, self.vectors)
            )
            for term, weight in vector.items()
        ]
        schema = """template int, license string, only_supports boolean, n_required int,
            n_variants long, term string, is_required boolean, share double"""
        return _create_literal_df(spark, schema, rows)

    def _unit_vector(self, term_counts: Counter) -> dict[str, float]:
        weights = {
            term: (1 + math.log(n)) * self.idf[term] for term, n in term_counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


def _detect_declared_licenses(
    files: DataFrame, vectors: _TemplateVectors, min_cosine: float
) -> DataFrame:
    """Materialize ``doc_id``, ``license`` and ``cosine`` for files with a recognized notice."""
    spark = files.sparkSession
    passage_keys = ["doc_id", "passage"]
    passage_window = Window.partitionBy(*passage_keys)
    with workspace(spark, "licenses") as materialize:
        passages_df = materialize(
            _extract_candidate_passages(files, list(vectors.idf), min_cosine)
        )
        idf = F.coalesce("idf", F.lit(vectors.unknown_idf))
        tfidf_df = (
            passages_df.repartition(*passage_keys)
            .select(*passage_keys, F.explode("terms").alias("term"))
            .groupBy(*passage_keys, "term")
            .count()
            .join(F.broadcast(vectors.rarities(spark)), "term", "left")
            .withColumn("weight", (1 + F.log("count")) * idf)
            .withColumn(
                "norm", F.sqrt(F.sum(F.col("weight") ** 2).over(passage_window))
            )
            .withColumn(
                "n_variants",
                F.count_if(F.col("term").isin(VARIANT_WORDS)).over(passage_window),
            )
        )
        # Round so that equivalent templates tie regardless of floating-point summation order.
        similarities_df = aggregate(
            tfidf_df.join(F.broadcast(vectors.weights(spark)), ["term", "n_variants"]),
            [*passage_keys, "norm", "template", "license", "only_supports"],
            "round(sum(weight * share / norm), 9) AS cosine",
            "count(*) >= 2 AND count_if(is_required) = max(n_required) AS fits",
        ).where(f"cosine >= {min_cosine} AND fits")
        votes_df = (
            similarities_df.withColumn("nearest", F.max("cosine").over(passage_window))
            .where("cosine = nearest")
            .dropDuplicates([*passage_keys, "license"])
        )
        vote_totals_df = aggregate(
            votes_df,
            ["doc_id", "license"],
            "round(sum(cosine * norm), 6) AS votes",
            "max(cosine) AS cosine",
            "every(only_supports) AS only_supported",
        ).where("NOT only_supported")
        order_by = [f"license = {literal(ALL_RIGHTS_RESERVED)}", "-votes", "license"]
        best_matches_df = get_min_row_per_key(vote_totals_df, ["doc_id"], order_by)
        return stored(best_matches_df.select("doc_id", "license", "cosine"), "declared")


def _extract_candidate_passages(
    files: DataFrame, vocabulary: list[str], min_cosine: float
) -> DataFrame:
    """Return ``doc_id``, ``passage`` index and ``terms`` for passages that could match a template.

    Cosine similarity is bounded by the fraction of a passage's norm within the template vocabulary,
    and no term has a higher IDF than an unknown one. This prunes ordinary text before any shuffle.
    """

    def is_candidate(words: Column) -> Column:
        n_known = F.size(F.filter(words, lambda word: word.isin(vocabulary)))
        unknown_words = F.filter(
            words, lambda word: ~word.isin(*vocabulary, *_STOP_WORDS)
        )
        threshold = F.size(F.array_distinct(unknown_words)) * min_cosine**2
        bound_factor = _MAX_WEIGHT_PER_OCCURRENCE * (1 - min_cosine**2)
        return let(n_known, lambda n: (n >= 2) & (n * bound_factor >= threshold))

    normalized = F.lower("piece")
    for spelling, canonical in _SPELLING_REPLACEMENTS.items():
        normalized = F.replace(normalized, F.lit(spelling), F.lit(canonical))
    words = F.regexp_extract_all(normalized, F.lit(_TERM_PATTERN), 1)
    terms = F.filter(words, lambda word: ~word.isin(_STOP_WORDS))
    passages = F.array_union(
        F.split("text", "\n"), F.split("text", _PARAGRAPH_BREAK_PATTERN)
    )
    return (
        files.select("doc_id", F.posexplode(passages).alias("passage", "piece"))
        .where(
            let(words, is_candidate) & ~F.col("piece").rlike(_NEGATED_NOTICE_PATTERN)
        )
        .select("doc_id", "passage", terms.alias("terms"))
    )


def _find_nearest_license(
    folders_df: DataFrame, license_files_df: DataFrame
) -> DataFrame:
    """Return, as ``above``, the license of the nearest license file in or above each ``folder``."""
    order_by = [f"own.license = {literal(UNRECOGNISED)}", "own.declared_by"]
    folder_licenses_df = get_min_row_per_key(
        license_files_df.select("folder", "own"), ["folder"], order_by
    )
    segments = F.array_remove(F.split("folder", "/"), "")
    ancestors_df = (
        folders_df.where("folder IS NOT NULL")
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(segments))))
        .withColumn("ancestor", F.array_join(F.slice(segments, 1, F.col("depth")), "/"))
        .join(
            prepare_for_skew_join(folder_licenses_df.toDF("ancestor", "above")),
            "ancestor",
        )
    )
    return get_max_row_per_key(ancestors_df, ["folder"], ["depth"]).select(
        "folder", "above"
    )


def _tokenize_template(text: str) -> list[str]:
    normalized = text.lower()
    for spelling, canonical in _SPELLING_REPLACEMENTS.items():
        normalized = normalized.replace(spelling, canonical)
    return [
        word
        for word in re.findall(_TERM_PATTERN, normalized)
        if word not in _STOP_WORDS
    ]


def _is_required_term(term: str) -> bool:
    return (
        term in FAMILY_WORDS
        or term in VARIANT_WORDS
        or bool(re.fullmatch(_VERSION_PATTERN, term))
    )


def _create_literal_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Embed a small table in the query plan so executors can read it without a Python worker."""
    parsed_rows = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))
