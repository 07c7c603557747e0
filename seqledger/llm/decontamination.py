"""Detect benchmark contamination in documents using only DataFrame functions.

Benchmark items are much smaller than documents, so Jaccard similarity is uninformative. This module
uses containment: the fraction of an item's shingles that appear in the document. A bottom-k MinHash
sketch is a uniform sample of the item's shingles, so the fraction of the sketch found in a document
estimates containment regardless of document length (Broder, "On the resemblance and containment of
documents", 1997).

Items are partitioned by size, in powers of two. Each partition's sketch length is derived from its
upper size bound and exceeds the number of shingles that may be missing from a match. Every match
therefore has a known minimum number of sketch hits, so there are no false negatives. Candidates
are then verified against the actual shingles.

Benchmarks are often generated from templates. A *frequent* shingle, shared by many items, would
join every document containing it to all of those items, so sketches use them only when necessary.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqledger.llm.corpus import to_exact_fraction, select_texts
from seqledger.llm.workspace import Materializer, broadcast_if_small, stored, workspace
from seqledger.operators.joins import prepare_for_skew_join, union_all, filter_by_keys

# Thai, kana and Chinese are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\u0E01-\u0E4E\u3041-\u30FA\u3400-\u9FFF"
_WORD_PATTERN = rf"[{_UNSPACED_SCRIPT_RANGES}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+"
# Phrases with fewer words are too common to indicate contamination within a longer text.
MIN_WORDS = 3
# Sketch hashes beyond the allowed misses, so a single chance hit does not produce a candidate.
_EXTRA_SKETCH_HASHES = 3
# A shingle is frequent if it appears in more than this many distinct items.
_MAX_ITEMS_PER_HASH = 8


def contaminations(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the ``containment`` of each ``(doc_id, item_id)`` pair that meets ``threshold``.

    Shingles are sequences of ``width`` words. Words are lowercased runs of letters and digits, so
    matching ignores case, punctuation and line breaks. An item shorter than ``width`` must appear
    in full; below ``MIN_WORDS``, it only matches a document consisting of exactly those words. Null
    texts and texts without words match nothing. Texts may be of any length.

    Items with a null id are ignored, and an item with several texts uses its highest containment.
    Document ids follow the rules in ``seqledger.llm.corpus``. Either input may be empty.
    """
    return _find_contaminations(
        select_texts(docs), benchmark, width, to_exact_fraction(threshold)
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Aggregate ``contaminations`` into one row per document.

    Returns ``doc_id``, ``contaminated``, ``n_items``, ``best_item`` and ``containment``. The best
    item has the highest containment, with ties broken by the smallest ``item_id``. ``best_item``
    and ``containment`` are null for uncontaminated documents.
    """
    texts = select_texts(docs)
    best_item = F.min_by("item_id", F.struct(-F.col("containment"), "item_id"))
    match_summary = (
        _find_contaminations(texts, benchmark, width, to_exact_fraction(threshold))
        .groupBy("doc_id")
        .agg(F.count("*"), best_item, F.max("containment"))
        .toDF("doc_id", "n_items", "best_item", "containment")
    )
    return texts.join(match_summary, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "best_item",
        "containment",
    )


def build_sketches(shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Select each form's sketch hashes from ``(form, size, hash)`` rows and add ``min_hits``.

    A document containing the item matches at least ``min_hits`` hashes, whichever are selected.
    """
    hashes = shingles.select("form", "size", "hash")
    frequent_hashes = (
        hashes.groupBy("hash").count().where(F.col("count") > _MAX_ITEMS_PER_HASH)
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), "hash")
    size = F.col("size")
    upper_bound = F.col("partition_size")
    n_rare = F.col("n_own")
    max_missing = size - _min_shared_shingles(size, threshold)
    full_length = (
        upper_bound
        - _min_shared_shingles(upper_bound, threshold)
        + _EXTRA_SKETCH_HASHES
    )
    sketch_length = F.when(
        n_rare > max_missing, F.least(full_length, n_rare)
    ).otherwise(full_length)
    return (
        hashes.join(prepare_for_skew_join(frequent_hashes), "hash", "left")
        .groupBy("form", "size")
        .agg(
            F.sort_array(F.collect_set(sort_key))["hash"].alias("hashes"),
            F.count_if(F.isnull("count")).alias("n_own"),
        )
        .withColumn(
            "partition_size", F.pow(F.lit(2), F.ceil(F.log2(size))).cast("long")
        )
        .withColumn("sketch", F.slice("hashes", 1, sketch_length.cast("int")))
        .withColumn("min_hits", F.size("sketch") - max_missing)
        .select(F.explode("sketch").alias("hash"), "form", "min_hits")
    )


def _find_contaminations(
    texts: DataFrame, benchmark: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Find matches per shingle width. Items of ``MIN_WORDS`` to ``width`` words use their length."""
    n_words = F.size("words")
    item_width = F.when(n_words.between(MIN_WORDS, width), n_words).otherwise(width)
    tokenized_items = _split_into_words(
        benchmark.where("item_id IS NOT NULL"), "item_id"
    ).where(n_words > 0)
    widths = [
        n for (n,) in tokenized_items.select(item_width).distinct().collect()
    ] or [width]
    return union_all(
        _find_contaminations_for_width(
            texts, tokenized_items.where(item_width == n), n, threshold
        )
        for n in widths
    )


def _find_contaminations_for_width(
    texts: DataFrame, tokenized_items: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    with workspace(texts.sparkSession, "decontamination") as materialize:
        items = materialize(_shingle_benchmark_items(tokenized_items, width))
        # Deduplicate the items so each is searched for only once.
        unique_items = items.select("form", "shingles").dropDuplicates(["form"])
        size = F.size("shingles").cast("long").alias("size")
        shingles = materialize(unique_items.select("form", size, F.inline("shingles")))
        candidates = materialize(
            _find_candidates(
                texts, materialize(build_sketches(shingles, threshold)), width
            )
        )
        return stored(
            _count_shared_shingles(texts, candidates, shingles, width, materialize)
            .where(F.col("shared") >= _min_shared_shingles(F.col("size"), threshold))
            .join(items.select("form", "item_id"), "form")
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.col("shared") / F.col("size")).alias("containment")),
            "contaminations",
        )


def _shingle_benchmark_items(tokenized_items: DataFrame, width: int) -> DataFrame:
    """Return each ``item_id`` with its distinct ``shingles`` and ``form``, a hash of its words."""
    fingerprint = F.unhex(F.sha2(F.array_join("words", " "), 256))
    shingles = F.array_distinct(_shingle_array(width))
    return tokenized_items.select(
        "item_id", fingerprint.alias("form"), shingles.alias("shingles")
    )


def _find_candidates(
    texts: DataFrame, sketch_index: DataFrame, width: int
) -> DataFrame:
    """Return the ``(doc_id, form)`` pairs whose sketches share at least ``min_hits`` hashes.

    A document's sketch consists of its hashes up to the maximum hash in any item's sketch.
    """
    (max_hash,) = sketch_index.agg(F.max("hash")).first()
    return (
        _explode_shingles(texts, width)
        .where(F.col("hash") <= F.lit(max_hash))
        .join(broadcast_if_small(sketch_index), "hash")
        .groupBy("doc_id", "form", "min_hits")
        .agg(F.count_distinct("hash").alias("hits"))
        .where("hits >= min_hits")
        .select("doc_id", "form")
    )


def _count_shared_shingles(
    texts: DataFrame,
    candidates: DataFrame,
    shingles: DataFrame,
    width: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the item's ``size`` and the number of ``shared`` shingles for each candidate pair.

    Each text is shingled once, so the cost for a document that quotes an entire benchmark is the
    sum of the document and item lengths rather than their product.
    """
    candidate_ids = materialize(candidates.select("doc_id").distinct())
    candidate_hashes = materialize(
        filter_by_keys(shingles, candidates.select("form")).select("hash").distinct()
    )
    doc_shingles = (
        _explode_shingles(
            texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi"), width
        )
        .join(broadcast_if_small(candidate_hashes), "hash", "left_semi")
        .select("doc_id", "shingle")
    )
    shared_shingles = filter_by_keys(candidates.join(shingles, "form"), doc_shingles)
    return shared_shingles.groupBy("doc_id", "form", "size").agg(
        F.count("*").alias("shared")
    )


def _min_shared_shingles(size: Column, threshold: Fraction) -> Column:
    """Return the minimum number of shingles, out of ``size``, needed to meet the threshold."""
    scaled = size * threshold.numerator + threshold.denominator - 1
    return F.call_function("div", scaled, F.lit(threshold.denominator))


def _split_into_words(df: DataFrame, id_col: str) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower(F.col("text").cast("string")), F.lit(_WORD_PATTERN), 0
    )
    return df.select(id_col, words.alias("words"))


def _explode_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return one ``(doc_id, shingle, hash)`` row per shingle start position."""
    shingle, shingle_hash = _shingle_text_and_hash(F.col("start"), width)
    return (
        _split_into_words(texts, "doc_id")
        .select("doc_id", "words", F.explode(_shingle_starts(width)).alias("start"))
        # Explode a single-element array so the optimizer does not recompute the hash at each use.
        .select("*", F.explode(F.array(shingle_hash)).alias("hash"))
        .select("doc_id", shingle.alias("shingle"), "hash")
    )


def _shingle_starts(width: int) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))


def _shingle_text_and_hash(start: Column, width: int) -> tuple[Column, Column]:
    """Return a shingle's text and hash. Hashing the words directly avoids building the text."""
    words = [F.get("words", start + offset) for offset in range(width)]
    return F.concat_ws(" ", *words), F.xxhash64(*words)


def _shingle_array(width: int) -> Column:
    shingles = F.transform(
        _shingle_starts(width),
        lambda start: F.struct(*_shingle_text_and_hash(start, width)),
    )
    return shingles.cast("array<struct<shingle: string, hash: long>>")
