"""Replace PII with format-preserving pseudonyms using only DataFrame functions.

A pseudonym depends only on the value and the key. Equal values therefore map consistently across
documents and runs, and distinct values stay distinct, without a lookup table or a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqledger.llm.corpus import let
from seqledger.llm.feistel import FeistelCipher, derive_working_key
from seqledger.llm.pii_formats import PII_FORMATS, UNTREATED, PiiFormat


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Return ``doc_id``, pseudonymized ``text``, ``n_replaced`` and the PII ``kinds`` for each row.

    Card numbers, IBANs, social security numbers, IPv4 addresses, dates, phone numbers and email
    addresses are replaced with valid values in the same format. Invalid matches, such as a card
    number with a wrong check digit or February 30, are left unchanged and do not mask overlapping
    values. When valid values overlap, the first takes precedence. As with any random permutation,
    a value maps to itself with probability 1/N, where N is the number of values in its format. An
    email address whose local part is entirely in an unsupported script is left unchanged and
    reported with the kind 'untreated'.

    Anyone with the key can reverse the mapping. Query plans expose neither the key nor its digest.

    Rows are processed independently: null and duplicate IDs pass through, null text stays null,
    text length is unlimited, and other columns are ignored. Empty input produces an empty result.
    """
    return _rewrite_documents(docs, key, formats, inverse=False)


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Restore the original values replaced by ``pseudonymize``.

    A card number that directly follows another four-digit group may not be restored: one time in
    ten, that group and the start of the pseudonym form a valid card number themselves.
    """
    return _rewrite_documents(docs, key, formats, inverse=True)


def _rewrite_documents(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    keyed_df = docs.select(
        "doc_id", "text", derive_working_key(docs.sparkSession, key).alias("key")
    )
    cipher = FeistelCipher(F.col("key"), inverse)

    def rewrite_if_candidate(line: Column) -> Column:
        # Every format contains a digit or "@", and prefiltering on those is far cheaper than matching.
        rewritten = F.when(line.rlike("[0-9@]"), _rewrite_line(line, cipher, formats))
        return rewritten.otherwise(
            _build_rewrite_state(line, F.array().cast("array<string>"), F.lit(0))
        )

    lines = F.transform(
        F.split(F.col("text").cast("string"), "\n"), rewrite_if_candidate
    )
    # Explode a single-element array so the optimizer does not duplicate the expression at each use.
    rewritten_df = keyed_df.select("doc_id", F.explode(F.array(lines)).alias("lines"))
    kinds = F.coalesce(F.flatten("lines.kinds"), F.array())
    return rewritten_df.select(
        "doc_id",
        F.array_join("lines.text", "\n").alias("text"),
        F.size(F.array_remove(kinds, UNTREATED)).cast("long").alias("n_replaced"),
        F.sort_array(F.array_distinct(kinds)).alias("kinds"),
    )


def _rewrite_line(
    line: Column, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> Column:
    """Split the line at the start of each candidate match and rewrite the segments left to right."""
    pattern = "|".join(
        dict.fromkeys(f"(?:{pii_format.pattern})" for pii_format in formats)
    )
    # Prepend a space so the first segment never starts with a match.
    padded = F.concat(F.lit(" "), line)
    matches = F.array_prepend(
        F.regexp_extract_all(padded, F.lit(f"(?=({pattern}))"), 1), ""
    )
    segments = F.arrays_zip(
        F.split(padded, f"(?={pattern})").alias("piece"), matches.alias("value")
    )

    def rewrite_segment(acc: Column, segment: Column) -> Column:
        def update_state(replacement: Column) -> Column:
            covered = F.when(replacement.isNull(), acc["covered"]).otherwise(
                F.length(segment["value"])
            )
            remainder = F.substr(segment["piece"], covered + 1)
            return _build_rewrite_state(
                F.concat_ws("", acc["text"], replacement["text"], remainder),
                F.array_compact(F.array_append(acc["kinds"], replacement["kind"])),
                F.greatest(covered - F.length(segment["piece"]), F.lit(0)),
            )

        can_replace = (acc["covered"] == 0) & (segment["value"] != "")
        return let(
            F.when(can_replace, _build_replacement(segment["value"], cipher, formats)),
            update_state,
        )

    initial_state = _build_rewrite_state(
        F.lit(""), F.array().cast("array<string>"), covered=F.lit(1)
    )
    return F.aggregate(segments, initial_state, rewrite_segment)


def _build_rewrite_state(text: Column, kinds: Column, covered: Column) -> Column:
    """Build the accumulator: output text, replaced kinds and number of input characters to skip."""
    return F.struct(text.alias("text"), kinds.alias("kinds"), covered.alias("covered"))


def _build_replacement(
    value: Column, cipher: FeistelCipher, formats: Sequence[PiiFormat]
) -> Column:
    """Return the ``kind`` and replacement ``text`` of a match, or null if it is invalid."""

    def try_format(pii_format: PiiFormat) -> Column:
        pseudonym = F.when(
            value.rlike(f"^(?:{pii_format.pattern})$"),
            pii_format.pseudonym(value, cipher),
        )
        replacement = F.struct(
            F.lit(pii_format.kind).alias("kind"), pseudonym.alias("text")
        )
        return let(
            replacement,
            lambda candidate: F.when(candidate["text"].isNotNull(), candidate),
        )

    return F.coalesce(*map(try_format, formats))
