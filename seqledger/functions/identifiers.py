"""Extract the centre's ids and file name components from object paths and other strings."""

from seqledger.functions.cells import strict_date
from seqledger.functions.sql import regex_literal

# Library ids: internal, the sequencer's placeholder for unassigned reads, and partner studies.
INTERNAL_LIBRARY_PATTERN = "L(?:[0-9]{7}|(?:PRJ|CCR|MDX|TGX)[0-9]{6})"
UNDETERMINED_READS_ID = "Undetermined"
EXTERNAL_LIBRARY_PATTERN = "(?:CPCT|DRUP|CORE|ACTN|WIDE|GAYA)[0-9]{8}[A-Z0-9]*|(?:GARV|ICGC)_[0-9]{4}(?:_T|_N)?"
# A lookahead on the first letter of these ids makes matching three times as fast.
LIBRARY_PREFIX_LOOKAHEAD = "(?=[LUCDAWGI])"
# Substrings that mark a library id as a resequencing of another library.
ALIAS_MARKERS = ("topup", "rerun")

# Run ids: workflow runs, and sequencing runs on either instrument type.
WORKFLOW_RUN_PATTERN = "[0-9]{8}[a-zA-Z0-9]{8}"
SEQUENCING_RUN_PATTERN = "(?:[0-9]{6}_A|[0-9]{8}_LH)[0-9]{5}_[0-9]{4}_[A-Z0-9]{10}"

# The root with one subdirectory per cohort, and the workflow output roots.
COHORT_ROOT = "byob-icav2"
OUTPUT_ROOTS_PATTERN = f"v1|{COHORT_ROOT}/.*?(?:analysis|primary)"
_SLASH_AFTER_RUN_PATTERN = f"/(?<={WORKFLOW_RUN_PATTERN}/)"

# Only the first ten library id matches in an object's path are indexed.
MAX_INDEXED_MATCHES = 10


def internal_library_id(text: str) -> str:
    """Extract the first internal library id from the text, or null."""
    return _extract_first_match(text, INTERNAL_LIBRARY_PATTERN)


def internal_library_ids(text: str) -> str:
    """Extract an array of all distinct internal library ids from the text."""
    return f"array_distinct(regexp_extract_all({text}, {regex_literal(INTERNAL_LIBRARY_PATTERN)}, 0))"


def read_library_id(path: str) -> str:
    """Extract the first internal library id or ``Undetermined`` from a read file's path, or null."""
    return _extract_first_match(
        path,
        f"{LIBRARY_PREFIX_LOOKAHEAD}(?:{INTERNAL_LIBRARY_PATTERN}|{UNDETERMINED_READS_ID})",
    )


def indexed_library_ids(path: str) -> str:
    """Extract an array of the distinct library ids, of any origin, used to index a path."""
    library_regex = regex_literal(
        f"{LIBRARY_PREFIX_LOOKAHEAD}(?:{INTERNAL_LIBRARY_PATTERN}|{UNDETERMINED_READS_ID}|{EXTERNAL_LIBRARY_PATTERN})"
    )
    matches = f"regexp_extract_all({path}, {library_regex}, 0)"
    return f"array_distinct(slice({matches}, 1, {MAX_INDEXED_MATCHES}))"


def base_library_id(library_id: str) -> str:
    """Extract the library id without suffixes; empty if it does not match the internal format."""
    return f"regexp_extract({library_id}, {regex_literal(INTERNAL_LIBRARY_PATTERN)}, 0)"


def is_library_alias(library_id: str) -> str:
    """Return a case-sensitive predicate that matches top-up and rerun library ids."""
    return (
        "("
        + " OR ".join(f"contains({library_id}, '{marker}')" for marker in ALIAS_MARKERS)
        + ")"
    )


def workflow_run_id(path: str) -> str:
    """Extract the first workflow run id enclosed by slashes in the path, or null."""
    return _extract_first_match(path, f"/({WORKFLOW_RUN_PATTERN})/", group=1)


def workflow_run_subpath(path: str) -> str:
    """Extract the subpath after the first ``/<workflow run id>/``; null if missing or empty."""
    return _extract_first_match(path, f"(?s)/{WORKFLOW_RUN_PATTERN}/(.*)", group=1)


def sequencing_run_id(path: str) -> str:
    """Extract the first sequencing run id enclosed by slashes in the path, or null."""
    return _extract_first_match(path, f"/({SEQUENCING_RUN_PATTERN})/", group=1)


def sequencing_run_date(run_id: str) -> str:
    """Parse the date prefix of a sequencing run id; two-digit years map to 2000-2099."""
    normalized_id = (
        f"IF(substr({run_id}, 7, 1) = '_', concat('20', {run_id}), {run_id})"
    )
    iso_date = f"concat_ws('-', substr({normalized_id}, 1, 4), substr({normalized_id}, 5, 2), substr({normalized_id}, 7, 2))"
    return f"CASE WHEN {run_id} RLIKE {regex_literal('^' + SEQUENCING_RUN_PATTERN)} THEN {strict_date(iso_date)} END"


def cohort_id(path: str) -> str:
    """Extract the cohort directory name from the path, or null."""
    return _extract_first_match(path, f"{COHORT_ROOT}/([^/]+)/", group=1)


def is_workflow_output(path: str) -> str:
    """Return a predicate that matches paths in a workflow run directory under an output root."""
    return f"{path} RLIKE {regex_literal(f'(?s)^(?:{OUTPUT_ROOTS_PATTERN})/.*?{_SLASH_AFTER_RUN_PATTERN}')}"


def workflow_run_folder(path: str) -> str:
    """Extract the longest path prefix ending in a workflow run id and a slash; empty if none."""
    return f"regexp_extract({path}, {regex_literal(f'(?s)^.*{_SLASH_AFTER_RUN_PATTERN}')}, 0)"


def file_name(path: str) -> str:
    """Extract the file name after the last non-leading slash or backslash; null if empty."""
    basename = f"substring_index(substring_index({path}, '/', -1), chr(92), -1)"
    return f"nullif(IF(octet_length({basename}) + 1 < octet_length({path}), {basename}, {path}), '')"


def extension(name: str, position: int) -> str:
    """Extract a dot-separated file name segment, counting from the right; null if missing or empty."""
    suffix = f"substring_index(concat('.', {name}), '.', -{position})"
    return f"nullif(substring_index({suffix}, '.', 1), '')"


def _extract_first_match(text: str, pattern: str, group: int = 0) -> str:
    return f"nullif(regexp_extract({text}, {regex_literal(pattern)}, {group}), '')"
