"""Apply one operator to a corpus folder, and write its full result as Parquet."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from seqledger.llm.conversation_repair import repair_conversations
from seqledger.llm.corpus import read_table
from seqledger.llm.decontamination import contaminations
from seqledger.llm.exact_dedup import exact_duplicates
from seqledger.llm.hard_negatives import mine_hard_negatives
from seqledger.llm.jaccard import near_duplicate_classes
from seqledger.llm.jobs import PSEUDONYM_KEY_SETTING
from seqledger.llm.licenses import scan_licenses
from seqledger.llm.line_dedup import drop_repeated_lines
from seqledger.llm.packing import pack_documents
from seqledger.llm.pseudonyms import pseudonymize
from seqledger.llm.quality import score_quality
from seqledger.llm.secret_scan import find_secrets, redact_secrets
from seqledger.llm.substring_dedup import remove_repeated_passages
from seqledger.llm.url_filter import judge_urls
from seqledger.session import build_session

# Maps each command to its operator and the input tables it reads from the corpus folder.
COMMANDS = {
    "quality": (score_quality, ["documents", "labels"]),
    "licenses": (scan_licenses, ["files"]),
    "near-copies": (near_duplicate_classes, ["documents"]),
    "copies": (exact_duplicates, ["documents"]),
    "pseudonyms": (pseudonymize, ["documents"]),
    "pack": (pack_documents, ["documents"]),
    "leaks": (contaminations, ["documents", "benchmark"]),
    "lines": (drop_repeated_lines, ["documents"]),
    "passages": (remove_repeated_passages, ["documents"]),
    "urls": (judge_urls, ["pages", "url_rules"]),
    "secrets": (find_secrets, ["documents"]),
    "redact": (redact_secrets, ["documents"]),
    "negatives": (mine_hard_negatives, ["embeddings"]),
    "repair": (repair_conversations, ["conversations"]),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the CLI, defaulting to the Spark session configured by ``spark-submit``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = spark or build_session()
    operator, tables = COMMANDS[args.command]
    kwargs = {}
    if operator is pseudonymize:
        kwargs["key"] = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
        if not kwargs["key"]:
            parser.error(f"set {PSEUDONYM_KEY_SETTING} to the key of the pseudonyms")
    if operator is mine_hard_negatives:
        kwargs["is_anchor"] = args.anchors
    result_df = operator(
        *(read_table(spark, args.corpus, name) for name in tables), **kwargs
    )
    result_df.write.parquet(args.output, compression="zstd")


def _build_parser() -> ArgumentParser:
    commands_help = "\n".join(
        f"  {name} (reads {', '.join(tables)})\n      {inspect.getdoc(operator).splitlines()[0]}"
        for name, (operator, tables) in COMMANDS.items()
    )
    parser = ArgumentParser(
        "python -m seqledger.llm",
        description=__doc__,
        epilog="commands:\n" + commands_help.replace("``", ""),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("command", choices=COMMANDS, metavar="command")
    parser.add_argument(
        "--corpus", required=True, help="the folder with a NAME.parquet per table"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that does not exist yet"
    )
    parser.add_argument(
        "--anchors", default="true", help="for negatives: a SQL condition on rows"
    )
    return parser


if __name__ == "__main__":
    main()
