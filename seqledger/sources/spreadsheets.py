"""Read and write spreadsheets as UTF-8 CSV files with a header row, preserving cell values.

A sheet that is exported repeatedly has one partition per export, named ``exported_at=TIME``.
"""

from pyspark.sql import DataFrame, SparkSession

from seqledger.functions.sql import literal
from seqledger.storage.schema import Schema

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
READ_OPTIONS = {
    **CSV_DIALECT,
    "multiLine": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
}


def write_exports(exports_df: DataFrame, folder: str) -> None:
    """Write sheet exports with string cells to a new CSV folder, partitioned by ``exported_at``."""
    cell_exprs = [
        f"nullif({name}, '') AS {name}"
        for name in exports_df.columns
        if name != "exported_at"
    ]
    df = exports_df.selectExpr(
        "CAST(exported_at AS string) AS exported_at", *cell_exprs
    )
    df.write.options(**CSV_DIALECT, quoteAll="true").partitionBy("exported_at").csv(
        folder
    )


def read_sheet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a CSV file or a folder of exports. Empty cells are read as null.

    The read fails if a file's header or a row's field count does not match the schema.
    """
    df = spark.read.options(**READ_OPTIONS).schema(schema.ddl).csv(path)
    return df.selectExpr(*schema.names)


def get_latest_export(exports_df: DataFrame) -> DataFrame:
    """Return the rows of a sheet's latest export."""
    max_exported_at = exports_df.selectExpr("max(exported_at)").first()[0]
    return exports_df.where(f"exported_at = {literal(max_exported_at)}")
