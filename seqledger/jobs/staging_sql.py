"""DuckDB reference queries for the staging jobs."""

from seqledger.jobs.trial_sql import as_date, hash_values, clean_columns
from seqledger.sources.schemas import LIMS_COLUMNS, TRACKING_COLUMNS, USAGE_COLUMNS

NUMBER_PATTERN = "-?[0-9]+([.][0-9]+)?"


def build_decimal_cast(column: str, precision: int) -> str:
    """Build a cast to ``DECIMAL(precision, 20)`` that yields NULL on bad input or overflow.

    Ties round away from zero, so only the first 21 decimal places affect the result.
    """
    truncated = f"regexp_extract({column}, '-?[0-9]+([.][0-9]{{1,21}})?')"
    value = f"try_cast({truncated} AS DECIMAL(38, 20))"
    in_range = f"abs({value}) <= CAST('{'9' * (precision - 20)}.{'9' * 20}' AS DECIMAL(38, 20))"
    return f"""CASE WHEN regexp_full_match({column}, '{NUMBER_PATTERN}') AND {in_range}
               THEN try_cast({value} AS DECIMAL({precision}, 20)) END"""


TRACKING_HISTORY_SQL = f"""
WITH cleaned AS (
    SELECT {clean_columns(" ".join(TRACKING_COLUMNS.names))}, exported_at AS load_datetime
    FROM tracking_sheet WHERE concat({", ".join(TRACKING_COLUMNS.without("sheet_name").names)}) <> ''
), forms AS (
    SELECT * EXCLUDE (load_datetime), min(load_datetime) AS load_datetime FROM cleaned GROUP BY ALL
)
SELECT *, 'tracking_sheet' AS record_source FROM (
    SELECT * FROM cleaned WHERE load_datetime = (SELECT min(exported_at) FROM tracking_sheet)
    UNION ALL
    SELECT * FROM forms WHERE load_datetime > (SELECT min(exported_at) FROM tracking_sheet))
"""

RUN_SHEET_HISTORY_SQL = f"""
WITH cleaned AS (
    SELECT {clean_columns(" ".join(LIMS_COLUMNS.names))}
    FROM lims_sheet WHERE concat({", ".join(LIMS_COLUMNS.names)}) <> ''
), typed AS (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(run_number, '[0-9]{{1,9}}')
                    THEN try_cast(run_number AS INTEGER) END AS run_number,
               {as_date("lims_timestamp")} AS lims_timestamp),
           {as_date("lims_timestamp")} + INTERVAL 11 HOUR AS load_datetime,
           'lims_sheet' AS record_source
    FROM cleaned
), closed AS (SELECT * FROM typed WHERE sheet_name IN ('2021', '2022', '2023'))
SELECT * FROM closed
UNION ALL
SELECT * FROM typed
WHERE load_datetime > (SELECT coalesce(max(load_datetime), TIMESTAMP '1900-01-01') FROM closed)
"""

USAGE_HISTORY_SQL = f"""
WITH cleaned AS (SELECT {clean_columns(" ".join(USAGE_COLUMNS.names))}, exported_at FROM usage_report)
SELECT {hash_values("usage_id", "billing_date")} AS usage_hash,
       * EXCLUDE (exported_at) REPLACE (
           {build_decimal_cast("quantity", 38)} AS quantity,
           {build_decimal_cast("price_per_unit", 25)} AS price_per_unit,
           {build_decimal_cast("cost", 25)} AS cost,
           {as_date("usage_timestamp")} AS usage_timestamp,
           {as_date("billing_date")} AS billing_date,
           CASE id_matches_reference WHEN 'true' THEN true WHEN 'false' THEN false END
               AS id_matches_reference),
       exported_at AS load_datetime, 'usage_report' AS record_source
FROM cleaned WHERE concat({", ".join(f"cleaned.{name}" for name in USAGE_COLUMNS.names)}) <> ''
QUALIFY exported_at = min(exported_at) OVER (PARTITION BY usage_hash)
"""
