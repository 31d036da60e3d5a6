"""Quarantine malformed input with its raw text and a rejection reason instead of failing the job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, lit, when

from seriesmill.sources.records import is_valid, rejection_reason

# Sentinel `record_no` for errors that apply to an entire file.
FILE_LEVEL_RECORD_NO = -1


def drop_raw_text_if_valid(records: DataFrame) -> DataFrame:
    """Null out the raw text of valid records to reduce staged data size. Only quarantined records need it."""
    return records.withColumns(
        {name: when(~is_valid(), col(name)) for name in ("date_text", "value_text")}
    )


def explode_invalid_records(responses: DataFrame) -> DataFrame:
    """Explode each response's `invalid` array into one row per parsed record, with a rejection `reason`."""
    return responses.select("*", inline("invalid")).withColumn(
        "reason", rejection_reason()
    )


def find_file_errors(file_records: DataFrame) -> DataFrame:
    """Return one row per unreadable file and per invalid record in a readable file, with a rejection `reason`."""
    is_invalid_record = col("record_no").isNotNull() & ~is_valid()
    return file_records.filter(~col("is_readable") | is_invalid_record).withColumns(
        {
            "record_no": coalesce("record_no", lit(FILE_LEVEL_RECORD_NO)),
            "reason": when(col("is_readable"), rejection_reason()).otherwise(
                "unreadable_file"
            ),
        }
    )
