"""Cast and clean the records of a response or file as an array column, without exploding it.

A job that converts a response to a file or to summary counts never needs a row per record. Operating on
the array avoids the shuffle needed to regroup the records.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, sort_array, struct, transform

from seriesmill.functions.arrays import bind
from seriesmill.functions.json_records import DATE_FIELD, VALUE_FIELD
from seriesmill.functions.parsing import DOUBLE_TYPE, parse_source_date, parse_value


def typed(
    records: Column, parse_date: Callable[[Column], Column] = parse_source_date
) -> Column:
    """Cast parsed records to structs whose fields match the `records.cast_records` columns, without rounding."""

    def cast_record(record: Column, position: Column) -> Column:
        return struct(
            position.alias("record_no"),
            record[DATE_FIELD].alias("date_text"),
            record[VALUE_FIELD].alias("value_text"),
            parse_date(record[DATE_FIELD]).alias("ref_date"),
            parse_value(record[VALUE_FIELD], DOUBLE_TYPE).alias("obs_value"),
        )

    return transform(records, cast_record)


def _is_valid(record: Column) -> Column:
    return record["ref_date"].isNotNull() & record["obs_value"].isNotNull()


def _observation_struct(record: Column, *tiebreakers: Column) -> Column:
    return struct(
        record["ref_date"].alias("ref_date"),
        *tiebreakers,
        record["value_text"].alias("value_text")
    )


def extract_valid_observations(typed_records: Column) -> Column:
    """Return the `ref_date` and `value_text` of each valid record, preserving order."""
    return transform(
        F.filter(typed_records, _is_valid), lambda record: _observation_struct(record)
    )


def filter_invalid_records(typed_records: Column) -> Column:
    return F.filter(typed_records, lambda record: ~_is_valid(record))


def deduplicate_by_date(observations: Column) -> Column:
    """Sort the observations by date and keep the first occurrence of each date."""

    def drop_adjacent_duplicates(sorted_obs: Column) -> Column:
        return F.filter(
            sorted_obs,
            lambda obs, i: ~obs["ref_date"].eqNullSafe(
                get(sorted_obs, i - 1)["ref_date"]
            ),
        )

    indexed = transform(
        observations,
        lambda obs, position: _observation_struct(obs, position.alias("position")),
    )
    return bind(sort_array(indexed), drop_adjacent_duplicates)
