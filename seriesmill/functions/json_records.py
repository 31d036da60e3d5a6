"""Parse the JSON arrays in response bodies and landed files inside the JVM.

On its own `from_json` is too lenient for raw input: it accepts a single object as an array, ignores
trailing content after the first value, recovers from some syntax errors and converts unquoted numbers
through a double. It is also too strict, since a single non-object element nulls the whole array.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    sha1,
    trim,
    when,
    zip_with,
)

from seriesmill.functions.arrays import bind

# Field names of a record in the source's wire format.
DATE_FIELD = "data"
VALUE_FIELD = "valor"
RECORD_SCHEMA = f"struct<{DATE_FIELD}: string, {VALUE_FIELD}: string>"

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "damaged",
}
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_UNQUOTED_VALUE_PATTERN = rf'"{VALUE_FIELD}"[ \t\r\n]*:[ \t\r\n]*({_NUMBER_PATTERN})'
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def _parse_object_arrays(wrapped_json: Column) -> Column:
    """Parse arrays of objects in one pass (fast path). Return null on a syntax error or a non-object element."""
    document = concat(lit('{"arrays":'), wrapped_json, lit("}"))
    parsed = from_json(
        document, f"arrays array<array<{RECORD_SCHEMA}>>, damaged string", _JSON_OPTIONS
    )
    return bind(
        parsed, lambda result: when(result["damaged"].isNull(), result["arrays"])
    )


def _parse_mixed_arrays(wrapped_json: Column) -> Column:
    """Parse each element separately, masking string contents to tell objects from strings that look like one."""

    def parse_elements(text: Column) -> Column:
        return from_json(text, "array<array<string>>", _JSON_OPTIONS)

    def parse_record(element: Column, masked_element: Column) -> Column:
        return when(
            masked_element.startswith("{"),
            from_json(element, RECORD_SCHEMA, _JSON_OPTIONS),
        )

    masked_arrays = parse_elements(regexp_replace(wrapped_json, _STRING_PATTERN, '""'))
    return zip_with(
        parse_elements(wrapped_json),
        masked_arrays,
        lambda array, masked: zip_with(array, masked, parse_record),
    )


def _has_nonstandard_infinity(text: Column) -> Column:
    """Detect unquoted +INF, -INF and +Infinity, which Spark's parser would otherwise accept."""
    masked_text = regexp_replace(text, _STRING_PATTERN, '""')
    return (text.contains("INF") | text.contains("+I")) & masked_text.rlike(r"INF|\+I")


def _parse_single_array(text: Column) -> Column:
    def parse_with_sentinel(raw_json: Column, sentinel: Column) -> Column:
        # The sentinel is parsed as the second array only if the input is one array with no trailing content.
        # It is the hash of the input, so the input cannot forge it.
        wrapped_json = concat(
            lit("["), raw_json, lit(f',[{{"{DATE_FIELD}":"'), sentinel, lit('"}]]')
        )

        def unwrap(arrays: Column) -> Column:
            has_sentinel = get(get(arrays, 1), 0)[DATE_FIELD] == sentinel
            return when(
                (array_size(arrays) == 2)
                & has_sentinel
                & ~_has_nonstandard_infinity(raw_json),
                get(arrays, 0),
            )

        return bind(
            coalesce(
                _parse_object_arrays(wrapped_json), _parse_mixed_arrays(wrapped_json)
            ),
            unwrap,
        )

    return bind(
        text,
        lambda raw_json: bind(
            sha1(raw_json), lambda sentinel: parse_with_sentinel(raw_json, sentinel)
        ),
    )


def to_json_number(valid_value: Column) -> Column:
    """Losslessly format a numeric string as JSON: no spaces, leading plus, leading zeros or bare decimal point."""
    normalised = regexp_replace(
        trim(valid_value), r"\A\+|(?<![\d.])0+(?=\d)|\.(?!\d)", ""
    )
    is_json_number = valid_value.rlike(rf"\A{_NUMBER_PATTERN}\z")
    return when(is_json_number, valid_value).otherwise(
        regexp_replace(normalised, r"(?<!\d)\.", "0.")
    )


def is_readable(text: Column) -> Column:
    """Check whether the text is exactly one JSON array. Unquoted NaN and Infinity are allowed."""
    return _parse_single_array(text).isNotNull()


def parse_records(text: Column) -> Column:
    """Parse a JSON array into records, or return null if the text fails `is_readable`.

    Both fields are kept as strings to preserve all digits. A non-object element becomes a null record.
    """
    return _parse_single_array(
        regexp_replace(text, _UNQUOTED_VALUE_PATTERN, f'"{VALUE_FIELD}":"$1"')
    )
