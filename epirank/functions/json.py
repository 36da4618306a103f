"""JSON expressions for API responses and landed country records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fields of a country record the jobs read.  Unknown fields are ignored
# when decoding but kept whole when a record is landed.
RECORD_SCHEMA = (
    "struct<name: struct<common: string>, cca3: string, population: bigint,"
    " region: string, subregion: string>"
)

_ELEMENTS = "array<string>"

#: What JSON allows around its values.
_SPACE = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checksum(text: Column) -> Column:
    """A number that follows from the whole text, so no text can contain its own."""
    return F.xxhash64(text).cast("string")


def is_json_value(text) -> Column:
    """True when the text is one complete JSON value of any kind.

    Spark's JSON parsers stop after the first value and ignore what follows.
    So the text is put into an array before a checksum of itself: only after one
    complete value is the checksum the array's second element.
    """
    t = _col(text)
    second = F.get_json_object(F.concat(F.lit("["), t, F.lit(","), _checksum(t), F.lit("]")), "$[1]")
    return F.coalesce(second == _checksum(t), F.lit(False))


def is_json_array(body) -> Column:
    """True when the body is one complete JSON array."""
    return json_array_elements(body).isNotNull()


def json_array_elements(body) -> Column:
    """The elements of a JSON array body, each as JSON text, in order.

    Objects keep all their fields, explicit nulls, unknown and repeated ones
    included; strings keep their quotes.  Null when the body is not one complete
    JSON array: truncated text, a bare object or scalar, or more text after the
    array.

    The body is parsed once, as the first of two arrays; the second holds a
    checksum, which is only found there after a complete array.
    """
    b = _col(body)
    both = F.from_json(
        F.concat(F.lit("["), b, F.lit(",["), _checksum(b), F.lit("]]")), f"array<{_ELEMENTS}>",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )

    def checked(arrays: Column) -> Column:
        elements = F.get(arrays, F.lit(0))
        objects = F.forall(elements, lambda e: e.isNotNull() & e.startswith("{")) & ~F.contains(b, F.lit('"{'))
        complete = (F.size(arrays) == 2) & (F.get(F.get(arrays, F.lit(1)), F.lit(0)) == _checksum(b))
        return F.when(complete, F.when(objects, elements).otherwise(_with_quotes(elements, b)))

    return F.get(F.transform(F.array(both), checked), F.lit(0))


def _with_quotes(elements: Column, body: Column) -> Column:
    """``elements`` as JSON again where the parser took strings out of their quotes.

    With the content of all strings removed, exactly the strings are empty.
    """
    emptied = F.regexp_replace(F.regexp_replace(body, r"(?s)\\.", ""), '"[^"]*+"', '""')
    quoted = lambda text: F.regexp_replace(F.to_json(F.array(text)), r"^\[|\]$", "")
    return F.zip_with(
        elements, F.from_json(emptied, _ELEMENTS),
        lambda text, kind: F.when(kind == "", quoted(text)).otherwise(F.coalesce(text, F.lit("null"))),
    )


def is_json_object(text) -> Column:
    """True when JSON text (already known to be valid) is an object."""
    return F.ltrim(_col(text), F.lit(_SPACE)).startswith("{")


def decode_json(text) -> Column:
    """Parse record text into ``RECORD_SCHEMA``; absent fields and explicit
    nulls become null, unknown fields are ignored."""
    return F.from_json(_col(text), RECORD_SCHEMA)


def decode_json_strict(text, what: str = "record") -> Column:
    """``decode_json``, failing the job on an element that is not a JSON
    object, with the offending text in the message."""
    t = _col(text)
    return F.when(
        is_json_object(t), decode_json(t)
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} is not a JSON object: "), F.coalesce(t, F.lit("null"))))
    )


def encode_json(record) -> Column:
    """Serialise a struct as JSON text, writing null fields as null."""
    return F.to_json(_col(record), {"ignoreNullFields": "false"})


def json_value_key(text) -> Column:
    """A canonical text for comparing two JSON objects as values.

    ``from_json`` into a map and back through ``to_json`` sorts nothing, so
    this uses ``variant``: parsing normalises spacing and escapes, and
    serialising a variant writes object keys in sorted order.  Objects that
    repeat a key need ``session.keep_last_of_repeated_keys``.
    """
    return F.to_json(F.try_parse_json(_col(text)))
