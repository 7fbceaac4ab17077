"""Strict JSON parsing expressions that make ``from_json`` enforce types and reject extra content.

By default, Spark's parser coerces types: it accepts ``"1.5"`` as a decimal and ``true`` as a
string. It also ignores anything after the closing brace. To enforce types, each string and number
is rewritten before parsing as a *token*, a string tagged with its original JSON type: strings get
a leading space, and numbers keep their exact literal with a trailing space. Each field then accepts
only tokens of its own type. All processing runs in the JVM.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    regexp_replace,
    regexp_substr,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from tallymart.schemas import build_schema

# Patterns for JSON values guaranteed to fit each Spark type. Decimals must allow 15 integer digits.
_UNESCAPED = r'[^"\\\x00-\x1f]*'
_VALUE_PATTERNS = {
    StringType: rf'"{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+"',
    IntegerType: r"-?(?:[1-9][0-9]{0,8}|0)",
    LongType: r"-?(?:[1-9][0-9]{0,17}|0)",
    DecimalType: r"-?(?:[1-9][0-9]{0,13}|0)(?:\.[0-9]{1,30})?|-?[1-9]\.[0-9]{1,30}E-?[0-9]",
}

_STRING = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"?'
_NUMBER = r"(?<![0-9])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*+[,}\]])"
_TYPE_MARKER = " "
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_object(
    text: Column, schema: StructType, usual_fields: Sequence[str]
) -> Column:
    """Parse top-level fields into a struct; null if the text is not exactly one JSON object.

    A missing, mistyped or overflowing field becomes null without affecting the others. For
    duplicate keys, the last value is used. String fields accept strings and integer literals,
    integer fields accept only integers, and decimal fields accept any number, rounded half up.

    Compact, correctly typed objects with exactly ``usual_fields``, in order, need no coercion.
    They take a fast path that skips tokenization and halves the parsing cost.
    """

    def cast_to_schema(tokens: Column) -> Column:
        fields = [
            token_value(tokens[_TYPE_MARKER + f.name], f.dataType).alias(f.name)
            for f in schema
        ]
        return struct(*fields)

    fields_pattern = ",".join(
        f'"{name}":(?:{_VALUE_PATTERNS[type(schema[name].dataType)]}|null)'
        for name in usual_fields
    )
    token_schema = _token_schema(schema.names)
    use_fast_path = text.rlike(rf"^\{{{fields_pattern}\}}\z")
    return when(use_fast_path, from_json(text, schema)).otherwise(
        _parse_tokens(text, token_schema, cast_to_schema)
    )


def object_tokens(text: Column, names: Sequence[str]) -> Column:
    """Extract the named top-level fields as a token struct; null if not a single JSON object."""
    return _parse_tokens(
        text, _token_schema(names), lambda tokens: _strip_field_markers(tokens, names)
    )


def nested_tokens(token: Column, names: Sequence[str]) -> Column:
    """Extract a nested object's fields as in ``object_tokens``; null for a non-object token."""
    parsed = array(from_json(token, _token_schema(names)))
    return when(
        token.startswith("{"),
        transform(parsed, lambda t: _strip_field_markers(t, names))[0],
    )


def _token_schema(names: Sequence[str]) -> StructType:
    return build_schema(
        end=StringType(), **{_TYPE_MARKER + name: StringType() for name in names}
    )


def _strip_field_markers(tokens: Column, names: Sequence[str]) -> Column:
    return struct(*[tokens[_TYPE_MARKER + name].alias(name) for name in names])


def object_shape(text: Column) -> Column:
    """Return top-level field ``names`` and JSON ``types`` as written; null if not an object."""

    def extract_shape(tokens: Column) -> Column:
        names = transform(map_keys(tokens), _token_text)
        types = transform(map_values(tokens), _token_type)
        return struct(names.alias("names"), types.alias("types"))

    return _parse_tokens(text, MapType(StringType(), StringType()), extract_shape)


def _parse_tokens(
    text: Column, token_schema: DataType, func: Callable[[Column], Column]
) -> Column:
    """Tokenize the text and apply ``func`` to the tokens if it is exactly one JSON object.

    The text is parsed as the first element of an array, followed by a sentinel. The sentinel ends
    up in second position only if the text is a single complete object. Input cannot spoof the
    sentinel because all of its own keys have been tokenized.
    """

    def apply_if_valid(parsed: Column) -> Column:
        tokens = get(parsed["pair"], 0)
        sentinel = get(parsed["pair"], 1)["end"]
        is_valid = parsed["fault"].isNull() & sentinel.isNotNull() & tokens.isNotNull()
        return when(is_valid, func(tokens))

    tokenized = regexp_replace(
        text, f"(?s){_STRING}|{_NUMBER}", f'"$2{_TYPE_MARKER}$1"'
    )
    wrapped = concat(lit('{"pair":['), tokenized, lit(',{"end":""}]}'))
    wrapper_schema = build_schema(pair=ArrayType(token_schema), fault=StringType())
    # Bind the result to a lambda argument so from_json runs once, however many fields use it.
    return transform(
        array(from_json(wrapped, wrapper_schema, _PARSER_OPTIONS)), apply_if_valid
    )[0]


def _token_text(token: Column) -> Column:
    return substr(token, lit(len(_TYPE_MARKER) + 1))


def _token_type(token: Column) -> Column:
    return (
        when(token.isNull(), "null")
        .when(token.startswith(_TYPE_MARKER), "string")
        .when(token.endswith(_TYPE_MARKER), "number")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .otherwise("boolean")
    )


def token_value(token: Column, data_type: DataType) -> Column:
    """Cast a token to ``data_type`` using the rules described in ``parse_object``."""
    is_string = token.startswith(_TYPE_MARKER)
    if isinstance(data_type, StringType):
        digits = regexp_substr(token, lit(f"^-?[0-9]+(?={_TYPE_MARKER})"))
        return when(is_string, _token_text(token)).otherwise(digits)
    number = when(~is_string, token)
    if isinstance(data_type, DecimalType):
        # Treat tiny values as 0: rescaling a number like 1e-99999999 exactly would stall the task.
        is_negligible = F.abs(number.try_cast("double")) < 10.0 ** -(
            data_type.scale + 1
        )
        number = when(is_negligible, "0").otherwise(number)
    return number.try_cast(data_type)
