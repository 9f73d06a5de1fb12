"""Parse JSON objects in a string column, returning every value as a string.

This extends `from_json` in three ways. Values keep their original formatting apart from whitespace between
tokens, so `[1.50, 1e3]` gives `[1.50,1e3]`. Trailing content after the first value is rejected. Key, string
and number lengths and nesting depth are unlimited. For duplicate keys, the last value is used.

Typical input is parsed directly by `from_json`. Input it might misparse is tokenized instead, and the
parser is used only to validate the structure and locate each object's top-level tokens.
"""

import json
import re
import uuid
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from meterhouse.functions.reuse import evaluate_once
from meterhouse.schemas import build_string_schema

# Options that disable the configurable limits of Spark's JSON parser.
UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)
)

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[\[\]{},:]|[^\s\[\]{},:]++'
# Matches the longest valid prefix of a string, capturing the closing quote if it comes next.
_VALID_STRING_START = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+("?)'
# Matches `from_json` output that may have been reformatted during parsing.
_MAYBE_REFORMATTED = r'\A(?:[\[{]|"?-?(?:0|\d++\.[-\dE]++|Infinity)"?\z)'
_NESTING_OR_ESCAPED_ASCII = r":\s*+[\[{]|\\u00[2-7]"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **UNLIMITED_PARSER_OPTIONS,
}
# Random sentinels, so input can neither collide with them nor forge them.
_END_SENTINEL = uuid.uuid4().hex
_PAIR = f"pair_{_END_SENTINEL}"


def parse_json_object(
    text: Column, keys: Sequence[str], verbatim: Sequence[str]
) -> Column:
    """Parse the text into a struct of `keys`, or null unless it is exactly one valid JSON object.

    Values may be reformatted, except those under the `verbatim` keys. Preserving those needs a slower
    second pass, which runs only for objects where the first pass finds a non-string value under such a key.
    """

    def restore_formatting(fields: Column) -> Column:
        reparse_conditions = [
            fields.isNull(),
            *(fields[key].rlike(_MAYBE_REFORMATTED) for key in verbatim),
        ]
        return F.when(
            reduce(or_, reparse_conditions),
            _single_element_or_null(_parse_from_tokens(_wrap_in_brackets(text), keys)),
        ).otherwise(fields)

    pairs = _parse_with_sentinel(
        text, build_string_schema(keys), {keys[0]: _END_SENTINEL}
    )
    return evaluate_once(
        F.get(
            _single_element_or_null(
                F.filter(pairs, lambda pair: F.get(pair, 1)[keys[0]] == _END_SENTINEL)
            ),
            0,
        ),
        restore_formatting,
    )


def parse_json_line(text: Column, keys: Sequence[str]) -> Column:
    """Parse like `parse_json_object` with all keys verbatim, but faster for mostly numeric values."""
    return _single_element_or_null(parse_json_objects(_wrap_in_brackets(text), keys))


def parse_json_objects(text: Column, keys: Sequence[str]) -> Column:
    """Parse the text into an array of structs of `keys`, or null unless it is exactly one valid array of objects."""
    fast_path = F.when(
        ~text.rlike(_NESTING_OR_ESCAPED_ASCII),
        _parse_objects(_quote_numbers(text, keys), keys),
    )
    return F.coalesce(fast_path, _parse_from_tokens(text, keys))


def keys_of_objects(text: Column) -> Column:
    """Return the distinct keys in a valid JSON array of objects."""
    map_keys = F.flatten(
        F.transform(F.from_json(text, "array<map<string, string>>"), F.map_keys)
    )
    token_keys = F.flatten(extract_object_members(text))["key"]
    keys = F.coalesce(
        F.when(~text.rlike(_NESTING_OR_ESCAPED_ASCII), map_keys), token_keys
    )
    return F.array_distinct(keys)


def extract_object_members(text: Column) -> Column:
    """Extract the members of each object in a valid JSON array, in order, as structs of `key` and `value`."""

    def extract_from_tokens(tokens: Column) -> Column:
        return F.transform(
            _object_token_positions(tokens), partial(_extract_members, tokens)
        )

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(_TOKEN), 0), extract_from_tokens
    )


def member_value(members: Column, key: Column | str) -> Column:
    """Return the value of the last object member with the given key."""
    return F.try_element_at(
        F.filter(members, lambda member: member["key"] == key), F.lit(-1)
    )["value"]


def _parse_from_tokens(text: Column, keys: Sequence[str]) -> Column:
    is_valid = _parse_objects(
        F.regexp_replace(text, _VALID_STRING_START, '"$1'), keys[:1]
    ).isNotNull()
    objects = F.transform(
        extract_object_members(text),
        lambda members: F.struct(
            *(member_value(members, key).alias(key) for key in keys)
        ),
    )
    return F.when(is_valid, objects)


def _object_token_positions(tokens: Column) -> Column:
    """For each object in an array, return the positions of its top-level tokens, ending with its closing brace.

    Builds a JSON document whose keys are token positions and whose nesting mirrors the input. The
    parser then returns the keys of the outer levels and skips anything nested deeper.
    """

    def build_entry(token: Column, position: Column) -> Column:
        value = (
            F.when(token.isin("[", "{"), '":{')
            .when(token.isin("]", "}"), '":{}},')
            .otherwise('":{},')
        )
        return F.concat(F.lit('"'), position.cast("string"), value)

    positions_json = F.concat(
        F.lit("{"),
        F.array_join(F.transform(tokens, build_entry), ""),
        F.lit('"end":{}}'),
    )
    entries = F.from_json(
        positions_json,
        "map<string, map<string, map<string, struct<none: string>>>>",
        _OPTIONS,
    )["0"]
    objects = F.filter(F.map_values(entries), lambda children: F.size(children) > 0)
    return F.transform(
        objects, lambda children: F.map_keys(children).cast("array<int>")
    )


def _extract_members(tokens: Column, places: Column) -> Column:
    """Extract an object's members from its token positions. Each member has four: key, colon, value and delimiter."""

    def build_member(key_pos: Column, index: Column) -> Column:
        delimiter_pos = F.get(places, index + 3)
        value = F.array_join(
            F.slice(tokens, key_pos + 3, delimiter_pos - key_pos - 2), ""
        )
        pair = F.struct(
            _decode_value(F.get(tokens, key_pos)).alias("key"),
            _decode_value(value).alias("value"),
        )
        return F.when((index % 4 == 0) & delimiter_pos.isNotNull(), pair)

    return F.array_compact(F.transform(places, build_member))


def _decode_value(raw_value: Column) -> Column:
    """Decode a JSON string, convert `null` to null, and return any other value unchanged."""

    def decode(value: Column) -> Column:
        unescaped = F.get(
            F.from_json(_wrap_in_brackets(value), "array<string>", _OPTIONS), 0
        )
        unquoted = F.substring(value, 2, F.length(value) - 2)
        string = F.when(value.contains("\\"), unescaped).otherwise(unquoted)
        return F.when(value.startswith('"'), string).when(value != "null", value)

    return evaluate_once(raw_value, decode)


def _wrap_in_brackets(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def _single_element_or_null(items: Column) -> Column:
    return evaluate_once(
        items, lambda array: F.when(F.array_size(array) == 1, F.get(array, 0))
    )


def _quote_numbers(text: Column, keys: Sequence[str]) -> Column:
    """Quote the numeric values under `keys`. The regex checks for a number before the key because that is cheaper."""
    key_pattern = "|".join(re.escape(key) for key in keys)
    member_pattern = rf'"(?=\s*+:\s*+[-\d])(?<="(?:{key_pattern})")(\s*+:\s*+)({_NUMBER})(?=\s*+[,}}])'
    return F.regexp_replace(text, member_pattern, '"$1"$2"')


def _parse_objects(text: Column, keys: Sequence[str]) -> Column:
    parsed = _parse_with_sentinel(
        text, ArrayType(build_string_schema(keys)), [{keys[0]: _END_SENTINEL}]
    )
    valid_pairs = F.filter(
        parsed,
        lambda pair: (F.get(F.get(pair, 1), 0)[keys[0]] == _END_SENTINEL)
        & F.forall(F.get(pair, 0), lambda element: element.isNotNull()),
    )
    return F.get(F.get(valid_pairs, 0), 0)


def _parse_with_sentinel(
    text: Column, value_type: DataType, sentinel: object
) -> Column:
    """Parse the text and a sentinel as a pair; the sentinel comes second only if the text is a single value.

    The pair is wrapped in an array, empty on failure, so callers can validate it with `filter` without
    Spark reparsing the text for each check.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_PAIR}":['), text, F.lit(f",{json.dumps(sentinel)}]}}")
    )
    schema = StructType().add(_PAIR, ArrayType(value_type)).add("corrupt", "string")
    parsed = F.array(F.from_json(wrapped, schema, _OPTIONS))
    return F.filter(
        parsed, lambda result: result["corrupt"].isNull() & (F.size(result[_PAIR]) == 2)
    )[_PAIR]
