"""SQL expression builders for strict JSON parsing.

``from_json`` stops after the first value, so it silently accepts trailing content. To detect this,
the input is wrapped in an array and followed by a random sentinel that it cannot forge. The
sentinel is parsed as the second element only if the input is exactly one JSON value.
"""

import secrets
from collections.abc import Iterable, Sequence

_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_SENTINEL_OBJECT = f'{{"{_SENTINEL_KEY}":""}}'
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'maxStringLen', '2147483647',
    'maxNumLen', '2147483647',
    'maxNestingDepth', '2147483647',
    'columnNameOfCorruptRecord', 'corrupt'
)"""
# Inserted after every quote: it prefixes each string and is plain whitespace after a closing quote.
_STRING_TAG = " "

_SPACE = r"[ \t\r\n]*+"
_VALUE_END = f"{_SPACE}[,}}]"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_ZERO = r"0(?:\.0++)?(?:[eE][+-]?\d++)?(?![.\d])"
_ROUND_TRIP_SAFE_NUMBER = (
    rf"(?!-{_ZERO})-?(?:\d+|(?!0\.000)\d{{1,7}}\.(?:0|\d{{0,6}}[1-9]))"
)

# Non-configurable limits of Spark's parser: key length, and the nesting depth of a value that is
# returned as a string.
_MAX_KEY_LENGTH = 50_000
_MAX_TEXT_DEPTH = 1_000


def _wrap_with_sentinel(text: str, before: str = "", after: str = "") -> str:
    return f"concat('{before}[', {text}, ',{_SENTINEL_OBJECT}]{after}')"


def _bind_once(value: str, name: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so that the JSON is parsed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _parse_single_object(text: str, object_type: str) -> str:
    # Spark may read past a syntax error inside an object. It reports this only in the
    # corrupt-record field of a top-level struct, hence the outer object.
    document = _wrap_with_sentinel(text, before=f'{{"{_SENTINEL_KEY}":', after="}")
    schema = f"struct<{_SENTINEL_KEY}: array<{object_type}>, corrupt: string>"
    items = f"parsed.{_SENTINEL_KEY}"
    is_valid = (
        f"parsed.corrupt IS NULL AND get({items}, 1)['{_SENTINEL_KEY}'] IS NOT NULL"
    )
    parsed = f"from_json({document}, '{schema}', {_STRICT_JSON_OPTIONS})"
    return _bind_once(parsed, "parsed", f"if({is_valid}, get({items}, 0), NULL)")


def is_json(text: str) -> str:
    """Check whether the text is exactly one JSON value of any type. The result is never null.

    Valid JSON can fail the sentinel check if it is nested too deeply to be returned as a string.
    The fallback makes the parser skip over it twice, as an object member and as an array element.
    Only a single value is valid in both positions.
    """
    has_sentinel = f"get(from_json({_wrap_with_sentinel(text)}, 'array<string>', {_STRICT_JSON_OPTIONS}), 1) <=> '{_SENTINEL_OBJECT}'"
    fallback_json = f"""concat('{{"member":', {text}, ',"elements":[', {text}, '],{_SENTINEL_OBJECT[1:]}')"""
    parsed = f"from_json({fallback_json}, 'struct<{_SENTINEL_KEY}: string, corrupt: string>', {_STRICT_JSON_OPTIONS})"
    return f"({has_sentinel} OR {parsed} <=> struct('', string(NULL)))"


def may_exceed_limits(text: str) -> str:
    """Check whether a null from ``extract_object_fields`` may be due to the parser's limits."""
    long_key_pattern = rf""""[^"]{{{_MAX_KEY_LENGTH},}}+"{_SPACE}:"""
    return rf"""(
        {text} RLIKE r'^{_SPACE}\{{'
        AND (regexp_count({text}, r'[\[{{]') > {_MAX_TEXT_DEPTH} OR {text} RLIKE r'{long_key_pattern}')
    )"""


def parse_typed_fields(text: str, fields_ddl: str) -> str:
    """Parse a struct with schema ``fields_ddl``; null unless the text is one conforming object."""
    return _parse_single_object(text, f"struct<{fields_ddl}, {_SENTINEL_KEY}: string>")


def extract_object_fields(text: str, keys: Sequence[str]) -> str:
    """Extract top-level keys into a struct of strings; null unless the text is one JSON object.

    Duplicate keys resolve to the last value. Missing keys and JSON nulls produce null fields.
    """
    return parse_typed_fields(text, ", ".join(f"{key}: string" for key in keys))


def extract_nested_fields(text: str, paths: Iterable[str]) -> str:
    """Extract dotted paths into nested structs of strings. Fields under a non-object are null.

    Input that matches the expected schema is parsed once. Anything else is parsed level by level.
    """
    tree: dict[str, dict] = {}
    for path in paths:
        node = tree
        for key in path.split("."):
            node = node.setdefault(key, {})
    return f"coalesce({_parse_single_object(text, _build_nested_schema(tree))}, {_parse_by_level(text, tree, 'level')})"


def _build_nested_schema(tree: dict[str, dict]) -> str:
    fields_ddl = "".join(
        f"{key}: {_build_nested_schema(subtree)}, " for key, subtree in tree.items()
    )
    return f"struct<{fields_ddl}{_SENTINEL_KEY}: string>" if tree else "string"


def _parse_by_level(text: str, tree: dict[str, dict], name: str) -> str:
    if not tree:
        return text
    field_exprs = "".join(
        f"{_parse_by_level(f'{name}.{key}', subtree, f'{name}_{key}')} AS {key}, "
        for key, subtree in tree.items()
    )
    body = f"struct({field_exprs}string(NULL) AS {_SENTINEL_KEY})"
    return _bind_once(extract_object_fields(text, list(tree)), name, body)


def quote_number(text: str, *keys: str) -> str:
    """Quote JSON numbers under the given ``keys`` where needed to preserve their formatting.

    Spark parses an unquoted number as a double and reformats it: ``10.50`` becomes ``10.5`` and
    ``0.0005`` becomes ``5.0E-4``. Only numbers that might not round-trip are quoted. Negative zero
    equals zero, so its sign is dropped.
    """
    unsafe_number = f"(?!{_ROUND_TRIP_SAFE_NUMBER}{_VALUE_END})(?:-(?={_ZERO}))?({_NUMBER})(?={_VALUE_END})"
    pattern = f"""r'"({"|".join(keys)})"{_SPACE}:{_SPACE}{unsafe_number}'"""
    quoted = f"""regexp_replace({text}, {pattern}, '"$1":"$2"')"""
    return f"if({text} RLIKE r':{_SPACE}(?=[-0-9]){unsafe_number}', {quoted}, {text})"


def _to_unicode_escape(text: str, character: str) -> str:
    return f"replace({text}, r'\\{character}', r'\\u{ord(character):04x}')"


def parse_tagged_members(text: str) -> str:
    """Parse an array of top-level ``(key, value)`` pairs; null unless the text is one JSON object.

    Every JSON string is tagged before parsing to distinguish ``"1"`` from ``1``. Use
    ``strip_string_tag`` to read keys and strings, and ``json_type`` to get the type of a value.
    Duplicate keys are preserved in input order.
    """
    # Replace escaped backslashes before escaped quotes, so every remaining quote delimits a string.
    escaped = _to_unicode_escape(_to_unicode_escape(text, "\\"), '"')
    tagged = f"""replace({escaped}, '"', '"{_STRING_TAG}')"""
    return f"map_entries({_parse_single_object(tagged, 'map<string, string>')})"


def strip_string_tag(tagged: str) -> str:
    """Remove the tag from a key or string value returned by ``parse_tagged_members``."""
    return f"substr({tagged}, {len(_STRING_TAG) + 1})"


def json_type(value: str) -> str:
    """Return the JSON type of a value from ``parse_tagged_members``."""
    return f"""CASE coalesce(left({value}, 1), 'n')
        WHEN '{_STRING_TAG}' THEN 'string'
        WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean'
        WHEN 'f' THEN 'boolean'
        WHEN '{{' THEN 'object'
        WHEN '[' THEN 'array'
        ELSE 'number'
    END"""


def extract_string_field(text: str, key: str) -> str:
    """Return the last value of a top-level key if it is a JSON string, otherwise null."""
    matches = f"filter({parse_tagged_members(text)}, member -> member.key = '{_STRING_TAG}{key}')"
    body = f"if({json_type('found')} = 'string', {strip_string_tag('found')}, NULL)"
    return _bind_once(f"try_element_at({matches}, -1).value", "found", body)
