"""Parse schemaless JSON with Spark's built-in parser.

A parsed *value* is a `struct<kind, text>`. `kind` is 'object', 'array', 'string', 'number', 'boolean'
or 'null'. `text` is the unquoted content for a string, null for JSON null, and compact JSON otherwise.
A missing value is SQL null.

Spark's variant type is unsuitable for these documents: it rejects duplicate keys, sorts keys
and rewrites `6.0` as `6`. `from_json` with string fields preserves all of these, but cannot distinguish
`"0"` from `0`. Kinds are therefore inferred from a *skeleton*, a copy of the JSON with every string emptied.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one JSON string literal, including its quotes.
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_STRICT_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_SKELETON_SQL = f"""regexp_replace(json, r'{STRING_PATTERN}', '""')"""

_KIND_FROM_SHAPE_SQL = """
    CASE WHEN shape IS NULL THEN 'null'
         WHEN shape = '' THEN 'string'
         WHEN startswith(shape, '{') THEN 'object'
         WHEN startswith(shape, '[') THEN 'array'
         WHEN shape IN ('true', 'false') THEN 'boolean'
         ELSE 'number' END"""

_DEDUPLICATE_KEYS_SQL = """pairs -> map_from_entries(
    CASE WHEN size(array_distinct(pairs.key)) = size(pairs) THEN pairs
         ELSE transform(array_distinct(pairs.key),
                        wanted -> element_at(filter(pairs, pair -> pair.key = wanted), -1)) END)"""

_NONEMPTY_TEXT_SQL = """item ->
    CASE WHEN item.kind = 'string' THEN if(item.text = '', NULL, item.text)
         WHEN item.text NOT IN ('false', '0', '0.0', '-0.0', '[]', '{}') THEN item.text END"""


def _apply(lambda_sql: str, argument: Column) -> Column:
    """Apply a SQL lambda, evaluating the argument only once however often it is referenced."""
    return F.get(F.call_function("transform", F.array(argument), F.expr(lambda_sql)), 0)


# `from_json` ignores trailing content after the first value. To reject it, the text is parsed inside
# an array and its skeleton inside an object: no trailing content is valid in both.
def _parse_contents_sql(container_type: str) -> str:
    return f"get(from_json('[' || json || ']', 'array<{container_type}>', {_STRICT_OPTIONS}), 0)"


def _parse_shapes_sql(container_type: str) -> str:
    wrapped_sql = f"""'{{"outline":' || {_SKELETON_SQL} || '}}'"""
    return f"from_json({wrapped_sql}, 'map<string,{container_type}>', {_STRICT_OPTIONS})['outline']"


def _quote_sql(text: str) -> str:
    return f"btrim(to_json(array({text})), '[]')"


def _written(value: str) -> str:
    return f"if({value}.kind IN ('string', 'null'), {_quote_sql(f'{value}.text')}, {value}.text)"


def parse_members(text: Column) -> Column:
    """Parse a JSON object into a map of values in source order; null if the text is not a valid object.

    For duplicate keys, the last value is kept.
    """
    return _apply(_DEDUPLICATE_KEYS_SQL, member_list(text))


def member_list(text: Column) -> Column:
    """Parse a JSON object into `key`/`value` entries in source order, keeping duplicate keys; null if invalid."""
    entries_sql = f"""json -> zip_with(
        map_entries({_parse_contents_sql("map<string,string>")}),
        map_values({_parse_shapes_sql("map<string,string>")}),
        (pair, shape) -> named_struct(
            'key', pair.key, 'value', named_struct('kind', {_KIND_FROM_SHAPE_SQL}, 'text', pair.value)))"""
    return _apply(entries_sql, text)


def elements(text: Column) -> Column:
    """Parse a JSON array into an array of values; null if the text is not a valid array."""
    elements_sql = f"""json -> zip_with(
        {_parse_contents_sql("array<string>")},
        {_parse_shapes_sql("array<string>")},
        (content, shape) -> named_struct('kind', {_KIND_FROM_SHAPE_SQL}, 'text', content))"""
    return _apply(elements_sql, text)


def text_if_kind(value: Column, kind: str) -> Column:
    """Return the value's text if it is of the given kind, otherwise null."""
    return _apply(f"item -> if(item.kind = '{kind}', item.text, NULL)", value)


def nonempty_text(value: Column) -> Column:
    """Return the value's text, or null if it is missing, null, false, 0, "", [] or {}."""
    return _apply(_NONEMPTY_TEXT_SQL, value)


def first_nonempty(*values: Column) -> Column:
    """Return the text of the first non-empty value, or null if all are empty."""
    return F.coalesce(*map(nonempty_text, values))


def string_value(text: Column) -> Column:
    """Wrap text as a JSON string value, mapping SQL null to JSON null."""
    kind_sql = "if(content IS NULL, 'null', 'string')"
    return _apply(f"content -> named_struct('kind', {kind_sql}, 'text', content)", text)


def with_tags(document: Column, tags: Mapping[str, Column]) -> Column:
    """Upsert string tags as top-level keys of a `parse_members` map, preserving all other entries."""
    other_entries = F.map_filter(document, lambda key, _: ~key.isin(*tags))
    tag_maps = [
        F.create_map(F.lit(key), string_value(text)) for key, text in tags.items()
    ]
    return F.map_concat(other_entries, *tag_maps)


def value_json(value: Column) -> Column:
    """Serialize a parsed value to JSON."""
    return _apply(f"item -> {_written('item')}", value)


def to_json_object(document: Column) -> Column:
    """Serialize a `parse_members` map to single-line JSON."""
    entry_sql = f"pair -> {_quote_sql('pair.key')} || ':' || {_written('pair.value')}"
    body_sql = f"array_join(transform(map_entries(object), {entry_sql}), ',')"
    return _apply(f"object -> '{{' || {body_sql} || '}}'", document)


def to_indented_json_object(document: Column) -> Column:
    """Serialize a `parse_members` map as an element of a pretty-printed array, one member per line."""
    entry_sql = f"pair -> '    ' || {_quote_sql('pair.key')} || ': ' || {_written('pair.value')}"
    body_sql = rf"array_join(transform(map_entries(object), {entry_sql}), ',\n')"
    return _apply(rf"object -> '  {{\n' || {body_sql} || '\n  }}'", document)


def minify_json(text: Column) -> Column:
    """Remove whitespace between the tokens of valid JSON, leaving the tokens unchanged."""
    return F.regexp_replace(text, rf"({STRING_PATTERN})|\s++", "$1")
