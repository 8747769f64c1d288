"""JSON structure probes on payload text.

``from_json`` reads absent, null and mistyped fields alike as NULL. The
probes here tell them apart where the rules need it: a key's presence comes
from the top-level key list, and "is an object" from a NULL struct under a
present key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_level_keys(body: Column) -> Column:
    """Keys of a JSON object's top level; NULL when the text is not exactly one object.

    Spark's JSON functions accept single quotes and ignore whatever follows the first
    value. Read as the only element of an array, such text fails to parse.
    """
    only = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<struct<_:string>>",
                       {"allowSingleQuotes": "false"})
    return F.when((F.size(only) == 1) & F.get(only, 0).isNotNull(),
                  F.array_distinct(F.json_object_keys(body)))


def has_key(keys: Column, key: str) -> Column:
    return F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))


def missing_keys(keys: Column, required: list[str]) -> Column:
    """Required keys absent from ``keys``, sorted; empty when ``keys`` is NULL."""
    wanted = F.array(*[F.lit(k) for k in sorted(required)])
    return F.when(keys.isNull(), F.array().cast("array<string>")).otherwise(
        F.array_sort(F.array_except(wanted, keys)))


def parse_iso_timestamp(text: Column) -> Column:
    """ISO 8601 text with an offset, with or without a fraction; NULL if invalid."""
    return F.try_to_timestamp(text)


def string_variant(text: Column) -> Column:
    """A JSON string value as a VARIANT."""
    wrapped = F.to_json(F.struct(text.alias("v")))
    return F.call_function("variant_get", F.parse_json(wrapped), F.lit("$.v"), F.lit("variant"))


def set_string_fields(body: Column, fields: dict[str, Column]) -> Column:
    """Rewrite a JSON object's text on one line with string fields set, keeping all others.

    Fields of the same name are replaced. ``body`` must be one object, as :func:`top_level_keys`
    tells. New fields are put behind its own text, which is far cheaper than writing every value
    anew. Only an object that has such a field already, or repeats one, is taken apart.
    """
    names = list(fields)
    keys = F.json_object_keys(body)
    clash = F.arrays_overlap(keys, F.array(*map(F.lit, names))) | (F.size(F.array_distinct(keys)) < F.size(keys))
    added = F.to_json(F.struct(*(value.alias(name) for name, value in fields.items())), {"ignoreNullFields": "false"})
    # Line breaks can only stand between the values; inside a string they are escaped.
    text = F.rtrim(F.replace(F.replace(body, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" ")), F.lit(" \t"))
    appended = F.concat(F.left(text, F.length(text) - 1), F.when(F.size(keys) > 0, ",").otherwise(""),
                        F.substring(added, 2, 1 << 30))
    return F.when(clash, _replace_string_fields(body, fields)).otherwise(appended)


def _replace_string_fields(body: Column, fields: dict[str, Column]) -> Column:
    """The object is read as a map of VARIANT values, so nested values, numbers and key names pass through."""
    members = F.call_function("variant_get", F.parse_json(body), F.lit("$"),
                              F.lit("map<string,variant>"))
    names = list(fields)
    kept = F.map_filter(members, lambda k, _: ~k.isin(*names))
    added = F.create_map(*[part for name in names
                           for part in (F.lit(name), string_variant(fields[name]))])
    return F.to_json(F.map_concat(kept, added))
