"""Parse JSON text into variants and validate them against a JSON Schema using Spark built-ins.

Serializing a variant with ``to_json`` gives its canonical form: no whitespace, keys sorted at every
depth, and a single representation for each string and for equal decimal numbers.
"""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlens.llm.columns import let

# Maps each JSON Schema type to a regex for the type names that ``schema_of_variant`` returns.
_TYPE_PATTERNS = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "string": "STRING",
    "integer": r"BIGINT|DECIMAL\(\d+,0\)",
    "number": "BIGINT|DECIMAL|DOUBLE",
    "array": "ARRAY",
    "object": "OBJECT",
}
_OBJECT_KEYWORDS = {"properties", "required", "additionalProperties"}
_SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "minimum",
    "maximum",
    "pattern",
    "items",
} | _OBJECT_KEYWORDS
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def parse_json_strict(text: Column) -> Column:
    """Parse exactly one JSON value into a variant. Other input and duplicate keys give null."""
    # The parser ignores trailing content. Inside an array, it causes an error or an extra element.
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    elements = wrapped.try_cast("array<variant>")
    return F.when(F.size(elements) == 2, F.try_parse_json(text))


def find_schema_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a variant's distinct schema violations, each formatted as ``path: keyword``.

    Unsupported keywords raise an error rather than silently accepting every value.
    """
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")

    def has_type(*types: str) -> Column:
        return F.schema_of_variant(value).rlike(
            f"^({'|'.join(_TYPE_PATTERNS[name] for name in types)})"
        )

    number = F.when(has_type("number"), value.try_cast("double"))
    violation_checks = {
        "type": lambda types: ~has_type(
            *([types] if isinstance(types, str) else types)
        ),
        "enum": lambda options: ~F.to_json(value).isin(
            *map(_to_canonical_json, options)
        ),
        "minimum": lambda minimum: number < minimum,
        "maximum": lambda maximum: number > maximum,
        "pattern": lambda pattern: has_type("string")
        & ~value.cast("string").rlike(pattern),
    }
    keyword_violations = [
        F.when(is_violated(schema[keyword]), f"{path}: {keyword}")
        for keyword, is_violated in violation_checks.items()
        if keyword in schema
    ]
    violations = [F.array(*keyword_violations).cast("array<string>")]
    if "items" in schema:
        items = value.try_cast("array<variant>")
        item_violations = F.transform(
            items,
            lambda item: find_schema_violations(item, schema["items"], f"{path}[]"),
        )
        violations.append(F.flatten(item_violations))
    if schema.keys() & _OBJECT_KEYWORDS:
        members = value.try_cast("map<string,variant>")
        violations.append(
            let(members, lambda obj: _find_property_violations(obj, schema, path))
        )
    distinct_violations = F.array_distinct(
        F.array_compact(F.flatten(F.array_compact(F.array(*violations))))
    )
    return F.when(value.isNotNull(), distinct_violations).otherwise(F.array())


def _find_property_violations(members: Column, schema: Mapping, path: str) -> Column:
    properties = schema.get("properties", {})
    allow_additional = schema.get("additionalProperties", True)
    if not isinstance(allow_additional, bool):
        raise ValueError("additionalProperties must be true or false")
    violations = [
        F.when(~F.map_contains_key(members, name), f"{path}.{name}: required")
        for name in schema.get("required", [])
    ]
    if not allow_additional:
        extra_keys = F.array_except(F.map_keys(members), F.lit(list(properties)))
        violations.append(
            F.when(F.size(extra_keys) > 0, f"{path}: additionalProperties")
        )
    nested = [
        find_schema_violations(members[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    return F.concat(F.array(*violations).cast("array<string>"), *nested)


def _to_canonical_json(option: object) -> Column:
    return F.to_json(F.parse_json(F.lit(json.dumps(option))))
