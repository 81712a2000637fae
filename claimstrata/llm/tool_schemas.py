"""Validate tool call arguments against JSON schemas in Spark SQL.

Schemas are compiled into rows of rules, so the query plan does not grow with the number of tools. Types, enums,
patterns, required and additional properties, and numeric and size bounds are validated at any nesting depth,
including through `allOf`, local `$ref`s, and an `anyOf` that makes one schema nullable. Schemas with any other
constraint are rejected, so no call passes unvalidated. Annotations such as `description` and `format` are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimstrata.functions.columns import let

# Keywords copied into a rule unchanged, mapped to their Spark SQL types.
_SIMPLE_KEYWORD_TYPES = {
    **dict.fromkeys(
        ("minimum", "maximum", "exclusiveMinimum", "exclusiveMaximum"), "double"
    ),
    **dict.fromkeys(
        (
            "minLength",
            "maxLength",
            "minItems",
            "maxItems",
            "minProperties",
            "maxProperties",
        ),
        "long",
    ),
    "pattern": "string",
    "uniqueItems": "boolean",
    "required": "array<string>",
}
_RULE_SCHEMA = (
    "label string, arrays array<string>, path string, optional boolean, type array<string>, enum array<string>, "
    "const string, additionalProperties array<string>, "
) + ", ".join(
    f"{keyword} {sql_type}" for keyword, sql_type in _SIMPLE_KEYWORD_TYPES.items()
)
_UNSUPPORTED_KEYWORDS = frozenset(
    "oneOf not if multipleOf contains prefixItems unevaluatedItems patternProperties propertyNames dependencies "
    "dependentRequired dependentSchemas unevaluatedProperties $dynamicRef $recursiveRef".split()
)
_NULL_SCHEMA = {"type": "null"}


class ToolRules:
    """Validation rules compiled from each tool's JSON schema. Raises `ValueError` if one is not fully supported."""

    def __init__(self, schemas: Mapping[str, Mapping]) -> None:
        self._tools = [
            {"name": name, "rules": list(_rules(root, root, _RuleTarget()))}
            for name, root in schemas.items()
        ]
        self._keywords = {
            keyword
            for tool in self._tools
            for rule in tool["rules"]
            for keyword in rule
        }

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per tool with its `name` and `rules`."""
        rows = F.from_json(
            F.lit(json.dumps(self._tools)),
            f"array<struct<name string, rules array<struct<{_RULE_SCHEMA}>>>>",
        )

        def canonicalize_literals(rule: Column) -> Column:
            enum_values = F.transform(rule["enum"], _canonicalize_json)
            return rule.withField("enum", enum_values).withField(
                "const", _canonicalize_json(rule["const"])
            )

        tools = spark.range(1, numPartitions=1).select(F.inline(rows))
        return tools.withColumn("rules", F.transform("rules", canonicalize_literals))

    def violations(self, arguments: Column, rules: Column) -> Column:
        """Validate the variant `arguments` against `rules`, returning an array of errors like `maximum $.limit`."""

        def check_rule(rule: Column) -> Column:
            def check_value(value: Column) -> Column:
                return let(
                    F.to_json(value),
                    lambda text: _find_violated_keywords(
                        value, text, rule, self._keywords
                    ),
                )

            roots = F.aggregate(rule["arrays"], F.array(arguments), _items)
            values = F.transform(
                roots, lambda root: F.try_variant_get(root, rule["path"], "variant")
            )
            return F.flatten(F.transform(F.array_compact(values), check_value))

        return F.array_distinct(F.flatten(F.transform(rules, check_rule)))


class _RuleTarget(NamedTuple):
    """Where a rule applies: at `path` within the items of nested `arrays`. Values may be null if `optional`."""

    label: str = "$"
    arrays: tuple[str, ...] = ()
    path: str = "$"
    optional: bool = False

    def member(self, name: str) -> _RuleTarget:
        segment = f"['{name}']" if '"' in name else f'["{name}"]'
        return _RuleTarget(f"{self.label}.{name}", self.arrays, self.path + segment)

    def items(self) -> _RuleTarget:
        return _RuleTarget(f"{self.label}[]", (*self.arrays, self.path))


def _rules(
    schema: Mapping | bool,
    root: Mapping,
    target: _RuleTarget,
    seen_refs: tuple[str, ...] = (),
) -> Iterator[dict]:
    if isinstance(schema, bool):
        schema = {} if schema else {"type": []}
    if unsupported := _find_unsupported_keywords(schema, seen_refs):
        raise ValueError(f"cannot check {', '.join(unsupported)} at {target.label}")
    if constraints := _extract_constraints(schema):
        yield target._asdict() | constraints
    children = [(child, target) for child in schema.get("allOf", ())]
    children += [
        (child, target._replace(optional=True))
        for child in schema.get("anyOf", ())
        if child != _NULL_SCHEMA
    ]
    children += [
        (child, target.member(name))
        for name, child in schema.get("properties", {}).items()
    ]
    if "items" in schema:
        children.append((schema["items"], target.items()))
    for child, child_target in children:
        yield from _rules(child, root, child_target, seen_refs)
    if pointer := schema.get("$ref"):
        yield from _rules(
            _resolve_json_pointer(pointer, root), root, target, (*seen_refs, pointer)
        )


def _find_unsupported_keywords(
    schema: Mapping, seen_refs: tuple[str, ...]
) -> list[str]:
    any_of = schema.get("anyOf")
    pointer = schema.get("$ref")
    unsupported_forms = {
        "anyOf": any_of is not None
        and (len(any_of) != 2 or any_of.count(_NULL_SCHEMA) != 1),
        "$ref": pointer is not None
        and (pointer in seen_refs or not pointer.startswith("#/")),
        "items": isinstance(schema.get("items"), list),
        "additionalProperties": schema.get("additionalProperties", True)
        not in (True, False, {}),
        **{
            bound: isinstance(schema.get(bound), bool)
            for bound in ("exclusiveMinimum", "exclusiveMaximum")
        },
    }
    return sorted(
        keyword
        for keyword in schema
        if keyword in _UNSUPPORTED_KEYWORDS or unsupported_forms.get(keyword)
    )


def _extract_constraints(schema: Mapping) -> dict:
    """Return the schema's own constraints as rule fields, excluding those of its subschemas."""
    rule = {
        keyword: schema[keyword]
        for keyword in _SIMPLE_KEYWORD_TYPES
        if keyword in schema
    }
    if "type" in schema:
        rule["type"] = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
    if "enum" in schema:
        rule["enum"] = [json.dumps(enum_value) for enum_value in schema["enum"]]
    if "const" in schema:
        rule["const"] = json.dumps(schema["const"])
    if schema.get("additionalProperties") is False:
        rule["additionalProperties"] = list(schema.get("properties", ()))
    return rule


def _resolve_json_pointer(pointer: str, root: Mapping) -> Mapping | bool:
    for segment in pointer.split("/")[1:]:
        name = segment.replace("~1", "/").replace("~0", "~")
        if not isinstance(root, Mapping) or name not in root:
            raise ValueError(
                f"cannot check $ref {pointer}, which names no member of the schema"
            )
        root = root[name]
    return root


def _canonicalize_json(text: Column) -> Column:
    return F.to_json(F.parse_json(text))


def _items(values: Column, path: Column) -> Column:
    arrays = F.transform(
        values, lambda value: F.try_variant_get(value, path, "array<variant>")
    )
    return F.flatten(F.array_compact(arrays))


def _find_violated_keywords(
    value: Column, text: Column, rule: Column, used_keywords: Collection[str]
) -> Column:
    """Return the keywords of `rule` that `value` violates. `text` is the value's canonical JSON.

    Only checks for `used_keywords`, which appear in at least one schema, are added to the query plan.
    """

    def build_checks(is_valid_type: Column, **conditions: Column) -> Column:
        checks = {
            "enum": ~F.array_contains(rule["enum"], text),
            "const": text != rule["const"],
            **conditions,
        }
        active_checks = (
            F.when(violated, keyword)
            for keyword, violated in checks.items()
            if keyword in used_keywords
        )
        return F.array(F.when(~is_valid_type, "type"), *active_checks)

    def allows_type(json_type: str) -> Column:
        return F.array_contains(rule["type"], json_type)

    def check_size(suffix: str, size: Column) -> dict[str, Column]:
        return {
            f"min{suffix}": size < rule[f"min{suffix}"],
            f"max{suffix}": size > rule[f"max{suffix}"],
        }

    def check_object(keys: Column) -> Column:
        return build_checks(
            allows_type("object"),
            required=F.size(F.array_except(rule["required"], keys)) > 0,
            additionalProperties=F.size(
                F.array_except(keys, rule["additionalProperties"])
            )
            > 0,
            **check_size("Properties", F.size(keys)),
        )

    def check_array(items: Column) -> Column:
        has_dups = F.size(
            F.array_distinct(F.transform(items, lambda item: F.to_json(item)))
        ) < F.size(items)
        return build_checks(
            allows_type("array"),
            uniqueItems=rule["uniqueItems"] & has_dups,
            **check_size("Items", F.size(items)),
        )

    def check_string(string: Column) -> Column:
        is_mismatch = ~F.regexp_like(string, rule["pattern"])
        return build_checks(
            allows_type("string"),
            pattern=is_mismatch,
            **check_size("Length", F.length(string)),
        )

    def check_number(number: Column) -> Column:
        return build_checks(
            allows_type("number") | allows_type("integer") & (number % 1 == 0),
            minimum=number < rule["minimum"],
            maximum=number > rule["maximum"],
            exclusiveMinimum=number <= rule["exclusiveMinimum"],
            exclusiveMaximum=number >= rule["exclusiveMaximum"],
        )

    violations = (
        F.when(text.startswith('"'), let(value.try_cast("string"), check_string))
        .when(text.startswith("{"), let(F.json_object_keys(text), check_object))
        .when(text.startswith("["), check_array(value.try_cast("array<variant>")))
        .when(
            text == "null",
            F.when(rule["optional"], F.array()).otherwise(
                build_checks(allows_type("null"))
            ),
        )
        .when(text.isin("true", "false"), build_checks(allows_type("boolean")))
        .otherwise(let(text.try_cast("double"), check_number))
    )
    return F.transform(
        F.array_compact(violations),
        lambda keyword: F.concat_ws(" ", keyword, rule["label"]),
    )
