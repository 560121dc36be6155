"""Tests for JSON Schema validation. All schemas and values are synthetic."""

import json
import random
import re

from pyspark.sql import functions as F

from gridloom.llm.json_schema import find_violations
from tests.llm.corpus import make_jvm_df

TYPES = {
    "null": type(None),
    "boolean": bool,
    "integer": int,
    "string": str,
    "array": list,
    "object": dict,
}
PROPERTY_NAMES = ["a", "b", "ab"]


def collect_violations(spark, pairs):
    df = make_jvm_df(
        spark,
        [(json.dumps(schema), json.dumps(value)) for schema, value in pairs],
        "s string, v string",
    )
    parsed = df.select(
        F.parse_json("v").alias("value"), F.parse_json("s").alias("schema")
    )
    return [
        row[0]
        for row in parsed.select(
            find_violations(F.col("value"), F.col("schema"))
        ).collect()
    ]


def assert_cases(spark, cases):
    assert collect_violations(spark, [case[:2] for case in cases]) == [
        expected for *_, expected in cases
    ]


def is_valid(value, schema, root):
    """Validate a value recursively, as a reference implementation of the keywords used by ``random_schema``."""
    if isinstance(schema, bool):
        return schema
    members, items = (
        value if isinstance(value, cls) else cls() for cls in (dict, list)
    )

    def matches(subschema, instance=value):
        return is_valid(instance, subschema, root)

    def get_pattern_schemas(name):
        return [
            sub
            for pattern, sub in schema.get("patternProperties", {}).items()
            if re.search(pattern, name)
        ]

    def is_declared(name):
        return name in schema.get("properties", {}) or get_pattern_schemas(name)

    validators = {
        "type": lambda name: type(value) is TYPES[name],
        "const": lambda arg: arg == value,
        "minimum": lambda minimum: type(value) is not int or value >= minimum,
        "multipleOf": lambda divisor: type(value) is not int or value % divisor == 0,
        "uniqueItems": lambda _: all(items.count(item) == 1 for item in items),
        "required": lambda names: not isinstance(value, dict)
        or members.keys() >= set(names),
        "dependentRequired": lambda arg: all(
            members.keys() >= set(arg[name]) for name in arg.keys() & members
        ),
        "dependentSchemas": lambda arg: all(
            matches(arg[name]) for name in arg.keys() & members
        ),
        "properties": lambda arg: all(
            matches(arg[name], members[name]) for name in arg.keys() & members
        ),
        "patternProperties": lambda _: all(
            matches(sub, members[name])
            for name in members
            for sub in get_pattern_schemas(name)
        ),
        "additionalProperties": lambda arg: all(
            is_declared(name) or matches(arg, members[name]) for name in members
        ),
        "propertyNames": lambda arg: all(matches(arg, name) for name in members),
        "prefixItems": lambda arg: all(map(matches, arg, items)),
        "items": lambda arg: all(
            matches(arg, item) for item in items[len(schema.get("prefixItems", [])) :]
        ),
        "contains": lambda arg: not isinstance(value, list)
        or any(matches(arg, item) for item in items),
        "allOf": lambda arg: all(map(matches, arg)),
        "anyOf": lambda arg: any(map(matches, arg)),
        "oneOf": lambda arg: sum(map(matches, arg)) == 1,
        "not": lambda arg: not matches(arg),
        "if": lambda arg: matches(schema.get("then" if matches(arg) else "else", True)),
        "$ref": lambda _: matches(root),
    }
    return all(
        validators[keyword](schema[keyword]) for keyword in schema.keys() & validators
    )


def random_value(rng, depth):
    kind = rng.randrange(3) if depth else 0
    size = rng.randrange(4)
    if kind == 1:
        return [random_value(rng, depth - 1) for _ in range(size)]
    if kind == 2:
        return {
            name: random_value(rng, depth - 1)
            for name in rng.sample(PROPERTY_NAMES, size)
        }
    return rng.choice([None, True, 2, 3, 6, *PROPERTY_NAMES])


def random_schema(rng, depth):
    """Generate a random schema. Only property and item subschemas reference the root, so recursion terminates."""

    def make_subschema():
        return (
            random_schema(rng, depth - 1) if rng.random() < 0.9 else rng.random() < 0.5
        )

    def make_child_schema():
        return make_subschema() if rng.random() < 0.8 else {"$ref": "#"}

    leaf_factories = [
        lambda: {"type": rng.choice(list(TYPES))},
        lambda: {"const": random_value(rng, 1)},
        lambda: {rng.choice(["minimum", "multipleOf"]): 3, "uniqueItems": True},
        lambda: {"required": [rng.choice(PROPERTY_NAMES)]},
        lambda: {"dependentRequired": {"a": ["b"]}},
    ]
    nested_factories = [
        lambda: {
            rng.choice(["allOf", "anyOf", "oneOf"]): [
                make_subschema() for _ in range(rng.randint(1, 3))
            ]
        },
        lambda: {"not": make_subschema()},
        lambda: {
            "if": make_subschema(),
            rng.choice(["then", "else"]): make_subschema(),
        },
        lambda: {"dependentSchemas": {"a": make_subschema()}},
        lambda: {
            "properties": {rng.choice(PROPERTY_NAMES): make_child_schema()},
            "additionalProperties": make_child_schema(),
        },
        lambda: {"patternProperties": {"^a": make_child_schema()}},
        lambda: {"prefixItems": [make_child_schema()], "items": make_child_schema()},
        lambda: {
            rng.choice(["items", "contains", "propertyNames"]): make_child_schema()
        },
    ]
    factories = rng.sample(
        leaf_factories + 2 * nested_factories if depth else leaf_factories,
        rng.randint(1, 2),
    )
    return {
        keyword: argument
        for factory in factories
        for keyword, argument in factory().items()
    }


def test_schema_keywords(spark):
    stop_schema = {
        "required": ["city"],
        "properties": {"nights": {"type": "integer", "exclusiveMinimum": 0}},
    }
    cases = [
        ({"type": "integer"}, 2.0, []),
        ({"type": "integer"}, 2.5, ["$: type"]),
        ({"type": "integer"}, "2", ["$: type"]),
        ({"type": "number"}, True, ["$: type"]),
        ({"type": ["string", "null"]}, None, []),
        ({"type": "object", "required": ["a"]}, [], ["$: type"]),
        (
            {"required": ["a"], "properties": {"a": {"type": "string"}}},
            {"a": None},
            ["$.a: type"],
        ),
        ({"enum": ["a", 1, None, {"x": 1}]}, {"x": 1.0}, []),
        ({"enum": ["a", 1]}, "1", ["$: enum"]),
        ({"const": False}, 0, ["$: const"]),
        ({"minimum": 1, "maximum": 3}, 4, ["$: maximum"]),
        ({"minimum": 1, "maxLength": 2, "pattern": "^a"}, "🙂🙂", ["$: pattern"]),
        (
            {"minItems": 3, "items": {"type": "string"}},
            ["a", None],
            ["$: minItems", "$[1]: type"],
        ),
        (
            {"properties": {"a": True}, "additionalProperties": False},
            {"a": 1, "b": 2},
            ["$.b: not_allowed"],
        ),
        ({"anyOf": [{"type": "string"}], "description": "words"}, 1, ["$: anyOf"]),
        (
            {"properties": {"stops": {"items": stop_schema}}},
            {"stops": [{"city": "x"}, {"nights": 0}]},
            ["$.stops[1].nights: exclusiveMinimum", "$.stops[1]: required city"],
        ),
    ]
    assert_cases(spark, cases)


def test_combinators_and_references(spark):
    nullable = {"anyOf": [{"$ref": "#/$defs/a~1b%20c"}, {"type": "null"}]}
    model = {
        "$defs": {"a/b c": {"required": ["city"]}},
        "properties": {"stop": nullable},
    }
    tree = {
        "properties": {"size": {"type": "integer"}, "parts": {"items": {"$ref": "#"}}}
    }
    cases = [
        (model, {"stop": None}, []),
        (model, {"stop": {"city": "x"}}, []),
        (model, {"stop": {}}, ["$.stop: anyOf"]),
        (
            tree,
            {"parts": [{"parts": [{}, {"parts": [{"size": "x"}]}]}]},
            ["$.parts[0].parts[1].parts[0].size: type"],
        ),
        (
            {"allOf": [{"minimum": 3}, {"$ref": "#/allOf/0"}, {"multipleOf": 0.4}]},
            1,
            ["$: minimum", "$: multipleOf"],
        ),
        ({"multipleOf": 0.01}, 19.99, []),
        ({"oneOf": [{"type": "number"}, {"type": "integer"}]}, 1, ["$: oneOf"]),
        ({"contains": True}, [], ["$: contains"]),
    ]
    assert_cases(spark, cases)


def test_schema_errors_are_reported_even_inside_combinators(spark):
    cases = [
        ({"$ref": "#"}, 1, ["$: unresolved_reference"]),
        ({"not": {"not": {"$ref": "#/nowhere"}}}, 1, ["$: unresolved_reference"]),
        ({"items": {"$ref": "other.json#"}}, [1], ["$[0]: unresolved_reference"]),
        (
            {"anyOf": [True, {"unevaluatedItems": False}]},
            [],
            ["$: unsupported_keyword"],
        ),
        ({"pattern": "("}, "(", ["$: pattern"]),
        (
            {"anyOf": 1, "properties": [], "multipleOf": 0, "required": 2, "if": None},
            1,
            [],
        ),
    ]
    assert_cases(spark, cases)


def test_deeply_nested_values_and_long_arrays(spark):
    """Failed branches must short-circuit, or the first case would visit 2^200 nodes."""
    union_schema = {
        "oneOf": [
            {"properties": {"op": {"const": op}, "of": {"$ref": "#"}}}
            for op in ("and", "or")
        ]
    }
    nested_value = {"op": "or"}
    for _ in range(200):
        nested_value = {"op": "and", "of": nested_value}
    array_schema = {"items": {"anyOf": [{"type": "integer"}, {"type": "null"}]}}
    assert_cases(
        spark,
        [
            (union_schema, nested_value, []),
            (array_schema, [*range(3000), "x"], ["$[3000]: anyOf"]),
        ],
    )


def test_random_schemas_match_reference_validator(spark):
    rng = random.Random(0)
    pairs = [(random_schema(rng, 3), random_value(rng, 3)) for _ in range(3000)]
    expected = [is_valid(value, schema, schema) for schema, value in pairs]
    assert 1000 < sum(expected) < 2400
    assert [
        not violations for violations in collect_violations(spark, pairs)
    ] == expected
