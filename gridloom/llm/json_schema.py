"""Validate JSON values against per-row JSON Schemas in a single Spark SQL expression.

Supports draft 2020-12 keywords at any nesting depth, as well as local references, including recursive ones.
Keywords in ``UNSUPPORTED_KEYWORDS`` are reported rather than ignored, as are references that do not resolve or
resolve only to themselves. ``format`` and unknown keywords are treated as annotations. Patterns use Java regex
syntax, and a pattern that does not compile matches nothing.

SQL expressions cannot recurse, so validation is a breadth-first traversal over a queue of *nodes*, each pairing a
part of the value with its subschema. Every subschema of a branching keyword such as ``anyOf`` is evaluated in its
own *branch*, and a violation fails only that branch. The traversal state records branching keywords in ``choices``
and violations in ``complaints``. Branches are then resolved bottom-up, and the root branch's violations are returned.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keyword -> (JSON type it applies to, comparison that is true when the value or its size violates the limit).
LIMIT_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
    "minProperties": ("object", operator.lt),
    "maxProperties": ("object", operator.gt),
}

BRANCHING_KEYWORDS = ("anyOf", "contains", "if", "not", "oneOf")

UNSUPPORTED_KEYWORDS = (
    "$dynamicRef",
    "$recursiveRef",
    "additionalItems",
    "dependencies",
    "maxContains",
    "minContains",
    "unevaluatedItems",
    "unevaluatedProperties",
)

# Maximum nesting depth that Spark's JSON parser accepts.
MAX_VALUE_DEPTH = 1000

# The first character of serialised JSON determines its type; any other character starts a number.
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_EXACT = "decimal(38, 18)"
_ROOT_BRANCH = 0
_TRAVERSAL_STATE_TYPE = """struct<
    nodes: array<struct<id: bigint, branch: bigint, via: array<string>,
        path: string, value: variant, keywords: map<string, variant>, forbidden: boolean>>,
    choices: array<struct<branch: bigint, path: string, keyword: string, options: array<bigint>>>,
    complaints: array<struct<branch: bigint, text: string>>>"""


def _get_keyword(node: Column, name: str, data_type: str = "variant") -> Column:
    return F.try_element_at(node["keywords"], F.lit(name)).try_cast(data_type)


def _json_type(value: Column) -> Column:
    types = F.create_map(
        *(F.lit(part) for entry in _TYPE_BY_FIRST_CHARACTER.items() for part in entry)
    )
    return F.coalesce(
        F.try_element_at(types, F.substring(F.to_json(value), 1, 1)), F.lit("number")
    )


def _or_empty(values: Column) -> Column:
    return F.coalesce(values, F.array())


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _switch_on_keyword(keyword: Column, cases: Mapping[str, Column]) -> Column:
    """Evaluate only the case that matches ``keyword``, or return null if none does."""
    return reduce(
        lambda acc, name: acc.when(keyword == name, cases[name]),
        cases,
        F.when(F.lit(False), None),
    )


def _matches(text: Column, pattern: Column) -> Column:
    compiled = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    return F.when(compiled.isNotNull(), F.regexp_like(text, pattern)).otherwise(False)


def _build_node(
    node_id: Column,
    branch: Column,
    visited_refs: Column,
    path: Column,
    value: Column,
    schema: Column,
) -> Column:
    """Build a traversal node. Decoding a variant is slow, so the schema is decoded once here."""
    schema_fields = {
        "keywords": schema.try_cast(_OBJECT),
        "forbidden": ~schema.try_cast("boolean"),
    }
    return _named_struct(
        id=node_id,
        branch=branch,
        via=visited_refs,
        path=path,
        value=value,
        **schema_fields,
    )


def _build_violation(branch: Column, path: Column, name: Column) -> Column:
    return _named_struct(
        branch=branch.cast("long"), text=F.concat(path, F.lit(": "), name)
    )


def _violates_keyword(
    value: Column, json_type: Column, keyword: Column, argument: Column
) -> Column:
    """Return whether a value of the given JSON type violates an assertion keyword (one without subschemas)."""
    number = value.try_cast("double")
    text = value.try_cast("string")
    items = value.try_cast(_ARRAY)
    property_names = F.map_keys(value.try_cast(_OBJECT))
    measures = {
        "number": number,
        "string": F.length(text),
        "array": F.size(items),
        "object": F.size(property_names),
    }
    allowed_types = F.coalesce(
        argument.try_cast("array<string>"), F.array(argument.try_cast("string"))
    )
    is_integer = (json_type == "number") & (F.rint(number) == number)
    remainder = F.coalesce(
        *(
            F.try_mod(value.try_cast(data_type), argument.try_cast(data_type))
            for data_type in (_EXACT, "double")
        )
    )
    has_duplicates = F.size(
        F.array_distinct(F.transform(items, lambda item: F.to_json(item)))
    ) < F.size(items)

    def has_missing_dependencies(entry: Column) -> Column:
        return F.array_contains(property_names, entry["key"]) & (
            F.size(F.array_except(entry["value"], property_names)) > 0
        )

    checks = {
        "type": ~F.exists(
            allowed_types,
            lambda name: (name == json_type) | (name == "integer") & is_integer,
        ),
        "enum": ~F.exists(
            argument.try_cast(_ARRAY),
            lambda option: F.to_json(option) == F.to_json(value),
        ),
        "const": F.to_json(argument) != F.to_json(value),
        "pattern": (json_type == "string")
        & ~_matches(text, argument.try_cast("string")),
        "multipleOf": (json_type == "number") & (remainder != 0),
        "uniqueItems": argument.try_cast("boolean") & has_duplicates,
        "dependentRequired": F.exists(
            F.map_entries(argument.try_cast("map<string, array<string>>")),
            has_missing_dependencies,
        ),
    }
    for name, (applies_to, violates_limit) in LIMIT_KEYWORDS.items():
        checks[name] = (json_type == applies_to) & violates_limit(
            measures[applies_to], argument.try_cast("double")
        )
    return _switch_on_keyword(keyword, checks)


def _node_violations(node: Column) -> Column:
    """Return a node's own violations, without descending into child values or subschemas."""
    value, keywords = node["value"], node["keywords"]

    def find_violated_keywords(json_type: Column) -> Column:
        return _or_empty(
            F.map_keys(
                F.map_filter(
                    keywords,
                    lambda name, argument: _violates_keyword(
                        value, json_type, name, argument
                    ),
                )
            )
        )

    missing = F.array_except(
        _get_keyword(node, "required", "array<string>"),
        F.map_keys(value.try_cast(_OBJECT)),
    )
    violation_names = F.concat(
        _let(_json_type(value), find_violated_keywords),
        _or_empty(
            F.transform(missing, lambda name: F.concat(F.lit("required "), name))
        ),
        _or_empty(F.when(node["forbidden"], F.array(F.lit("not_allowed")))),
    )
    unsupported = F.array(
        _build_violation(
            F.lit(_ROOT_BRANCH), node["path"], F.lit("unsupported_keyword")
        )
    )
    return F.concat(
        F.transform(
            violation_names,
            lambda name: _build_violation(node["branch"], node["path"], name),
        ),
        _or_empty(
            F.when(
                F.arrays_overlap(
                    F.map_keys(keywords), F.lit(list(UNSUPPORTED_KEYWORDS))
                ),
                unsupported,
            )
        ),
    )


def _resolve_ref(root_schema: Column, reference: Column) -> Column:
    """Resolve a JSON pointer such as ``#/$defs/city`` to a subschema, or to null if the target does not exist."""

    def resolve_token(schema: Column, token: Column) -> Column:
        name = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        member = F.try_element_at(schema.try_cast(_OBJECT), name)
        return F.coalesce(member, F.get(schema.try_cast(_ARRAY), name.try_cast("int")))

    tokens = F.regexp_extract_all(
        F.try_url_decode(F.replace(reference, F.lit("+"), F.lit("%2B"))),
        F.lit("/([^/]*)"),
    )
    return F.when(
        reference.rlike("^#(/|$)"), F.aggregate(tokens, root_schema, resolve_token)
    )


def _in_place_subschemas(
    node: Column, argument: Column, root_schema: Column
) -> dict[str, Column]:
    """Map each in-place applicator keyword to the subschemas that it applies to the node's own value."""
    reference = argument.try_cast("string")
    property_names = F.map_keys(node["value"].try_cast(_OBJECT))
    target = F.when(
        ~F.array_contains(node["via"], reference), _resolve_ref(root_schema, reference)
    )
    then_else_schemas = (
        F.coalesce(_get_keyword(node, name), F.lit(True).cast("variant"))
        for name in ("then", "else")
    )
    dependent_schemas = F.map_filter(
        argument.try_cast(_OBJECT),
        lambda name, _: F.array_contains(property_names, name),
    )
    return {
        **dict.fromkeys(("allOf", "anyOf", "oneOf"), argument.try_cast(_ARRAY)),
        "$ref": F.array_compact(F.array(target)),
        "not": F.array(argument),
        "if": F.array(argument, *then_else_schemas),
        "dependentSchemas": F.map_values(dependent_schemas),
    }


def _child_subschemas(node: Column, argument: Column) -> dict[str, Column]:
    """Map each child applicator keyword to (path, value, schema) structs for the node's properties or items."""
    properties = F.map_entries(node["value"].try_cast(_OBJECT))
    items = node["value"].try_cast(_ARRAY)

    def build_target(path_segment: Column, value: Column, subschema: Column) -> Column:
        return _named_struct(
            path=F.concat(node["path"], path_segment), value=value, schema=subschema
        )

    def map_properties(
        get_schema: Callable[[Column], Column], field: str = "value"
    ) -> Column:
        def build_property_target(entry: Column) -> Column:
            return build_target(
                F.concat(F.lit("."), entry["key"]),
                entry[field].cast("variant"),
                get_schema(entry["key"]),
            )

        return F.transform(properties, build_property_target)

    def map_items(get_schema: Callable[[Column], Column]) -> Column:
        def build_item_target(value: Column, index: Column) -> Column:
            return build_target(
                F.concat(F.lit("["), index, F.lit("]")), value, get_schema(index)
            )

        return F.transform(items, build_item_target)

    def map_declared_properties(schemas: Column) -> Column:
        return map_properties(lambda name: F.try_element_at(schemas, name))

    def map_pattern_properties(entry: Column) -> Column:
        return map_properties(
            lambda name: F.when(_matches(name, entry["key"]), entry["value"])
        )

    def map_additional_properties(declared_names: Column) -> Column:
        def is_covered(name: Column) -> Column:
            patterns = _or_empty(
                F.map_keys(_get_keyword(node, "patternProperties", _OBJECT))
            )
            return F.array_contains(declared_names, name) | F.exists(
                patterns, lambda pattern: _matches(name, pattern)
            )

        return map_properties(lambda name: F.when(~is_covered(name), argument))

    prefix_length = F.coalesce(
        F.array_size(_get_keyword(node, "prefixItems", _ARRAY)), F.lit(0)
    )
    return {
        "properties": _let(argument.try_cast(_OBJECT), map_declared_properties),
        "additionalProperties": _let(
            _or_empty(F.map_keys(_get_keyword(node, "properties", _OBJECT))),
            map_additional_properties,
        ),
        "patternProperties": F.flatten(
            F.transform(
                F.map_entries(argument.try_cast(_OBJECT)), map_pattern_properties
            )
        ),
        "propertyNames": map_properties(lambda _: argument, "key"),
        "items": map_items(lambda index: F.when(index >= prefix_length, argument)),
        "prefixItems": map_items(lambda index: F.get(argument.try_cast(_ARRAY), index)),
        "contains": map_items(lambda _: argument),
    }


def _expand_applicators(node: Column, root_schema: Column) -> Column:
    """Return the node's applicator keywords, each with the child ``nodes`` that it expands to."""

    def expand_keyword(entry: Column) -> Column:
        keyword, argument = entry["key"], entry["value"]
        in_place_cases = _in_place_subschemas(node, argument, root_schema)
        child_cases = _child_subschemas(node, argument)
        is_in_place = keyword.isin(*in_place_cases)
        instance_fields = {"path": node["path"], "value": node["value"]}
        in_place_targets = F.transform(
            _switch_on_keyword(keyword, in_place_cases),
            lambda subschema: _named_struct(**instance_fields, schema=subschema),
        )
        child_targets = F.filter(
            _switch_on_keyword(keyword, child_cases),
            lambda target: target["schema"].isNotNull(),
        )
        # Track the references followed since the value last changed. A repeated reference indicates a cycle.
        extended_refs = F.array_append(node["via"], argument.try_cast("string"))
        visited_refs = F.when(keyword == "$ref", extended_refs).when(
            is_in_place, node["via"]
        )

        def build_child_node(target: Column, index: Column) -> Column:
            node_id = F.xxhash64(node["id"], keyword, index)
            branch = F.when(keyword.isin(*BRANCHING_KEYWORDS), node_id).otherwise(
                node["branch"]
            )
            return _build_node(
                node_id,
                branch,
                _or_empty(visited_refs),
                target["path"],
                target["value"],
                target["schema"],
            )

        nodes = F.transform(
            F.when(is_in_place, in_place_targets).when(
                keyword.isin(*child_cases), child_targets
            ),
            build_child_node,
        )
        return _named_struct(
            branch=node["branch"], path=node["path"], keyword=keyword, nodes=nodes
        )

    expansions = F.transform(F.map_entries(node["keywords"]), expand_keyword)
    return _or_empty(
        F.filter(expansions, lambda expansion: expansion["nodes"].isNotNull())
    )


def _validate_next_level(state: Column, root_schema: Column) -> Column:
    """Validate the queued nodes and replace them with their children, pruning failed non-root branches."""

    def build_choice(expansion: Column) -> Column:
        return _named_struct(
            branch=expansion["branch"],
            path=expansion["path"],
            keyword=expansion["keyword"],
            options=expansion["nodes"]["id"],
        )

    def is_unresolved_ref(expansion: Column) -> Column:
        return (expansion["keyword"] == "$ref") & (F.size(expansion["nodes"]) == 0)

    def build_ref_violation(expansion: Column) -> Column:
        return _build_violation(
            F.lit(_ROOT_BRANCH), expansion["path"], F.lit("unresolved_reference")
        )

    def advance(complaints: Column) -> Column:
        def should_expand(node: Column) -> Column:
            return (node["branch"] == _ROOT_BRANCH) | ~F.array_contains(
                complaints["branch"], node["branch"]
            )

        def build_next_state(expansions: Column) -> Column:
            choices = F.transform(
                F.filter(
                    expansions,
                    lambda expansion: expansion["keyword"].isin(*BRANCHING_KEYWORDS),
                ),
                build_choice,
            )
            violations = F.concat(
                complaints,
                F.transform(
                    F.filter(expansions, is_unresolved_ref), build_ref_violation
                ),
            )
            bottom_up_choices = F.concat(choices, state["choices"])
            return _named_struct(
                nodes=F.flatten(expansions["nodes"]),
                choices=bottom_up_choices,
                complaints=violations,
            )

        return _let(
            F.flatten(
                F.transform(
                    F.filter(state["nodes"], should_expand),
                    lambda node: _expand_applicators(node, root_schema),
                )
            ),
            build_next_state,
        )

    return _let(
        F.concat(
            state["complaints"],
            F.flatten(F.transform(state["nodes"], _node_violations)),
        ),
        advance,
    )


def _resolve_branches(complaints: Column, choice: Column) -> Column:
    """Append a violation for a branching keyword unless the results of its branches satisfy it."""

    def is_satisfied(branch_results: Column) -> Column:
        num_passed = F.size(F.filter(branch_results, lambda passed: passed))
        rules = {
            "anyOf": num_passed > 0,
            "contains": num_passed > 0,
            "not": num_passed == 0,
            "oneOf": num_passed == 1,
        }
        return _switch_on_keyword(
            choice["keyword"],
            rules
            | {
                "if": F.when(branch_results[0], branch_results[1]).otherwise(
                    branch_results[2]
                )
            },
        )

    branch_results = F.transform(
        choice["options"],
        lambda branch: ~F.array_contains(complaints["branch"], branch),
    )
    violation = _build_violation(choice["branch"], choice["path"], choice["keyword"])
    return F.when(_let(branch_results, is_satisfied), complaints).otherwise(
        F.concat(complaints, F.array(violation))
    )


def _max_traversal_depth(value: Column, schema: Column) -> Column:
    """Return an upper bound on the number of traversal levels.

    Each level enters one object of the schema. References can revisit all of them at every depth of the value.
    """
    value_depth = F.least(
        F.regexp_count(F.to_json(value), F.lit(r"[{\[]")), F.lit(MAX_VALUE_DEPTH)
    )

    def count_levels(schema_json: Column) -> Column:
        return (
            F.regexp_count(schema_json, F.lit(r"\{"))
            * F.when(schema_json.contains('"$ref"'), 2 * (value_depth + 1)).otherwise(1)
            + 1
        )

    return _let(F.to_json(schema), count_levels)


def find_violations(value: Column, schema: Column) -> Column:
    """Validate a variant value against a variant schema and return the distinct violations, sorted.

    Violations have the form ``$.stops[1].city: type``. A failed branching keyword is reported by name, such as
    ``$.limit: anyOf``. If the value or the schema is SQL null, the result is an empty array.
    """
    root_node = _build_node(
        F.lit(_ROOT_BRANCH), F.lit(_ROOT_BRANCH), F.array(), F.lit("$"), value, schema
    )
    initial_state = F.struct(F.array(root_node), F.array(), F.array()).cast(
        _TRAVERSAL_STATE_TYPE
    )

    def descend(state: Column, _level: Column) -> Column:
        return F.when(
            F.size(state["nodes"]) > 0, _validate_next_level(state, schema)
        ).otherwise(state)

    def finalise(state: Column) -> Column:
        violations = F.aggregate(
            state["choices"], state["complaints"], _resolve_branches
        )
        return F.sort_array(
            F.array_distinct(
                F.filter(
                    violations, lambda violation: violation["branch"] == _ROOT_BRANCH
                )["text"]
            )
        )

    result = F.aggregate(
        F.sequence(F.lit(1), _max_traversal_depth(value, schema)),
        initial_state,
        descend,
        finalise,
    )
    return _or_empty(F.when(value.isNotNull() & schema.isNotNull(), result))
