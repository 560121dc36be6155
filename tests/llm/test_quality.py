"""Tests for quality filtering rules. All low-quality texts are synthetic."""

import random

from gridloom.llm.quality import (
    METRICS,
    RULES,
    RuleCascade,
    Metric,
    RuleProfile,
    Rule,
    order_by_rejections_per_cost,
    profile_rules,
)
from gridloom.llm.queries import REPORTED_METRICS
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    collect_by_id,
    make_docs_df,
    random_text,
    make_jvm_df,
    uses_python_udf,
    with_conflicting_columns,
)

LOW_QUALITY_TEXTS = {
    "too_few_words": random_text(1, 9),
    "repeated_phrases": " ".join([random_text(2, 8)] * 3),
    "many_symbols": random_text(3, 40).replace(" ", " | "),
    "repeated_lines": "\n".join(f"ok\nok\n{random_text(seed, 8)}" for seed in range(5)),
    "odd_word_length": " ".join(word * 9 for word in random_text(4, 20).split()),
    "few_letters": " ".join(str(number) for number in range(100, 140)),
}


def test_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("aaab#  \n\r", k=rng.randint(0, 900))) for _ in range(150)
    ]
    rows_by_id = collect_by_id(
        RuleCascade(RULES, REPORTED_METRICS, METRICS).verdicts(
            make_docs_df(spark, texts)
        )
    )
    assert [tuple(rows_by_id[doc_id][1:6]) for doc_id in range(len(texts))] == list(
        map(brute_force.measures, texts)
    )


def test_ngram_hash_collisions_are_not_counted_as_repeats(spark):
    text = " ".join(f"w{number}" for number in range(400_000))
    (row,) = (
        RuleCascade((), ("alike_windows", "n_repeat_words"), METRICS)
        .verdicts(make_docs_df(spark, [text]))
        .collect()
    )
    assert row.alike_windows and row.n_repeat_words == 0


def test_each_rule_rejects_its_low_quality_text_regardless_of_order(spark):
    docs_df = make_docs_df(
        spark, [*LOW_QUALITY_TEXTS.values(), random_text(9, 10), random_text(10, 500)]
    )
    for rules in (RULES, RULES[::-1]):
        rows_by_id = collect_by_id(RuleCascade(rules, (), METRICS).verdicts(docs_df))
        assert [rows_by_id[doc_id].rejected_by for doc_id in sorted(rows_by_id)] == [
            *LOW_QUALITY_TEXTS,
            None,
            None,
        ]
        assert all(row.kept == (row.rejected_by is None) for row in rows_by_id.values())


def test_later_metrics_are_not_computed_for_rejected_rows(spark):
    metrics = METRICS | {
        "trap": Metric("IF(n_words < 10, raise_error('reached'), 0)", ("n_words",))
    }
    cascade = RuleCascade((RULES[0], Rule("trap", "trap > 0", ("trap",))), (), metrics)
    assert (
        cascade.passing(make_docs_df(spark, ["short", random_text(0, 20)])).count() == 1
    )


def test_rules_are_ordered_by_marginal_rejections_per_marginal_cost():
    metrics = {name: Metric("0") for name in ("cheap", "middling", "dear")}
    metric_by_rule = {
        "dear": "dear",
        "overlapping": "middling",
        "sharing": "cheap",
        "cheap": "cheap",
    }
    rules = [Rule(name, "true", (metric,)) for name, metric in metric_by_rule.items()]
    rejections = {
        frozenset({"cheap", "overlapping"}): 50,
        frozenset({"dear"}): 60,
        frozenset({"sharing"}): 1,
    }
    profile = RuleProfile({"cheap": 10, "middling": 20, "dear": 1000}, rejections)

    def get_rule_order(*precomputed_metrics):
        return [
            rule.name
            for rule in order_by_rejections_per_cost(
                rules, profile, precomputed_metrics, metrics
            )
        ]

    assert get_rule_order() == ["cheap", "sharing", "dear", "overlapping"]
    assert get_rule_order("dear")[0] == "dear"


def test_profiling_measures_costs_and_rejections(spark):
    slow_metric = Metric(
        "aggregate(sequence(1, 3000), text, (digest, i) -> md5(digest))"
    )
    metrics = {"quick": Metric("length(text)"), "slow": slow_metric}
    rules = [
        Rule("slow", "slow != ''", ("slow",)),
        Rule("quick", "quick < 3", ("quick",)),
    ]
    docs_df = make_docs_df(spark, ["ab", "abc"] * 50)
    profile = profile_rules(docs_df, rules, metrics)
    assert profile.rejections == {
        frozenset({"slow"}): 50,
        frozenset({"slow", "quick"}): 50,
    }
    assert [
        rule.name for rule in RuleCascade.fit(docs_df, rules, measures=metrics).rules
    ] == ["quick", "slow"]


def test_filter_preserves_duplicates_null_ids_and_conflicting_columns(spark):
    valid_rows = [
        (1, random_text(1, 30), None),
        (1, random_text(1, 30), None),
        (None, random_text(2, 30), "web"),
    ]
    docs_df = with_conflicting_columns(
        make_jvm_df(spark, [*valid_rows, (2, None, "web")], SCHEMA)
    )
    filtered_df = RuleCascade.fit(docs_df).passing(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.collect() == docs_df.collect()[:3]
    )
    assert not uses_python_udf(filtered_df)


def test_empty_input(spark):
    docs_df = make_docs_df(spark, [])
    assert (
        RuleCascade.fit(docs_df, report=REPORTED_METRICS).verdicts(docs_df).collect()
        == []
    )
