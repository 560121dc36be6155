"""Quality filtering with a short-circuiting rule cascade, in pure Spark SQL.

Rules are predicates over shared text *metrics*. Profiling a sample estimates the cost of each metric and shows
which documents each rule rejects. Rules are then ordered by rejections per unit cost, and a metric is computed
only for documents that passed all earlier rules. The sample determines rule order, which affects performance
and the name in ``rejected_by``, but never whether a document is kept.

Every input row is evaluated, including duplicates and null ids. Null text is treated as empty and fails the
minimum word count. Metrics cover the full text, in O(n log n). Other columns are never read, whatever their
names. Tied rules keep their original order. On empty input, all rules tie and no rows are returned.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import column
from gridloom.llm.text import WORD_PATTERN

SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Metric:
    """A SQL expression over ``text`` and the upstream metrics listed in ``needs``."""

    sql: str
    needs: tuple[str, ...] = ()


@dataclass(frozen=True)
class Rule:
    """A SQL predicate over the metrics listed in ``needs``. Matching documents are rejected."""

    name: str
    rejects: str
    needs: tuple[str, ...] = ()


METRICS = {
    "words": Metric(f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)"),
    "n_words": Metric("bigint(size(words))", ("words",)),
    "word_chars": Metric("bigint(length(concat_ws('', words)))", ("words",)),
    "n_letter_words": Metric(
        r"bigint(size(filter(words, word -> word RLIKE r'\p{L}')))", ("words",)
    ),
    "n_symbols": Metric("bigint(regexp_count(text, '[#*$%&|<>]'))"),
    "lines": Metric(
        rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')"
    ),
    "n_lines": Metric("bigint(size(lines))", ("lines",)),
    "n_dup_lines": Metric(
        "bigint(size(lines) - size(array_distinct(lines)))", ("lines",)
    ),
    # Pack each word 5-gram into a bigint: hash in the high 32 bits, position in the low 32. Integers are cheap
    # to sort, and only 5-grams with equal hashes then need an exact string comparison.
    "window_keys": Metric(
        """IF(size(words) < 5, array(), sort_array(transform(
            sequence(1, size(words) - 4), place -> shiftleft(bigint(hash(slice(words, place, 5))), 32) + place)))""",
        ("words",),
    ),
    "alike_windows": Metric(
        """sort_array(transform(
            filter(window_keys, (key, i) ->
                shiftright(key ^ get(window_keys, i - 1), 32) = 0 OR shiftright(key ^ get(window_keys, i + 1), 32) = 0),
            key -> struct(concat_ws(' ', slice(words, int(key & 2147483647), 5)) AS spelt, key & 2147483647 AS place)
        ))""",
        ("words", "window_keys"),
    ),
    "repeat_places": Metric(
        """sort_array(filter(alike_windows, (found, i) ->
            found.spelt = get(alike_windows, i - 1).spelt OR found.spelt = get(alike_windows, i + 1).spelt).place)""",
        ("alike_windows",),
    ),
    "n_repeat_words": Metric(
        """aggregate(
            transform(repeat_places, (place, i) -> least(5L, place - get(repeat_places, i - 1))),
            0L, (total, added) -> total + added)""",
        ("repeat_places",),
    ),
}

TOO_FEW_WORDS = Rule("too_few_words", "n_words < 10", ("n_words",))
REPEATED_PHRASES = Rule(
    "repeated_phrases",
    "100 * n_repeat_words > 20 * n_words",
    ("n_words", "n_repeat_words"),
)

# Based on the heuristics of Rae et al. (2021), relaxed so that short and non-English prose passes.
RULES = (
    TOO_FEW_WORDS,
    REPEATED_PHRASES,
    Rule("many_symbols", "10 * n_symbols > n_words", ("n_words", "n_symbols")),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines", ("n_lines", "n_dup_lines")),
    Rule(
        "odd_word_length",
        "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
        ("n_words", "word_chars"),
    ),
    Rule("few_letters", "3 * n_letter_words < n_words", ("n_words", "n_letter_words")),
)

_NANO_TIME_SQL = "bigint(java_method('java.lang.System', 'nanoTime'))"


def required(metric_names: Iterable[str], measures: Mapping[str, Metric]) -> list[str]:
    """Return the given metrics and their transitive dependencies in topological order."""
    dependency_chains = (
        [*required(measures[name].needs, measures), name] for name in metric_names
    )
    return list(dict.fromkeys(name for chain in dependency_chains for name in chain))


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: nanoseconds spent per metric and row counts per set of failed rules."""

    nanoseconds: Mapping[str, int]
    rejections: Mapping[frozenset[str], int]


def profile_rules(
    sample: DataFrame, rules: Sequence[Rule], measures: Mapping[str, Metric] = METRICS
) -> RuleProfile:
    """Evaluate all rules on a sample in one job, timing each metric on the executors."""
    metric_names = required((name for rule in rules for name in rule.needs), measures)
    df = sample.selectExpr("coalesce(text, '') AS text")
    for name in metric_names:
        timed_expr = f"named_struct('start', {_NANO_TIME_SQL}, 'value', {measures[name].sql}, 'stop', {_NANO_TIME_SQL})"
        df = df.withColumn("timed", F.expr(timed_expr))
        df = df.withColumns(
            {
                name: F.col("timed.value"),
                f"{name}_time": F.expr("timed.stop - timed.start"),
            }
        )
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(rule.rejects), rule.name) for rule in rules))
    )
    durations = (F.sum(f"{name}_time").alias(name) for name in metric_names)
    outcome_stats = (
        df.groupBy(failed_rules.alias("verdicts"))
        .agg(F.count("*").alias("documents"), *durations)
        .collect()
    )
    return RuleProfile(
        nanoseconds={
            name: sum(row[name] for row in outcome_stats) for name in metric_names
        },
        rejections={frozenset(row.verdicts): row.documents for row in outcome_stats},
    )


def order_by_rejections_per_cost(
    rules: Sequence[Rule],
    profile: RuleProfile,
    precomputed: Iterable[str] = (),
    measures: Mapping[str, Metric] = METRICS,
) -> tuple[Rule, ...]:
    """Order rules greedily by rejections per unit cost, ignoring rows already rejected and metrics already computed."""
    ordered = []
    remaining_rules = list(rules)
    computed_metrics = set(required(precomputed, measures))
    remaining_counts = dict(profile.rejections)

    def score_rule(rule: Rule) -> tuple[float, int]:
        cost = 1 + sum(
            profile.nanoseconds[name]
            for name in required(rule.needs, measures)
            if name not in computed_metrics
        )
        return (
            sum(
                count
                for failed_rules, count in remaining_counts.items()
                if rule.name in failed_rules
            )
            / cost,
            -cost,
        )

    while remaining_rules:
        best_rule = max(remaining_rules, key=score_rule)
        remaining_rules.remove(best_rule)
        ordered.append(best_rule)
        computed_metrics.update(required(best_rule.needs, measures))
        remaining_counts = {
            failed_rules: count
            for failed_rules, count in remaining_counts.items()
            if best_rule.name not in failed_rules
        }
    return tuple(ordered)


@dataclass(frozen=True)
class RuleCascade:
    """Rules in evaluation order, and the metrics to ``report`` for every document."""

    rules: tuple[Rule, ...]
    report: tuple[str, ...]
    measures: Mapping[str, Metric]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        rules: Sequence[Rule] = RULES,
        report: Sequence[str] = (),
        measures: Mapping[str, Metric] = METRICS,
        sample_rows: int = SAMPLE_ROWS,
        seed: int = 0,
    ) -> RuleCascade:
        """Order the rules by profiling a uniform sample of about ``sample_rows`` documents."""
        sample = docs.select("text").sample(
            fraction=min(1.0, sample_rows / max(1, docs.count())), seed=seed
        )
        ordered = order_by_rejections_per_cost(
            rules, profile_rules(sample, rules, measures), report, measures
        )
        return cls(ordered, tuple(report), measures)

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the reported metrics, ``kept`` and ``rejected_by`` (the first failed rule) per row."""
        evaluated = self._judge(docs.select("doc_id", "text"))
        return evaluated.selectExpr(
            "original.doc_id",
            *self.report,
            "rejected_by IS NULL AS kept",
            "rejected_by",
        )

    def passing(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass every rule, unchanged."""
        return self._judge(docs).where("rejected_by IS NULL").select("original.*")

    def _judge(self, docs: DataFrame) -> DataFrame:
        df = docs.select(
            F.struct(*map(column, docs.columns)).alias("original"),
            F.expr("coalesce(text, '') AS text"),
            F.expr("string(NULL) AS rejected_by"),
        )
        df = self._measure(df, self.report)
        for rule in self.rules:
            rejected_by = F.coalesce(
                "rejected_by", F.when(F.expr(rule.rejects), rule.name)
            )
            df = self._measure(df, rule.needs).withColumn("rejected_by", rejected_by)
        # The generator blocks predicate pushdown, which would inline each metric expression at every reference.
        return df.select(
            "original", F.inline(F.array(F.struct(*self.report, "rejected_by")))
        )

    def _measure(self, df: DataFrame, metric_names: Iterable[str]) -> DataFrame:
        for name in required(metric_names, self.measures):
            if name not in df.columns:
                df = df.withColumn(
                    name,
                    F.expr(f"IF(rejected_by IS NULL, {self.measures[name].sql}, NULL)"),
                )
        return df
