"""End-to-end tests for the corpus pipeline, checking each stage's output against its input."""

from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMA,
    mutate_text,
    random_text,
    make_jvm_df,
    with_conflicting_columns,
)


def run_pipeline_on_rows(spark, data_dir, rows):
    docs_df = with_conflicting_columns(make_jvm_df(spark, rows, SCHEMA))
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    sequences = corpus_pipeline.run(
        spark, str(data_dir), str(data_dir / "stages")
    ).collect()
    stage_tables = [
        pq.read_table(data_dir / "stages" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.column_names == docs_df.columns for table in stage_tables)
    return [table.to_pylist() for table in stage_tables], sequences


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path, tokenizer):
    clean_texts = [
        *(random_text(seed, 150 + seed) for seed in range(1, 60)),
        random_text(60, 3000),
    ]
    near_duplicates = [mutate_text(text, 1, 2) for text in clean_texts[:10]]
    exact_duplicates = [
        text.replace(" ", "  ") for text in clean_texts[5:20]
    ] + clean_texts[:1] * 30
    low_quality_texts = [*EDGE_CASE_TEXTS[:6], clean_texts[0].replace(" ", "### ")]
    rows = [
        (n, text, ("web", "books", None)[n % 3])
        for n, text in enumerate(
            clean_texts + near_duplicates + exact_duplicates + low_quality_texts
        )
    ]
    rows += [rows[3], (None, random_text(99, 50), None)]
    (filtered, exact_deduped, near_deduped, mixed), sequences = run_pipeline_on_rows(
        spark, tmp_path, rows
    )

    assert Counter(row["doc_id"] for row in filtered) == Counter([*range(115), 3, None])
    assert sorted(row["doc_id"] for row in exact_deduped) == list(range(70))
    assert sorted(row["doc_id"] for row in near_deduped) == list(range(60))

    sizes, sampled_sizes = Counter(), Counter()
    for counts, stage_rows in ((sizes, near_deduped), (sampled_sizes, mixed)):
        for row in stage_rows:
            counts[row["source"]] += len(brute_force.words(row["text"]))
    assert all(
        abs(sampled_sizes[source] - target) <= 1500 + 256
        for source, target in brute_force.compute_source_targets(sizes).items()
    )
    assert (
        all(row in near_deduped for row in mixed)
        and max(Counter(row["doc_id"] for row in mixed).values()) == 2
    )

    total_tokens = sum(
        len(tokenizer.encode(row["text"], add_special_tokens=False)) + 1
        for row in mixed
    )
    assert sum(len(row.token_ids) for row in sequences) == 4 * total_tokens


def test_empty_input(spark, tmp_path):
    assert run_pipeline_on_rows(spark, tmp_path, []) == ([[], [], [], []], [])
