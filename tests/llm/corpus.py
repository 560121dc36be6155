"""Helpers for building small test corpora. All texts are synthetic."""

import random

SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMNS = [
    *(
        "words",
        "n_words",
        "kept",
        "rejected_by",
        "original",
        "size",
        "salt",
        "rest",
        "keep_id",
        "count",
        "first",
    ),
    *(
        "length",
        "start",
        "key",
        "party",
        "task",
        "taken",
        "times",
        "digest",
        "sections",
        "a.b",
        "c`d",
    ),
]


def random_text(seed: int, num_words: int) -> str:
    """Generate lines of random words, determined by the seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 11)))
        for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if index % 12 == 11 else " ") for index, word in enumerate(words)
    ).rstrip()


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "nul\x00in a\x00 word\x00",
    "no\u00a0break\u2003space\u0085and\x1cmore",
    "Größe İstanbul 東京 🙂🙂 naïve <|endoftext|> it's 3.14\n\n\nnext  line \n",
    "a b c d e a b c d e a b c d e f",
    random_text(0, 60_000),
]


def make_docs_df(spark, texts, partitions=3):
    """Create a documents DataFrame with IDs from 0, cycling through three sources, one of which is null."""
    rows = [
        (doc_id, text, ("web", "books", None)[doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]
    return make_jvm_df(spark, rows, SCHEMA, partitions)


def make_jvm_df(spark, rows, schema, partitions=3):
    """Create a DataFrame cached in the JVM so that repeated scans do not need Python workers."""
    return spark.createDataFrame(
        spark.sparkContext.parallelize(rows, partitions), schema
    ).cache()


def with_conflicting_columns(docs, names=CONFLICTING_COLUMNS):
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name.replace('`', '``')}`" for name in names)
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Arrow", "Pandas"))
