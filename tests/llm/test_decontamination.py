"""Test detection of benchmark contamination in documents. The questions are synthetic."""

from pyspark.sql.functions import lit

from questlens.llm import decontamination
from questlens.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from questlens.llm.queries import benchmark_leaks
from questlens.session import session_settings
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    make_df,
    prose,
    uses_python_workers,
    read_table_rows,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{} carries {} {} of flour to the mill and hands {} another {} {} of it,"
    " so how much does {} still have to carry home?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Mira", 12, "kg", "Tom", 5, "kg", "Mira")
SHORT_QUESTION = "What is 17 times 23?"


def benchmark(spark):
    rows = [
        (1, ORIGINAL_QUESTION),
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, "of the"),
        (4, None),
        (None, ""),
    ]
    return make_df(spark, rows, BENCHMARK_SCHEMA)


def test_flags_only_copies_and_consistent_substitutions(spark):
    expected = {
        ORIGINAL_QUESTION: (1, False),
        ORIGINAL_QUESTION.upper(): (1, False),
        ORIGINAL_QUESTION.lower().replace(" ", " ,\n"): (1, False),
        " ".join(ORIGINAL_QUESTION.split()[:13]): (1, False),
        QUESTION_TEMPLATE.format(
            "Åsa", "1,200.5", "pounds", "Li", "seven", "pounds", "Åsa"
        ): (1, True),
        SHORT_QUESTION: (2, False),
        QUESTION_TEMPLATE.format("Mira", 12, "kg", "Tom", 5, "kg", "Eve"): (1, False),
        QUESTION_TEMPLATE.format("Ann", 9, "kg", "Bob", 2, "kg", "Eve"): (None, None),
        QUESTION_TEMPLATE.format("Ann", 9, "kg", "Ann", 2, "kg", "Ann"): (None, None),
        QUESTION_TEMPLATE.format("Ann", 9, "cups", "Bob", 2, "miles", "Ann"): (
            None,
            None,
        ),
        " ".join(ORIGINAL_QUESTION.split()[:12]): (None, None),
        "Time is 5 times 3": (None, None),
        "of the": (None, None),
    }
    texts = [
        f"{prose(30, n)} {text} {prose(30, -n)}" for n, text in enumerate(expected)
    ]
    result = flag_contaminated(documents(spark, texts), benchmark(spark))
    rows = collect_by_key(result)
    actual = [
        (rows[n]["item_id"], rows[n]["reparameterised"]) for n in range(len(texts))
    ]
    assert dict(zip(expected, actual)) == expected
    assert [rows[n]["matched_tokens"] for n in (0, 3, 4, 5)] == [27, 13, 27, 5]
    assert not uses_python_workers(result)


def test_handles_edge_case_rows_and_leak_at_end_of_long_text(spark):
    long_leak = (100, f"{prose(100_000, 1)} {ORIGINAL_QUESTION}")
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        long_leak,
        long_leak,
        (None, ORIGINAL_QUESTION),
    ]
    conflicting_cols = dict.fromkeys(
        ["hash", "item_id", "tokens", "start"], lit("mine")
    )
    corpus_df = make_df(spark, rows, "doc_id long, text string").withColumns(
        conflicting_cols
    )
    flags = flag_contaminated(corpus_df, benchmark(spark)).collect()
    assert len(flags) == len(rows)
    leaks = [(row.doc_id or -1, row.n_items) for row in flags if row.contaminated]
    assert sorted(leaks) == [(-1, 1), (100, 1), (100, 1)]
    clean_df = drop_contaminated(corpus_df, benchmark(spark))
    assert clean_df.columns == corpus_df.columns
    assert sorted(collect_by_key(clean_df)) == list(range(len(EDGE_CASE_TEXTS)))


def test_handles_empty_benchmark_and_empty_corpus(spark):
    corpus_df = documents(spark, [ORIGINAL_QUESTION])
    assert (
        not flag_contaminated(corpus_df, make_df(spark, [], BENCHMARK_SCHEMA))
        .first()
        .contaminated
    )
    assert flag_contaminated(corpus_df.limit(0), benchmark(spark)).collect() == []


def test_finds_leaks_when_benchmark_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_WINDOWS", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        leaks_df = find_leaks(
            documents(spark, [prose(50, 1), ORIGINAL_QUESTION]), benchmark(spark)
        )
        assert [(row.doc_id, row.item_id) for row in leaks_df.collect()] == [(1, 1)]


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [row["text"] for row in read_table_rows(sample_dir, "benchmark")]
    expected = {
        row["doc_id"]: any(item in row["text"] for item in items)
        for row in read_table_rows(sample_dir)
    }
    rows = collect_by_key(benchmark_leaks(spark, sample_dir))
    assert {doc_id: row["contaminated"] for doc_id, row in rows.items()} == expected
    assert any(expected.values())
