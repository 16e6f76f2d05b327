"""Document quality filters with a statistical bound on the false rejection rate.

Two fixed base rules remove texts that are too short or too repetitive. The other cutoffs are
calibrated per stratum by Learn-then-Test (Angelopoulos et al., 2021): every combination from a
predefined grid is tested on labelled documents with an exact binomial test, using a Bonferroni
correction across all combinations and strata, and the most accurate one that passes is applied.
"""

import itertools
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from questlens.functions.binding import let
from questlens.llm.binomial import binomial_lower_tail
from questlens.llm.corpus import MAX_BROADCAST_IDS, broadcast_if_small, null_to_empty
from questlens.workspace import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Candidate cutoffs for each signal, least strict first. Documents above a cutoff are rejected.
CUTOFF_GRID = {
    "symbols_per_word": (0.4, 0.2, 0.1),
    "non_letter_share": (0.6, 0.45, 0.3),
    "dup_line_share": (0.7, 0.5, 0.3),
    "mean_word_length": (20.0, 14.0, 10.0),
}

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NON_LETTER_PATTERN = r"[^\p{L}\p{M}\x20\x09-\x0D]"
_MAX_BROADCAST_STRATA = 100_000


def evaluate_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    grid: Mapping[str, Sequence[float]] = CUTOFF_GRID,
) -> DataFrame:
    """Return each document's quality signals, `base_failed`, `kept` and the `cutoffs` applied.

    With probability 1 - `error_probability`, simultaneously in every stratum, the cutoffs reject
    at most `max_false_rejection` of the good documents that pass the base rules. This assumes
    `labels` (`doc_id`, `quality` 0 or 1) is a random sample that was not used to choose `grid`.

    Null text is treated as empty and fails the base rules; long texts are not truncated. Null is
    treated as a separate stratum. A stratum with too few good labels to reach significance gets
    null `cutoffs` and only the base rules. A signal equal to its cutoff passes. Duplicate rows and
    rows with a null id are evaluated normally and can be distinguished by `row_hash`. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    signals = materialize(
        compute_quality_signals(documents, stratum), "quality-signals"
    )
    calibration = calibrate_cutoffs(
        signals, labels, max_false_rejection, error_probability, grid
    )
    by_stratum = materialize(
        calibration.select("stratum", "cutoffs"), "quality-cutoffs"
    )
    by_stratum = broadcast_if_small(
        by_stratum.toDF("calibrated", "cutoffs"), _MAX_BROADCAST_STRATA
    )
    exceeds_cutoff = _any([col(name) > col("cutoffs")[name] for name in grid])
    is_kept = ~col("base_failed") & ~coalesce(exceeds_cutoff, lit(False))
    same_stratum = col("stratum").eqNullSafe(col("calibrated"))
    return signals.join(by_stratum, same_stratum, "left").select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        is_kept.alias("kept"),
        *grid,
        "cutoffs",
        "row_hash",
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang", **options
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their columns."""
    results = evaluate_quality(documents, labels, stratum, **options)
    rejected = materialize(
        results.filter(~col("kept")).select("doc_id", "row_hash"), "rejected"
    )
    rejected = broadcast_if_small(rejected, MAX_BROADCAST_IDS)
    same_id = documents["doc_id"].eqNullSafe(rejected["doc_id"])
    same_hash = _row_hash(documents, stratum) == rejected["row_hash"]
    return documents.join(rejected, same_id & same_hash, "anti")


def compute_quality_signals(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the per-row counts and ratios used by the quality rules, without a shuffle."""
    text = null_to_empty("text")
    tokenized = documents.select(
        "doc_id",
        col(stratum).alias("stratum"),
        _row_hash(documents, stratum).alias("row_hash"),
        regexp_extract_all(text, lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        regexp_count(text, lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        regexp_count(text, lit(_NON_LETTER_PATTERN)).alias("n_non_letters"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_windows(col("words")),
    }

    def ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(col(denominator), lit(1))

    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        tokenized.withColumns(
            {name: count.cast("long") for name, count in counts.items()}
        )
        .drop("words", "lines")
        .withColumns(
            {
                "base_failed": (col("n_words") < MIN_WORDS) | is_repetitive,
                "symbols_per_word": ratio("n_symbols", "n_words"),
                "non_letter_share": ratio("n_non_letters", "word_chars"),
                "dup_line_share": ratio("n_dup_lines", "n_lines"),
                "mean_word_length": ratio("word_chars", "n_words"),
            }
        )
    )


def calibrate_cutoffs(
    signals: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    grid: Mapping[str, Sequence[float]] = CUTOFF_GRID,
) -> DataFrame:
    """Return the `cutoffs`, supporting counts and `p_value` of each stratum that can be calibrated.

    Among the statistically significant combinations, select the one that classifies the most
    labelled documents correctly, breaking ties by lowest strictness. Null labels are ignored,
    duplicate documents count once, and a document is good if any of its labels is positive.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("good")).dropna()
    )
    # Count the cutoffs a document passes for each signal. These profiles have low cardinality.
    pass_counts = [
        sum((col(name) <= cutoff).cast("int") for cutoff in grid[name]) for name in grid
    ]
    holdout = signals.filter(~col("base_failed")).select(
        "doc_id", "stratum", array(*pass_counts).alias("passed")
    )
    profiles = (
        holdout.join(doc_labels, "doc_id")
        .distinct()
        .groupBy("stratum", "good", "passed")
    )
    profiles = materialize(profiles.count(), "quality-profiles")

    # A combination has one grid step per signal: 0 disables the signal, n selects its n-th cutoff.
    combinations = list(
        itertools.product(*(range(len(cutoffs) + 1) for cutoffs in grid.values()))
    )
    combinations_sql = ", ".join(
        f"array({', '.join(map(str, steps))})" for steps in combinations
    )
    n_tests = len(combinations) * max(profiles.select("stratum").distinct().count(), 1)
    steps, is_good = col("steps"), col("good")
    is_rejected = _any(
        [steps[index] > col("passed")[index] for index in range(len(grid))]
    )

    def count_documents_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    p_value = binomial_lower_tail(
        col("good_rejected"), col("n_good"), max_false_rejection
    )
    significant = (
        profiles.withColumn("steps", explode(expr(f"array({combinations_sql})")))
        .groupBy("stratum", "steps")
        .agg(
            count_documents_where(is_good).alias("n_good"),
            count_documents_where(is_good & is_rejected).alias("good_rejected"),
            count_documents_where(~is_good & is_rejected).alias("bad_rejected"),
        )
        .withColumn("p_value", p_value)
        .filter(col("p_value") <= error_probability / n_tests)
    )
    cutoffs = [
        get(lit(list(grid[name])), steps[index] - 1).alias(name)
        for index, name in enumerate(grid)
    ]
    candidate = struct(
        struct(*cutoffs).alias("cutoffs"),
        "n_good",
        "good_rejected",
        "bad_rejected",
        "p_value",
    )
    strictness = sum(steps[index] for index in range(len(grid)))
    sort_key = struct(col("good_rejected") - col("bad_rejected"), strictness, steps)
    best = significant.groupBy("stratum").agg(
        min_by(candidate, sort_key).alias("choice")
    )
    return best.select("stratum", "choice.*")


def _row_hash(documents: DataFrame, stratum: str) -> Column:
    """Hash text and stratum, since rows with duplicate or null ids may get different results."""
    return xxhash64(documents["text"], documents[stratum])


def _any(conditions: Sequence[Column]) -> Column:
    return reduce(operator.or_, conditions)


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of length `REPEAT_WINDOW`.

    Sorting makes duplicate n-grams adjacent, and their start positions give the words covered.
    Most texts have no duplicates, so check hashes first to avoid building the n-gram strings.
    """
    all_starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def get_ngram_words(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def build_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram_words(start)).alias("window"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = get(sorted_ngrams, index - 1)
            next_entry = get(sorted_ngrams, index + 1)
            return (entry.window == prev_entry.window) | (
                entry.window == next_entry.window
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    hashes = transform(all_starts, lambda start: xxhash64(*get_ngram_words(start)))
    all_distinct = size(array_distinct(hashes)) > size(words) - REPEAT_WINDOW
    starts = let(sort_array(transform(all_starts, build_ngram)), find_duplicate_starts)
    too_short = size(words) <= REPEAT_WINDOW
    return (
        when(too_short, 0)
        .when(all_distinct, 0)
        .otherwise(let(starts, count_covered_words))
    )
