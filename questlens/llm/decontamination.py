"""Detect benchmark contamination in documents, even when numbers, names and units differ.

Both sides are normalized to templates that replace those values with typed slots. Sliding windows
over the templates are joined by hash. Matches at the same offset between document and item form an
alignment, which counts if its slot bindings are consistent. This distinguishes rewritten questions
from chance matches.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    col,
    collect_set,
    count,
    exists,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from questlens.functions.binding import once
from questlens.llm.corpus import broadcast_if_small, null_to_empty, drop_by_ids
from questlens.workspace import materialize

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[%°\p{Sc}]"
_NUMBER = "<number>"
_NAME = "<name>"
_UNIT = "<unit>"

# English numerals.
_NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Symbols always count as units. Words (length, mass, volume, time, currency, etc.) count as units
# only after a number.
_UNIT_SYMBOLS = "% ° $ € £ ¥ ₹ ¢".split()
_UNIT_WORDS = (
    """mm cm m km meter meters metre metres centimeters kilometer kilometers kilometres
    inch inches ft foot feet yard yards mi mile miles mph kph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months
    year years cent cents dollar dollars euro euros yen usd eur
    percent degree degrees kb mb gb tb watts volts calories""".split()
)

# A window with its tokens takes about 400 bytes.
_MAX_BROADCAST_WINDOWS = 500_000


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_matched_tokens: int = 13,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs where the document contains the benchmark item.

    A pair matches if verbatim windows and consistent alignments cover `min_matched_tokens` of the
    item's tokens, or all of a shorter item. An alignment is consistent if a repeated item value
    always maps to the same replacement and distinct names remain distinct. Windows that are mostly
    slots must match verbatim. Punctuation and whitespace are ignored, and all-lowercase or
    all-uppercase copies are also detected. Each pair includes `matched_tokens`, `item_tokens` and
    `reparameterised`.

    Null and empty texts never match. Items shorter than `min_item_tokens` are skipped because they
    would match everywhere. Long texts are not truncated. Rows with the same id, including null,
    count as one document or item, so duplicates have no effect. Other columns are ignored. The
    result is empty if either input is empty.
    """
    # Names are detected by capitalization, so also index items in lowercase to match uncased copies.
    case_variants = explode(array_distinct(array("text", lower("text")))).alias("text")
    items = _build_templates(benchmark.select("item_id", case_variants), "item_id")
    items = materialize(
        items.filter(size("template") >= min_item_tokens), "benchmark-templates"
    )
    distinct_widths = items.select(least(size("template"), lit(window))).distinct()
    widths = sorted(width for (width,) in distinct_widths.collect()) or [window]

    def find_matches(width: int) -> DataFrame:
        items_for_width = items.filter(least(size("template"), lit(window)) == width)
        return _match_windows(
            _build_templates(documents, "doc_id"), items_for_width, width
        )

    matches = reduce(DataFrame.unionByName, map(find_matches, widths))
    alignments = matches.groupBy("doc_id", "item_id", "item_tokens", "shift").agg(
        _collect_array_union("positions"),
        _collect_array_union("verbatim"),
        _collect_array_union("bindings"),
    )
    bindings = col("bindings")
    name_bindings = F.filter(bindings, lambda binding: binding.slots == _NAME)
    has_substitutions = exists(
        bindings, lambda binding: binding.originals != binding.fillers
    )
    is_consistent = _all_distinct(bindings.originals) & _all_distinct(
        name_bindings.fillers
    )
    matched_positions = when(is_consistent, col("positions")).otherwise(col("verbatim"))
    return (
        alignments.withColumn("positions", matched_positions)
        .groupBy("doc_id", "item_id", "item_tokens")
        .agg(
            size(_collect_array_union("positions")).alias("matched_tokens"),
            bool_or(is_consistent & has_substitutions).alias("reparameterised"),
        )
        .filter(col("matched_tokens") >= least("item_tokens", lit(min_matched_tokens)))
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, leaked item count `n_items` and best match.

    The best match has the most `matched_tokens`, with ties broken by the highest `item_id`.
    """
    best_match = F.max(struct("matched_tokens", "item_id", "reparameterised"))
    leaks = find_leaks(documents, benchmark, **options)
    leaks_by_doc = leaks.groupBy(col("doc_id").alias("leaking")).agg(
        count("*").alias("n_items"), best_match.alias("best")
    )
    return (
        documents.select("doc_id")
        .join(leaks_by_doc, col("doc_id").eqNullSafe(col("leaking")), "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "best.*",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop every row whose `doc_id` is contaminated, preserving all columns."""
    return drop_by_ids(documents, find_leaks(documents, benchmark, **options))


def _build_templates(texts: DataFrame, key: str) -> DataFrame:
    """Split each text into lowercase `tokens` and build a `template` with one entry per token."""
    raw_tokens = col("written")
    tokens = col("tokens")

    def is_number(token: Column) -> Column:
        return F.ascii(token).between(ord("0"), ord("9")) | token.isin(_NUMBER_WORDS)

    def normalize_token(token: Column, index: Column) -> Column:
        in_unit_context = token.isin(_UNIT_SYMBOLS) | is_number(get(tokens, index - 1))
        is_capitalized = (raw_tokens[index] != token) & (
            raw_tokens[index] != upper(token)
        )
        return (
            when(is_number(token), _NUMBER)
            .when(token.isin(_UNIT_SYMBOLS + _UNIT_WORDS) & in_unit_context, _UNIT)
            .when(is_capitalized, _NAME)
            .otherwise(token)
        )

    extracted_tokens = regexp_extract_all(null_to_empty("text"), lit(_TOKEN_PATTERN), 0)
    return (
        texts.select(key, once(extracted_tokens).alias("written"))
        .withColumn("tokens", once(transform(raw_tokens, lambda token: lower(token))))
        .select(
            key, "tokens", once(transform(tokens, normalize_token)).alias("template")
        )
    )


def _explode_windows(templates: DataFrame, width: int) -> DataFrame:
    """Explode templates into one row per sliding window, with its `start` and `hash`."""
    template = col("template")
    start = col("start")
    last_start = size(template) - width
    return templates.withColumn(
        "start", explode(when(last_start >= 0, sequence(lit(0), last_start)))
    ).withColumn(
        "hash", xxhash64(*(template[start + offset] for offset in range(width)))
    )


def _match_windows(documents: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Join document and item windows by hash, returning item `positions` and slot `bindings`.

    `verbatim` equals `positions` if the slot values also match, and is null otherwise.
    """

    def slice_window(name: str) -> Column:
        return F.slice(name, col("start") + 1, width)

    item_windows = _explode_windows(items, width).select(
        "hash",
        "item_id",
        size("template").alias("item_tokens"),
        col("start").alias("item_start"),
        slice_window("template").alias("slots"),
        slice_window("tokens").alias("originals"),
    )
    item_windows = materialize(item_windows.distinct(), "benchmark-windows")
    doc_windows = _explode_windows(documents, width).select(
        "hash", "doc_id", "start", slice_window("tokens").alias("fillers")
    )
    aligned = arrays_zip("slots", "originals", "fillers")
    is_verbatim = col("originals") == col("fillers")
    positions = sequence("item_start", col("item_start") + (width - 1))
    return (
        doc_windows.join(
            broadcast_if_small(item_windows, _MAX_BROADCAST_WINDOWS), "hash"
        )
        .withColumn(
            "bindings",
            once(F.filter(aligned, lambda entry: entry.slots.startswith("<"))),
        )
        .filter(is_verbatim | (2 * size("bindings") <= width))
        .select(
            "doc_id",
            "item_id",
            "item_tokens",
            (col("start") - col("item_start")).alias("shift"),
            positions.alias("positions"),
            when(is_verbatim, positions).alias("verbatim"),
            "bindings",
        )
    )


def _collect_array_union(name: str) -> Column:
    """Collect the distinct elements of a group's arrays. The size is bounded by the item length."""
    return array_distinct(flatten(collect_set(name))).alias(name)


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)
