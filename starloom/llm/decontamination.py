"""Detect benchmark contamination in a corpus with a prefix-filtered set join, using only built-in Spark functions.

Each window of a benchmark item is a set of shingles, and a passage matches if enough of them occur at the same offsets.
If up to ``k`` may be missing, any ``k + 1`` must include a match, so only the ``k + 1`` rarest (the window's prefix)
are joined. Each joined shingle gives a candidate start position, and that passage is then verified word by word.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.llm.columns import array_sum, ascii_lower, gaps_between, empty_if_null
from starloom.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_documents,
    join_documents,
    drop_flagged_documents,
)
from starloom.llm.hash_filter import BloomFilter
from starloom.operators.aggregates import summarize
from starloom.operators.projection import project
from starloom.plans.scratch import materialize

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class ContaminationRule:
    """Matching parameters and thresholds for contamination detection."""

    window: int = 13
    """Number of consecutive words from a benchmark item to search for. Shorter items form a single window."""
    shingle: int = 3
    """Number of words per shingle."""
    min_containment: Fraction = Fraction(1)
    """Fraction of a window's shingles that must match at the same offsets. Must exceed 0; 1 means an exact match."""
    min_hit_share: Fraction = Fraction(1, 20)
    """Fraction of a document's words that matches must cover for it to be flagged as contaminated."""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Measure the overlap of each row of ``docs`` with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by a match), ``hits`` (the ``start`` and
    ``end`` word offsets of each match), ``items`` (distinct matched item ids as sorted strings) and ``contaminated``.

    Matching is case-insensitive for ASCII letters. A null or empty document or item text has no words, and a null item
    id is treated as ''. Rows with null or duplicate ids are each evaluated on their own text; other columns are
    ignored. An empty benchmark produces no matches.
    """
    word_counts = project(
        select_keyed_documents(docs),
        *DOCUMENT_KEY_COLUMNS,
        n_words=size(_split_words(col("text"))).cast("long"),
    )
    return project(
        join_documents(
            word_counts, _find_matching_documents(docs, benchmark, rule), "left"
        ),
        "doc_id",
        "n_words",
        n_hit=coalesce("n_hit", lit(0)),
        hits=coalesce("hits", array()),
        items=coalesce("items", array()),
        contaminated=coalesce("contaminated", lit(False)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns and any remaining duplicates."""
    contaminated = _find_matching_documents(docs, benchmark, rule).filter(
        "contaminated"
    )
    return drop_flagged_documents(docs, contaminated.withColumn("keep_one", lit(False)))


def _find_matching_documents(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    item_windows = materialize(_windows(benchmark, rule))
    occurrences = _find_occurrences(
        docs, item_windows.select("window").distinct(), rule
    )
    matched_docs = summarize(
        occurrences.join(item_windows, "window"),
        [*DOCUMENT_KEY_COLUMNS, "n_words"],
        hits=sort_array(collect_set(struct("start", "end"))),
        items=sort_array(collect_set("item")),
    )
    gaps = gaps_between(col("hits"), col("n_words"))
    n_hit = col("n_words") - array_sum(
        transform(gaps, lambda gap: greatest(gap["end"] - gap["start"], lit(0)))
    )
    threshold = rule.min_hit_share
    is_contaminated = (
        col("n_hit") * threshold.denominator
        >= col("n_words").cast("long") * threshold.numerator
    )
    return (
        matched_docs.withColumn("n_hit", n_hit)
        .withColumn("contaminated", is_contaminated)
        .drop("n_words")
    )


def _windows(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    items = project(
        benchmark,
        item=empty_if_null("item_id"),
        words=_split_words(ascii_lower(empty_if_null("text"))),
    )
    starts = sequence(lit(1), greatest(size("words") - rule.window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, rule.window))
    return project(items, "item", window=explode(windows)).filter(size("window") > 0)


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the ``start`` and ``end`` word offsets of every document passage that matches a ``window``."""
    threshold = rule.min_containment
    sized = windows.withColumns(
        {"size": size("window"), "width": least(size("window"), lit(rule.shingle))}
    )
    max_misses = expr(
        f"(size - width + 1) * {threshold.denominator - threshold.numerator} div {threshold.denominator}"
    )
    shingles = sized.withColumns(
        {"spare": max_misses, "offset": explode(expr("sequence(0, size - width)"))}
    )
    shingles = materialize(
        shingles.withColumn("shingle", _hash_shingle("window", "offset", rule.shingle))
    )

    widths = [row.width for row in shingles.select("width").distinct().collect()]
    corpus = _corpus_shingles(docs, widths or [rule.shingle])
    prefixes = materialize(_select_prefix_shingles(shingles, corpus))

    probes = BloomFilter.of(prefixes, "shingle").maybe(corpus, "shingle")
    context_start = greatest(col("position") - rule.window, lit(0))
    context = F.slice("words", context_start + 1, 2 * rule.window)
    probes = project(
        probes,
        *DOCUMENT_KEY_COLUMNS,
        "position",
        "shingle",
        n_words=size("words"),
        first=context_start,
        around=context,
    )

    candidates = probes.join(prefixes, "shingle").withColumn(
        "start", expr("position - offset")
    )
    in_bounds = expr("size <= n_words AND start BETWEEN 0 AND n_words - size")
    mismatch_sql = (
        "slice(around, start - first + at, width) <> slice(window, at, width)"
    )
    is_match = expr(
        f"size(filter(sequence(1, size - width + 1), at -> {mismatch_sql})) <= spare"
    )
    verified = candidates.filter(when(in_bounds, is_match))
    return project(
        verified,
        *DOCUMENT_KEY_COLUMNS,
        "n_words",
        "window",
        "start",
        end=expr("start + size"),
    )


def _select_prefix_shingles(shingles: DataFrame, corpus: DataFrame) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency, then drop any that never occur and so cannot match."""
    counts = (
        BloomFilter.of(shingles, "shingle")
        .maybe(corpus, "shingle")
        .groupBy("shingle")
        .count()
    )
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = shingles.join(counts, "shingle", "left").withColumn(
        "rank", row_number().over(by_frequency)
    )
    return ranked.filter("rank <= spare + 1 AND count > 0").drop("rank", "count")


def _corpus_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Return one row per word position and shingle width.

    Spark's generated code shares the ``words`` array across these rows, so slice or drop it before any shuffle.
    """
    tokenized = project(
        select_keyed_documents(docs),
        *DOCUMENT_KEY_COLUMNS,
        words=_split_words(ascii_lower(col("text"))),
    )
    # An inner explode would make Spark add a filter that splits every text a second time.
    positions = tokenized.select(
        "*", posexplode_outer("words").alias("position", "word")
    ).drop("word")
    hashes = [_hash_shingle("words", "position", width) for width in widths]
    return positions.withColumn(
        "shingle", explode(array(*hashes)) if len(hashes) > 1 else hashes[0]
    )


def _hash_shingle(words_column: str, start_column: str, width: int) -> Column:
    """Hash ``width`` consecutive words, or the remaining words if the array ends sooner."""
    return xxhash64(
        *(get(words_column, col(start_column) + offset) for offset in range(width))
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(text, _SEPARATOR_PATTERN), "")
