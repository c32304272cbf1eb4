"""Heuristic quality rules, defined as a table of thresholds and compiled into a single projection.

The rules need no shuffle or UDF, so they cost one scan and also work on streaming DataFrames.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from membermix.llm.expressions import (
    bind_once,
    split_lines,
    strip_whitespace,
    text_or_empty,
    split_words,
)

REPEAT_NGRAM_SIZE = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    a and are as at be by for from have in is it of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())


class QualityRule(NamedTuple):
    """Bounds on the count named by `measure`, optionally divided by the count named by `per`.

    Both bounds are inclusive and optional. A ratio with a zero denominator passes. The rule only
    applies to texts with at least `min_words` words, as some ratios are unreliable on short texts.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    min_words: int = 0


BASE_RULES = (
    QualityRule("too_few_words", "n_words", low=10),
    QualityRule("repeated_phrases", "n_repeat_words", "n_words", high=0.2),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", low=2, high=12),
    QualityRule("symbols", "n_symbols", "n_words", high=0.25),
    QualityRule("words_without_letters", "n_letterless_words", "n_words", high=0.4),
    QualityRule("few_stop_words", "n_stop_words", "n_words", low=0.02, min_words=50),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", high=0.4),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", high=0.9, min_words=50),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", high=0.3, min_words=50),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add a `quality` struct column with the fields `counts`, `failed_rules` and `kept`.

    `failed_rules` lists the rules that the text violates, and `kept` is true if there are none.
    All counts are zero for null or blank text, and long texts are not truncated. Rows are evaluated
    independently, so ids may be null or duplicated. Empty input produces empty output. Other
    columns pass through; an existing `quality` column is replaced.
    """

    def apply_rules(counts: Column) -> Column:
        violations = [when(_violates_rule(rule, counts), rule.name) for rule in rules]
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return _build_struct(
            counts=counts, failed_rules=failed_rules, kept=size(failed_rules) == 0
        )

    return docs.withColumn(
        "quality",
        bind_once(compute_text_counts(text_or_empty(), stop_words), apply_rules),
    )


def compute_text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of all the counts that rules can reference. Blank lines are ignored."""

    def build_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        def ends_with_ellipsis(line: Column) -> Column:
            return strip_whitespace(line).endswith("...") | strip_whitespace(
                line
            ).endswith("…")

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_stop_words": size(
                F.filter(words, lambda word: lower(word).isin(*stop_words))
            ),
            "n_letterless_words": size(
                F.filter(words, lambda word: ~word.rlike(r"\p{L}"))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*[-*•‣◦]"),
            "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
        }
        return _build_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    non_blank_lines = F.filter(
        split_lines(text), lambda line: strip_whitespace(line) != ""
    )
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    value = try_divide(counts[rule.measure], counts[rule.per] if rule.per else lit(1))
    out_of_bounds = (value < lit(rule.low)) | (value > lit(rule.high))
    return out_of_bounds & (counts["n_words"] >= rule.min_words)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    In most texts all n-gram hashes are distinct, in which case the sort is skipped.
    """

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_NGRAM_SIZE)

    def build_ngram_struct(start: Column) -> Column:
        return _build_struct(phrase=concat_ws(" ", get_ngram(start)), start=start)

    n_ngrams = size(words) - REPEAT_NGRAM_SIZE + 1
    starts = sequence(lit(1), n_ngrams)
    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    repeated_starts = bind_once(
        sort_array(transform(starts, build_ngram_struct)), _find_repeated_ngram_starts
    )
    all_distinct = (n_ngrams < 2) | (size(array_distinct(hashes)) == n_ngrams)
    return when(all_distinct, 0).otherwise(
        bind_once(repeated_starts, _count_covered_words)
    )


def _find_repeated_ngram_starts(windows: Column) -> Column:
    def has_adjacent_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window["phrase"] == prev_window["phrase"]) | (
            window["phrase"] == next_window["phrase"]
        )

    return sort_array(F.filter(windows, has_adjacent_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return least(start - get(starts, index - 1), lit(REPEAT_NGRAM_SIZE))

    return aggregate(
        transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
    )


def _build_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
