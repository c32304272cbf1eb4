"""Tests for the quality rules. All texts, including the low-quality samples, are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from membermix.llm.quality_rules import QualityRule, evaluate_quality
from tests.llm.support import (
    make_documents_df,
    generate_words,
    get_physical_plan,
    generate_text,
    windows,
    split_words,
)


def apply_quality_rules(spark, texts, *rules):
    result = evaluate_quality(
        make_documents_df(spark, list(enumerate(texts))), *rules
    ).sort("doc_id")
    return [row.quality for row in result.collect()]


def expected_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = windows(words, 5)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    parts = ["a "] * 12 + [
        "b\n",
        "b\n",
        "A\t",
        "é🦜 ",
        "#<",
        "\r\n",
        "\x0b",
        "\xa0",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=size % 60)) for size in range(400)]
    texts += [
        None,
        "a a a a a",
        "a a a a a a",
        f"{generate_text(1, 60_000)} {generate_text(1, 700)}",
    ]
    for text, quality in zip(texts, apply_quality_rules(spark, texts), strict=True):
        assert expected_quality_counts(text).items() <= quality.counts.asDict().items()


def test_low_quality_texts_fail_expected_rule_and_prose_passes(spark):
    lines = [generate_text(n, 8) for n in range(12)]
    failing_text_by_rule = {
        "too_few_words": generate_text(0, 9),
        "repeated_phrases": " ".join([generate_text(0, 20)] * 2),
        "word_length": " ".join(word * 6 for word in generate_words(0, 30)),
        "symbols": generate_text(0, 40).replace(" ", "$$$ "),
        "words_without_letters": " ".join(map(str, range(1000, 1030))),
        "few_stop_words": " ".join(f"item{n}" for n in range(60)),
        "repeated_lines": "\n".join(f"{line}\nmenu\nhome" for line in lines),
        "bullet_lines": "\n".join(f"• {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}... " for line in lines),
    }
    for rule_name, quality in zip(
        failing_text_by_rule, apply_quality_rules(spark, failing_text_by_rule.values())
    ):
        assert rule_name in quality.failed_rules and not quality.kept
    assert all(
        quality.kept
        for quality in apply_quality_rules(
            spark, [generate_text(n, n) for n in (10, 60, 5000)]
        )
    )


def test_bounds_are_inclusive_and_empty_rule_list_keeps_all_rows(spark):
    rules = [QualityRule("symbols", "n_symbols", "n_words", low=0.1, high=0.2)]
    texts = ["# b c d e", "# # c d e f g h i", "a b", None]
    assert [quality.kept for quality in apply_quality_rules(spark, texts, rules)] == [
        True,
        False,
        False,
        True,
    ]
    assert all(quality.kept for quality in apply_quality_rules(spark, texts, []))


def test_evaluation_preserves_rows_without_shuffle_or_python_udf(spark, capsys):
    docs = make_documents_df(spark, [(1, "a"), (1, "a"), (None, None)])
    result = evaluate_quality(docs.withColumns({"quality": lit(1), "kept": lit("own")}))
    assert [(row.kept, row.quality.kept) for row in result.collect()] == [
        ("own", False)
    ] * 3
    plan = get_physical_plan(result, capsys)
    assert not any(node in plan for node in ("Exchange", "Python", "Generate"))
