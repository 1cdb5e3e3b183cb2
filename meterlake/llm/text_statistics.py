"""Compute per-text counts and ratios with built-in Spark functions and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.operators.columns import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
_WINDOW_WORDS = 5


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def text_counts(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all zero for null or empty text.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words covered by a word 5-gram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit(r"[0-9]")),
            "n_marks": F.regexp_count(text, F.lit(r"[.,;:!?]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in values.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_ASCII_WHITESPACE)) != ""
    )
    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def text_features(counts: Column) -> dict[str, Column]:
    """Derive the named features available to rules from a :func:`text_counts` struct, treating 0/0 as 0."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return {
        "symbol_share": ratio("n_symbols", "word_chars"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "mark_share": ratio("n_marks", "word_chars"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "words": counts["n_words"].cast("double"),
    }


def _count_repeated_words(words: Column) -> Column:
    positions = F.sequence(F.lit(1), F.size(words) - _WINDOW_WORDS + 1)
    all_ngrams = F.transform(
        positions,
        lambda position: F.array_join(F.slice(words, position, _WINDOW_WORDS), " "),
    )

    def find_duplicate_positions(sorted_ngrams: Column) -> Column:
        def has_adjacent_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(sorted_ngrams, i + step)["window"] for step in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(sorted_ngrams, has_adjacent_duplicate)["place"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_words_in_duplicates(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                ngrams, lambda x, i: F.struct(x.alias("window"), i.alias("place"))
            )
        )
        all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
        return F.when(all_distinct, 0).otherwise(
            let(let(sorted_ngrams, find_duplicate_positions), count_covered_words)
        )

    return let(all_ngrams, count_words_in_duplicates)
