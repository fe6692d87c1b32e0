"""Heuristic quality filtering using threshold rules compiled into a single projection.

The metrics follow Rae et al. (2021). Each is a Spark expression over one text, so the job is a
single scan with no shuffle or Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    exists,
    get,
    least,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.columns import (
    index_range,
    let,
    strip,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from tallyhouse.llm.stop_words import STOP_WORDS

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL = r"[#*$%&|<>]"
_BULLETS = ("- ", "* ", "• ")
_ELLIPSES = ("...", "…")

# Ratios that rules can check in addition to the raw counts: name -> (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count or ratio.

    A ratio is checked only when its denominator is at least `from_size`, since ratios over a few
    words or lines are unreliable.
    """

    measure: str
    low: float | None = None
    high: float | None = None
    from_size: int = 1

    def broken(self, counts: Column) -> Column:
        """Return whether a text with these counts violates the rule."""
        if self.measure in RATIOS:
            numerator, denominator = (counts[name] for name in RATIOS[self.measure])
            value = when(denominator >= max(self.from_size, 1), numerator / denominator)
        else:
            value = counts[self.measure]
        return coalesce((value < lit(self.low)) | (value > lit(self.high)), lit(False))


RULES = (
    QualityRule("n_words", high=1_000_000),
    QualityRule("mean_word_length", low=2, high=14),
    QualityRule("symbols_per_word", high=0.3),
    QualityRule("exclamations_per_word", high=0.5),
    QualityRule("stop_word_share", low=0.02, from_size=50),
    QualityRule("duplicate_line_share", high=0.5, from_size=4),
    QualityRule("bullet_line_share", high=0.9, from_size=4),
    QualityRule("ellipsis_line_share", high=0.3, from_size=4),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the counts and rule results from `quality_verdict` to every row."""
    return with_struct_fields(
        documents, quality_verdict(text_or_empty(text), rules, stop_words)
    )


def quality_verdict(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Evaluate the quality rules on a text and return a struct of counts and results.

    Words are split on ASCII whitespace and lines on line feeds, ignoring blank lines. The fields
    are:

    - `n_words`, `word_chars` (code points in words), `n_symbols` and `n_exclamations`;
    - `n_stop_words`: words matching a lowercase or capitalized stop word;
    - `n_repeat_words`: words covered by a duplicate 5-gram, including its first occurrence;
    - `n_lines`, `n_dup_lines` (equal to an earlier line), `n_bullet_lines`, `n_ellipsis_lines`;
    - `base_failed`: the text has fewer than 10 words, or more than 20% of them are repeated;
    - `failed_rules`, the metrics that are out of bounds, and `kept`, true if all checks passed.

    A text with no words has all counts 0 and fails the base check; ratio rules are skipped for it.
    The default stop words cover English, German, Spanish and French; override for other languages.
    """

    def evaluate_rules(counts: Column) -> Column:
        word_count = counts["n_words"]
        too_repetitive = (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * word_count
        )
        base_failed = (word_count < MIN_WORDS) | too_repetitive
        rule_results = [when(rule.broken(counts), rule.measure) for rule in rules]
        failed_rules = array_compact(array(*rule_results).cast("array<string>"))
        return (
            counts.withField("base_failed", base_failed)
            .withField("failed_rules", failed_rules)
            .withField("kept", ~base_failed & (size(failed_rules) == 0))
        )

    lines = F.filter(split(text, "\n"), lambda line: strip(line) != "")
    parts = struct(
        text.alias("text"), split_words(text).alias("words"), lines.alias("lines")
    )
    return let(let(parts, partial(_counts, stop_words)), evaluate_rules)


def _counts(stop_words: Sequence[str], parts: Column) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def is_bullet(line: Column) -> Column:
        return left(strip(line), lit(2)).isin(*_BULLETS)

    def ends_with_ellipsis(line: Column) -> Column:
        return exists(lit(list(_ELLIPSES)), lambda suffix: strip(line).endswith(suffix))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(_SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_lines": size(lines),
        "n_bullet_lines": size(F.filter(lines, is_bullet)),
        "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
    }
    return struct(*(count.cast("bigint").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are compared by hash first. Only those with duplicate hashes are built and compared as
    strings, so hash collisions do not affect the result.
    """

    def hash_ngrams(word_hashes: Column) -> Column:
        return transform(
            index_range(size(word_hashes) - REPEAT_WINDOW + 1),
            lambda i: xxhash64(
                *(word_hashes[i + offset] for offset in range(REPEAT_WINDOW))
            ),
        )

    def verify_candidates(starts: Column) -> Column:
        ngrams = transform(
            starts, lambda start: concat_ws(" ", _word_window(words, start))
        )
        return transform(let(ngrams, _duplicate_positions), lambda i: starts[i])

    ngram_hashes = let(transform(words, lambda word: xxhash64(word)), hash_ngrams)
    candidate_starts = let(ngram_hashes, _duplicate_positions)
    return let(let(candidate_starts, verify_candidates), _count_covered_words)


def _word_window(words: Column, start: Column) -> Column:
    return F.slice(words, start + 1, REPEAT_WINDOW)


def _duplicate_positions(values: Column) -> Column:
    """Return the ascending positions of duplicate values, skipping the sort if there are none."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            previous = get(sorted_entries, i - 1)
            following = get(sorted_entries, i + 1)
            return (entry["value"] == previous["value"]) | (
                entry["value"] == following["value"]
            )

        return F.filter(sorted_entries, is_duplicate)["position"]

    indexed_values = transform(
        values, lambda value, i: struct(value.alias("value"), i.alias("position"))
    )
    positions = sort_array(let(sort_array(indexed_values), find_adjacent_duplicates))
    return when(size(array_distinct(values)) < size(values), positions).otherwise(
        array()
    )


def _count_covered_words(starts: Column) -> Column:
    # The last n-gram has no successor; `least` ignores that null, so all its words are counted.
    covered_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(covered_counts, lit(0), lambda total, count: total + count)
