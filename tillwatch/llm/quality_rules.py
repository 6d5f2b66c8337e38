"""Rule-based quality filtering: remove non-prose lines, then reject documents that lose too much text.

All rules run in a single projection of built-in functions, with no shuffle or Python UDFs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    exists,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillwatch.llm.expressions import (
    WORD_PATTERN,
    let,
    extract_matches,
    text_or_empty,
    total,
)

REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"[.!?…。！？؟।]"
# Symbols and consecutive exclamation or question marks.
NOISE_PATTERN = rf"{SYMBOL_PATTERN}|[!?]{{2,}}"
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = r" [|>»›·•](?= |\z)"
# Consent banner and site boilerplate phrases. Copyright notices are excluded because license scans need them.
BOILERPLATE_PHRASES = (
    "accept all cookies",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "share this article",
    "sign in to",
    "skip to content",
    "skip to main content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. A line fails on the first matching rule; lines without words always pass.

    * navigation: the line has at least one menu separator per ``max_menu_entry_chars`` characters.
    * boilerplate: it contains one of the ``boilerplate_phrases`` and has at most ``max_boilerplate_chars`` characters.
    * punctuation: it contains no sentence-ending punctuation, or its symbol ratio exceeds ``max_noise_share``.
    """

    max_menu_entry_chars: int = 30
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_chars: int = 200
    max_noise_share: float = 0.1
    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_share: float = 0.4


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, cleaned text and a pass/fail flag to each document.

    Metrics on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a
    word and duplicate an earlier line) and ``n_repeat_words`` (words covered by repeated 5-grams).
    ``base_failed`` is true if there are too few words or too many repeated words.

    ``n_<rule>_lines`` counts the lines that fail each rule, ``clean_text`` is the text without those lines, and
    ``lost_share`` is the fraction of characters removed. ``kept`` is true unless ``base_failed`` is true or
    ``lost_share`` exceeds its threshold. A null or empty text has zero counts and is rejected. Each row is
    evaluated independently, including duplicates.
    """
    report = let(text_or_empty(), lambda text: _build_quality_report(text, rules))
    # Use a generator so that the report is evaluated once, even if the caller filters on one of its fields.
    fields = inline(array(report))
    return docs.drop(*docs.select(fields).columns).select("*", fields)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass the rules, with failing lines removed and all other columns unchanged."""
    passed = evaluate_documents(
        docs.select(struct("*").alias("document"), "text"), rules
    ).filter("kept")
    return passed.select(
        col("document").withField("text", col("clean_text")).alias("kept")
    ).select("kept.*")


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule the line fails, or null if it passes."""
    length = F.length(line)
    is_menu = (
        regexp_count(line, lit(MENU_SEPARATOR_PATTERN)).cast("long")
        * rules.max_menu_entry_chars
        >= length
    )
    phrases = lit([phrase.lower() for phrase in rules.boilerplate_phrases]).cast(
        "array<string>"
    )
    has_phrase = let(
        lower(line),
        lambda lowercased: exists(phrases, lambda phrase: lowercased.contains(phrase)),
    )
    is_noisy = (
        F.length(array_join(extract_matches(line, NOISE_PATTERN), ""))
        > rules.max_noise_share * length
    )
    return (
        when(~line.rlike(WORD_PATTERN), lit(None))
        .when(is_menu, "navigation")
        .when((length <= rules.max_boilerplate_chars) & has_phrase, "boilerplate")
        .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def _build_quality_report(text: Column, rules: QualityRules) -> Column:
    def apply_thresholds(metrics: Column) -> Column:
        word_metrics = metrics["words"]
        line_metrics = metrics["lines"]
        too_short = word_metrics["n_words"] < rules.min_words
        base_failed = too_short | (
            100 * word_metrics["n_repeat_words"]
            > rules.max_repeat_percent * word_metrics["n_words"]
        )
        lost_share = coalesce(
            1 - try_divide(F.length(line_metrics["clean_text"]), F.length(text)),
            lit(0.0),
        )
        return struct(
            *[word_metrics[name].alias(name) for name in ("n_words", "word_chars")],
            regexp_count(text, lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
            line_metrics["n_dup_lines"].alias("n_dup_lines"),
            word_metrics["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
            *[line_metrics[rule].alias(f"n_{rule}_lines") for rule in LINE_RULES],
            lost_share.alias("lost_share"),
            line_metrics["clean_text"].alias("clean_text"),
        )

    word_metrics_expr = let(extract_matches(text, WORD_PATTERN), _compute_word_metrics)
    line_metrics_expr = let(
        split(text, "\n"), lambda lines: _compute_line_metrics(lines, rules)
    )
    return let(
        struct(word_metrics_expr.alias("words"), line_metrics_expr.alias("lines")),
        apply_thresholds,
    )


def _compute_line_metrics(lines: Column, rules: QualityRules) -> Column:
    def summarize(failures: Column) -> Column:
        def count_failures(rule: str) -> Column:
            return (
                size(F.filter(failures, lambda failure: failure == rule))
                .cast("long")
                .alias(rule)
            )

        return struct(
            let(
                F.filter(lines, lambda line: line.rlike(WORD_PATTERN)),
                _count_duplicates,
            )
            .cast("long")
            .alias("n_dup_lines"),
            *map(count_failures, LINE_RULES),
            array_join(F.filter(lines, lambda _, i: failures[i].isNull()), "\n").alias(
                "clean_text"
            ),
        )

    return let(transform(lines, lambda line: first_failed_rule(line, rules)), summarize)


def _compute_word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        F.length(array_join(words, "")).cast("long").alias("word_chars"),
        when(size(words) > REPEAT_WINDOW, _count_repeated_ngram_words(words))
        .otherwise(0)
        .alias("n_repeat_words"),
    )


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, without double-counting overlaps.

    Candidates are found by hash, then compared by text to rule out collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def count_covered_words(starts: Column) -> Column:
        ngram_size = lit(REPEAT_WINDOW)
        return total(
            transform(
                starts, lambda start, i: least(get(starts, i + 1) - start, ngram_size)
            )
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    candidates = _find_duplicates_by_key(
        starts, lambda start: xxhash64(*get_ngram(start))
    )
    return let(
        _find_duplicates_by_key(
            candidates, lambda start: concat_ws(" ", *get_ngram(start))
        ),
        count_covered_words,
    )


def _find_duplicates_by_key(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return all items with a duplicate key, in ascending order. Sorting is skipped if there are no duplicates."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["key"].isin(
                get(sorted_entries, i - 1)["key"], get(sorted_entries, i + 1)["key"]
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["item"])

    def find_duplicates(values: Column, keys: Column) -> Column:
        sorted_entries = sort_array(arrays_zip(keys.alias("key"), values.alias("item")))
        return when(
            _count_duplicates(keys) > 0, let(sorted_entries, filter_duplicates)
        ).otherwise(array())

    return let(
        items,
        lambda values: let(
            transform(values, key_fn), lambda keys: find_duplicates(values, keys)
        ),
    )


def _count_duplicates(items: Column) -> Column:
    return size(items) - size(array_distinct(items))
