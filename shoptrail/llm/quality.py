"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.columns import let, text_or_empty, with_struct_fields

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on are as with be by at this from have not",
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als",
    "fr": "de la le et les des en un une du que est pour qui dans par sur au pas ce il",
    "es": "de la que el en y a los del se las por un para con no una su al es lo",
}


@dataclass(frozen=True)
class QualityRule:
    """Documents of at least ``from_words`` words need a ``measure`` from ``low`` to ``high``."""

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def broken(self, value: Column, n_words: Column) -> Column:
        """Whether the rule is broken. It isn't by a null, which stands for an undefined measure."""
        outside = (value < F.lit(self.low)) | (value > F.lit(self.high))
        return F.coalesce(outside & (n_words >= self.from_words), F.lit(False))


# Shares of a few words say little, so the rules on them start at a length where they are steady.
RULES = (
    QualityRule("mean_word_length", low=2, high=12),
    QualityRule("symbol_ratio", high=0.25),
    QualityRule("stop_word_ratio", low=0.02, from_words=50),
    QualityRule("duplicate_line_ratio", high=0.5),
    QualityRule("bullet_line_ratio", high=0.9, from_words=50),
    QualityRule("ellipsis_line_ratio", high=0.5, from_words=50),
)

_SPACE = r"\x20\x09-\x0D"
_POSITION_MASK = (1 << 31) - 1


def evaluate_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
    text: str = "text",
    language: str | None = None,
) -> DataFrame:
    """Append each text's counts and ratios, the ``failed_rules`` and the verdict ``kept``.

    Words are the runs between ASCII white space. ``word_chars`` counts their code points and
    ``n_symbols`` the characters ``#*$%&|<>``. ``n_dup_lines`` counts the lines with a word that
    equal an earlier line, and ``n_repeat_words`` the words within any five-word window that occurs
    twice or more. ``base_failed`` marks texts of under ten words or with over a fifth of them
    repeated; those are never kept, whatever the rules.

    If ``language`` names a column, rows in a language without ``stop_words`` are spared that rule;
    a null language isn't. A null text is empty: its counts are 0, its ratios null and it isn't
    kept. Every row is judged by itself, repeated or not, in time n log n for n words. Other columns
    pass through, unless a result has their name. An empty table gives an empty result.
    """
    whole = text_or_empty(text)
    parts = F.struct(
        whole.alias("text"),
        F.array_remove(F.split(whole, f"[{_SPACE}]"), "").alias("words"),
        F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{_SPACE}]")).alias(
            "lines"
        ),
    )
    covered = F.lit(True)
    if language:
        covered = F.coalesce(F.col(language).isin(*stop_words), covered)
    counts = let(parts, lambda bound: _counts(bound, stop_words))
    return with_struct_fields(
        documents, let(counts, lambda bound: _evaluate_rules(bound, rules, covered))
    )


def _counts(parts: Column, stop_words: Mapping[str, str]) -> Column:
    text = parts["text"]
    words = parts["words"]
    lines = parts["lines"]
    listed = " ".join(stop_words.values()).split()
    spellings = sorted({*listed, *map(str.capitalize, listed)})

    def lines_like(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_stop_words": F.size(F.filter(words, lambda word: word.isin(spellings))),
        "n_bullet_lines": lines_like(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": lines_like(r"(\.\.\.|…)\s*+$"),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_repeated_words(words: Column) -> Column:
    """The number of words that lie in a window which occurs twice or more.

    Sorting the windows' hashes, each packed with its position into one number, finds the few
    suspects cheaply. Sorting those by their words then decides exactly.
    """

    def window(start: Column) -> list[Column]:
        return [F.get(words, start + step) for step in range(WINDOW_WORDS)]

    def hashed(start: Column) -> Column:
        return F.xxhash64(*window(start)).bitwiseAND(~_POSITION_MASK).bitwiseOR(start)

    def spelled(packed: Column) -> Column:
        start = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda start, at: F.get(starts, at + 1) - start)
        return F.aggregate(
            steps, F.lit(0), lambda n, step: n + F.least(step, F.lit(WINDOW_WORDS))
        )

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), hashed)
    suspects = _items_with_duplicate_key(
        hashes, lambda packed: packed.bitwiseAND(~_POSITION_MASK)
    )
    repeats = _items_with_duplicate_key(
        F.transform(suspects, spelled), lambda found: found["words"]
    )
    count = let(F.sort_array(repeats["start"]), covered)
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)


def _items_with_duplicate_key(items: Column, key) -> Column:
    """The items whose ``key``, by which they sort, is also another item's."""

    def beside_an_equal(ordered: Column) -> Column:
        def repeated(item: Column, at: Column) -> Column:
            return key(item).isin(
                key(F.get(ordered, at - 1)), key(F.get(ordered, at + 1))
            )

        return F.filter(ordered, repeated)

    return let(F.sort_array(items), beside_an_equal)


def _evaluate_rules(
    counts: Column, rules: Sequence[QualityRule], has_stop_words: Column
) -> Column:
    n_words = counts["n_words"]
    n_lines = counts["n_lines"]
    reported = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    measures = {name: counts[name] for name in reported} | {
        "mean_word_length": F.try_divide(counts["word_chars"], n_words),
        "symbol_ratio": F.try_divide(counts["n_symbols"], n_words),
        "stop_word_ratio": F.when(
            has_stop_words, F.try_divide(counts["n_stop_words"], n_words)
        ),
        "duplicate_line_ratio": F.try_divide(counts["n_dup_lines"], n_lines),
        "bullet_line_ratio": F.try_divide(counts["n_bullet_lines"], n_lines),
        "ellipsis_line_ratio": F.try_divide(counts["n_ellipsis_lines"], n_lines),
    }
    if unknown := {rule.measure for rule in rules} - set(measures):
        raise ValueError(
            f"Unknown measures {sorted(unknown)}; choose from {sorted(measures)}."
        )
    broken = [
        (rule.measure, rule.broken(measures[rule.measure], n_words)) for rule in rules
    ]
    failed = F.array(*[F.when(is_broken, name) for name, is_broken in broken])
    too_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | too_repetitive
    rejected = functools.reduce(
        operator.or_, [is_broken for _, is_broken in broken], base_failed
    )
    return F.struct(
        *[value.alias(name) for name, value in measures.items()],
        F.array_compact(failed.cast("array<string>")).alias("failed_rules"),
        base_failed.alias("base_failed"),
        (~rejected).alias("kept"),
    )
