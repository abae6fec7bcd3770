"""Rule-based document quality filtering.

Texts are scanned once to compute metrics and a bitmask of failed rules. Policies and ablations are evaluated on the
bitmask, so trying another policy does not rescan the corpus. Everything here runs in the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.arrays import let
from cinelake.llm.frames import sanitize_text, with_struct_fields
from cinelake.workspace import repartition_small_input

WORD = r"[^\x20\x09-\x0D]+"
REPEAT_WINDOW = 8

# Failure condition for each rule. A rule's position is its bit index, so only append rules to keep stored masks valid.
RULES = {
    "too_short": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "few_letters": "100 * n_letterless_words > 40 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "stutter": "100 * n_echo_words > 30 * n_words",
}


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def fails_any(*rules: str) -> Column:
    """Return a predicate that is true for rows that fail any of the named rules."""
    return F.col("failed_rules").bitwiseAND(rule_mask(*rules)) != 0


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``hard`` rule, or more than ``tolerated`` of the ``soft`` rules."""

    version: int
    hard: tuple[str, ...]
    soft: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_mask: Column) -> Column:
        """Return a predicate that is true where the failed-rule bitmask satisfies this policy."""
        soft_failures = F.bit_count(failed_mask.bitwiseAND(rule_mask(*self.soft)))
        return (failed_mask.bitwiseAND(rule_mask(*self.hard)) == 0) & (
            soft_failures <= self.tolerated
        )


BASE_POLICY = Policy(1, hard=("too_short", "repeated_passages"))
PROSE_POLICY = Policy(
    2,
    hard=(
        *BASE_POLICY.hard,
        "symbols",
        "shouting",
        "few_letters",
        "odd_word_length",
        "broken_encoding",
        "stutter",
    ),
    soft=("repeated_lines", "bullet_list", "teasers"),
    tolerated=1,
)


def compute_quality_metrics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add quality metric columns, as longs, and ``failed_rules``, a bitmask with one bit per entry in :data:`RULES`.

    Null or blank text gets 0 for every metric and fails only ``too_short``. Rows are evaluated independently, so ids
    may be null or duplicated, and a large table is not shuffled.
    """
    metrics = with_struct_fields(
        repartition_small_input(docs), let(sanitize_text(text), _compute_text_metrics)
    )
    bits = (
        F.expr(condition).cast("long") * rule_mask(rule)
        for rule, condition in RULES.items()
    )
    return metrics.withColumn(
        "failed_rules", reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
    )


def apply_policy(metrics: DataFrame, policy: Policy = PROSE_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` used to compute it."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failed_rules")),
            "policy_version": F.lit(policy.version),
        }
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, PROSE_POLICY)
) -> DataFrame:
    """Compute the effect of each rule on each policy. Empty input produces no rows.

    For each ``policy_version`` and ``rule``, counts the documents ``kept`` by the policy, ``failing`` the rule,
    ``gained`` (with ``words_gained``) if the rule were dropped, and ``lost`` if it were a hard rule.
    ``implied_rules`` is the bitwise AND of the failing documents' masks.
    """
    failed_mask = F.col("failed_rules")
    cases = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule).alias("rule"),
            fails_any(rule).alias("fails"),
            policy.keeps(failed_mask).alias("keeps"),
            policy.keeps(failed_mask.bitwiseAND(~rule_mask(rule))).alias("would_keep"),
        )
        for policy in policies
        for rule in RULES
    ]

    def sum_if(condition: str, measure: str = "documents") -> Column:
        return F.sum(F.when(F.expr(condition), F.col(measure)).otherwise(0))

    mask_counts = metrics.groupBy(failed_mask).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    return (
        mask_counts.select("*", F.inline(F.array(*cases)))
        .groupBy("policy_version", "rule")
        .agg(
            sum_if("keeps").alias("kept"),
            sum_if("fails").alias("failing"),
            sum_if("would_keep AND NOT keeps").alias("gained"),
            sum_if("would_keep AND NOT keeps", "words").alias("words_gained"),
            sum_if("keeps AND fails").alias("lost"),
            F.bit_and(F.when(F.col("fails"), failed_mask)).alias("implied_rules"),
        )
    )


def _compute_text_metrics(text: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        padded_text = F.concat(F.lit(" "), text)
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capital_words": F.regexp_count(
                padded_text, F.lit(r"\s\p{Lu}{2}[^\s\p{Ll}]*+(?!\S)")
            ),
            "n_letterless_words": F.regexp_count(
                padded_text, F.lit(r"\s[^\s\p{L}]++(?!\S)")
            ),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•‣◦")
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
            "n_broken_chars": F.length(text)
            - F.length(F.replace(text, F.lit("\ufffd"))),
            "n_echo_words": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        F.regexp_extract_all(text, F.lit(WORD), 0),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    return reduce(
        lambda a, b: a | b,
        (F.rtrim(line).endswith(end) for end in ("...", "…", "...\r", "…\r")),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once.

    In most texts all n-gram hashes are distinct, which rules out repeats. N-grams are sorted and compared only for
    the remaining texts.
    """
    n_ngrams = F.size(words) - REPEAT_WINDOW + 1

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def sort_ngrams(hashes: Column) -> Column:
        def build_entry(ngram_hash: Column, i: Column) -> Column:
            return F.struct(
                ngram_hash.alias("code"),
                F.concat_ws(" ", get_ngram(i + 1)).alias("words"),
                i.alias("at"),
            )

        return F.sort_array(F.transform(hashes, build_entry))

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        all_distinct = F.size(F.array_distinct(hashes)) == n_ngrams
        return F.when(all_distinct, 0).otherwise(
            let(let(sort_ngrams(hashes), find_repeat_starts), count_covered_words)
        )

    ngram_hashes = F.transform(
        F.sequence(F.lit(1), n_ngrams), lambda start: F.xxhash64(get_ngram(start))
    )
    return F.when(n_ngrams < 2, 0).otherwise(let(ngram_hashes, count_from_hashes))
