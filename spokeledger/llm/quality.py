"""Quality rules with a bounded false rejection rate, using only Spark SQL functions.

The rules' cutoffs tighten together over a predefined sequence of levels, so the labelled documents
are a true holdout set. For each stratum and level, an exact binomial test checks whether the false
rejection rate could exceed the limit. Levels are nested, so testing from loose to strict until one
fails needs no further correction (fixed-sequence testing), and the significance level is divided
among the strata (Bonferroni correction). Any passing level can then be selected without weakening
the bound; the one that misclassifies the fewest labelled documents is used.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    count_distinct,
    element_at,
    explode,
    get,
    least,
    length,
    lit,
    regexp_count,
    row_number,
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

from spokeledger.functions.columns import alias_columns
from spokeledger.llm.binomial import binomial_cdf
from spokeledger.llm.expressions import doc_id, let, text_or_empty
from spokeledger.operators.joins import join_dimension
from spokeledger.storage.files import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"


class Rule(NamedTuple):
    """Rejects a text whose ``count / per`` ratio exceeds a cutoff between ``loose`` and ``strict``."""

    name: str
    count: str
    per: str
    loose: float
    strict: float


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.5, 0.05),
    Rule("capitals", "n_capitals", "word_chars", 0.6, 0.2),
    Rule("stutter", "n_stutters", "n_words", 0.5, 0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.8, 0.3),
    Rule("long_words", "word_chars", "n_words", 20.0, 10.0),
)


@dataclass(frozen=True)
class RiskControl:
    """Calibration settings. At the given ``confidence``, the rules reject at most ``false_rejection``
    of the good documents that pass the base checks, in all strata simultaneously."""

    false_rejection: float = 0.05
    confidence: float = 0.95
    stratum: str = "lang"
    rules: Sequence[Rule] = RULES
    levels: int = 16

    def cutoffs(self, rule: Rule) -> Column:
        """Return the rule's geometrically decreasing cutoffs, one per level starting at level 1."""
        factor = (rule.strict / rule.loose) ** (1 / max(self.levels - 1, 1))
        return lit([rule.loose * factor**level for level in range(self.levels)])

    def first_rejecting_level(self, rule: Rule) -> Column:
        """Return the loosest level at which the rule rejects a document, or ``levels + 1`` if none."""
        ratio = coalesce(try_divide(rule.count, rule.per), lit(0.0))
        return size(F.filter(self.cutoffs(rule), lambda cutoff: ratio <= cutoff)) + 1


def evaluate_quality(
    documents: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return each row's quality metrics, its stratum's ``level``, ``broken_rules`` and ``kept``.

    A document is kept unless it fails the base checks or violates a rule. A value equal to the
    cutoff passes. Strata with too few labels to establish the bound get level 0, where only the
    base checks apply. Duplicate rows and rows with a null id are evaluated like any other.
    """
    metrics = materialize(compute_quality_metrics(documents, config.stratum))
    stratum_levels = materialize(
        calibrate_cutoffs(metrics, labels, config).select("stratum", "level")
    )
    level = coalesce("level", lit(0))
    violations = [
        when(config.first_rejecting_level(r) <= level, r.name) for r in config.rules
    ]
    return (
        join_dimension(metrics, stratum_levels, "stratum")
        .withColumns(
            {"level": level, "broken_rules": array_compact(array(*violations))}
        )
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
    )


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, config: RiskControl = RiskControl()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns."""
    rejected_keys = (
        evaluate_quality(documents, labels, config)
        .filter(~col("kept"))
        .select("row_key")
    )
    keyed_df = documents.select(struct("*").alias("row"), _row_key(config.stratum))
    return keyed_df.join(rejected_keys, "row_key", "anti").select("row.*")


def compute_quality_metrics(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the rules' metrics over each full text and flag texts that fail the base checks.

    Null text is treated as empty, so its counts are 0 and it fails. A null stratum becomes empty too.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, ``n_repeat_words`` the
    words covered by repeated 8-grams, and ``n_stutters`` the words equal to the previous word.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    split_df = documents.select(
        doc_id(),
        text_or_empty(stratum).alias("stratum"),
        _row_key(stratum),
        text_or_empty("text"),
    ).withColumns(
        {
            "words": array_remove(split(text, f"[{_WHITESPACE_CHARS}]+"), ""),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
            ),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_stutters": size(F.filter(words, lambda word, i: word == get(words, i - 1))),
    }
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return split_df.select(
        "doc_id",
        "stratum",
        "row_key",
        *(x.cast("long").alias(name) for name, x in counts.items()),
    ).withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, config: RiskControl
) -> DataFrame:
    """Return the ``level``, ``cutoffs`` and test statistics for each ``stratum`` with a passing level.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad; other values are ignored.
    Duplicate documents and labels count once, and a document is good if any of its labels is 1.
    Ties in the number of misclassified documents go to the loosest level.
    """
    sentinel_level = config.levels + 1
    rejected_from = least(
        lit(sentinel_level), *map(config.first_rejecting_level, config.rules)
    )
    holdout_df = (
        metrics.filter(~col("base_failed"))
        .join(
            labels.filter(col("quality").isin(0, 1)).select(doc_id(), "quality"),
            "doc_id",
        )
        .groupBy("doc_id", "stratum")
        .agg(
            *alias_columns(
                good=F.max("quality") == 1, rejected_from=F.min(rejected_from)
            )
        )
    )

    def count_documents(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_good = col("good")
    is_rejected = col("rejected_from") <= col("level")
    histogram = holdout_df.groupBy("stratum", "good", "rejected_from").count()
    level_stats = (
        histogram.withColumn("level", explode(sequence(lit(1), lit(config.levels))))
        .groupBy("stratum", "level")
        .agg(
            *alias_columns(
                n_good=count_documents(is_good),
                good_rejected=count_documents(is_good & is_rejected),
                bad_kept=count_documents(~is_good & ~is_rejected),
            )
        )
    )
    # The p-value increases with the level, so the passing levels form a prefix of the sequence.
    p_value = binomial_cdf(col("good_rejected"), col("n_good"), config.false_rejection)
    num_strata = histogram.agg(count_distinct("stratum")).scalar()
    passing_levels = level_stats.withColumn("p_value", p_value).filter(
        col("p_value") * num_strata <= 1 - config.confidence
    )
    errors = col("good_rejected") + col("bad_kept")
    rank = row_number().over(Window.partitionBy("stratum").orderBy(errors, "level"))
    cutoffs = {
        r.name: element_at(config.cutoffs(r), col("level")) for r in config.rules
    }
    best_levels = (
        passing_levels.withColumn("place", rank).filter(col("place") == 1).drop("place")
    )
    return best_levels.withColumn("cutoffs", struct(*alias_columns(**cutoffs)))


def _row_key(stratum: str) -> Column:
    """Hash the id, text and stratum to distinguish rows even when ids are duplicated or null."""
    return xxhash64(doc_id(), text_or_empty("text"), text_or_empty(stratum)).alias(
        "row_key"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once."""
    num_ngrams = size(words) - REPEAT_WINDOW + 1
    starts = sequence(lit(1), num_ngrams)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def build_entry(start: Column) -> Column:
        return struct(
            *alias_columns(window=array_join(get_ngram(start), " "), start=start)
        )

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_entries, i - 1)
            next_entry = get(sorted_entries, i + 1)
            return entry["window"].isin(prev_entry["window"], next_entry["window"])

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered(repeated_starts: Column) -> Column:
        # Count each n-gram's words only up to the next repeated n-gram, so overlaps count once.
        word_counts = transform(
            repeated_starts,
            lambda start, i: least(
                get(repeated_starts, i + 1) - start, lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(word_counts, lit(0), lambda acc, x: acc + x)

    # Fast path: most texts have no duplicate n-gram hashes, so skip building and sorting strings.
    hashes = array_distinct(transform(starts, lambda start: xxhash64(get_ngram(start))))
    exact_count = let(
        let(sort_array(transform(starts, build_entry)), find_repeated_starts),
        count_covered,
    )
    return (
        when(num_ngrams < 2, 0)
        .when(size(hashes) == num_ngrams, 0)
        .otherwise(exact_count)
    )
