"""Allow or block URLs by host and path rules, using only built-in Spark SQL functions.

Each URL is expanded into lookup expressions, each a host suffix followed by a path prefix. These
are equi-joined to the rules on a SHA-256 hash prefix. Candidate matches are verified against the
full digest, and the longest matching rule determines the verdict.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    inline,
    left,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from spokeledger.functions.columns import alias_columns, all_not_null
from spokeledger.llm.expressions import ascii_lower, text_or_empty
from spokeledger.operators.joins import join_null_safe, join_dimension

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for ``apply_url_rules`` from a short list of ``(verdict, host, path)``."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest rule takes precedence; ties go to the longer host, then
    to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Duplicate
    rows and null IDs are preserved. Rules without a host or a valid verdict are ignored, and a null
    rule path matches every path. ``prefix_bytes`` sets the join key size and never affects results.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"the default is one of {VERDICTS}, and a prefix has 1 to 7 bytes"
        )
    valid_rules = rules.filter(
        all_not_null("host") & (col("host") != "") & col("verdict").isin(*VERDICTS)
    ).select("verdict", ascii_lower(col("host")).alias("host"), text_or_empty("path"))
    urls = pages.select(
        "page_id",
        ascii_lower(
            regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 1)
        ).alias("host"),
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )

    def hash_prefix(expression: Column) -> Column:
        hex_digits = substring(sha2(expression, 256), 1, 2 * prefix_bytes)
        return conv(hex_digits, 16, 10).cast("long").alias("prefix")

    rule_text = concat("host", "path")
    # Structs compare field by field, so the field order defines rule precedence.
    entry_fields = alias_columns(
        length=F.length(rule_text),
        host_length=F.length("host"),
        verdict="verdict",
        rule=rule_text,
        digest=sha2(rule_text, 256),
    )
    index = valid_rules.groupBy(hash_prefix(rule_text)).agg(
        collect_set(struct(*entry_fields)).alias("entries")
    )

    expression = col("expression")
    probes = _expand_lookup_expressions(urls, valid_rules).select(
        "*", hash_prefix(expression)
    )
    verified_matches = F.filter(
        "entries", lambda rule: rule["digest"] == sha2(expression, 256)
    )
    best_matches = (
        join_dimension(probes, index, "prefix", "inner")
        .groupBy(*urls.columns)
        .agg(F.max(array_max(verified_matches)).alias("winner"))
    )
    return join_null_safe(urls, best_matches, urls.columns, "left").select(
        *urls.columns,
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _expand_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one row per lookup ``expression`` that could match a rule.

    Paths are truncated after each slash and at the lengths of rule paths with no trailing slash.
    Expressions with more host labels or path slashes than any rule cannot match and are skipped.
    """
    max_labels, max_slashes, extra_lengths = rules.agg(
        F.max(size(split("host", r"\."))),
        F.max(regexp_count("path", lit("/"))),
        collect_set(when(~col("path").endswith("/"), F.length("path"))),
    ).first()
    host, path = col("host"), col("path")

    def sequence_to(stop: int | None) -> Column:
        return sequence(lit(1), lit(stop or 1))

    def substring_index(text: Column, delimiter: str, count: Column) -> Column:
        return call_function("substring_index", text, lit(delimiter), count)

    host_suffixes = transform(
        sequence_to(max_labels), lambda n: substring_index(host, ".", -n)
    )
    prefix_lengths = concat(
        transform(
            sequence_to(max_slashes),
            lambda n: F.length(substring_index(path, "/", n)) + 1,
        ),
        lit(extra_lengths).cast("array<int>"),
    )
    path_prefixes = transform(prefix_lengths, lambda length: left(path, length))
    return (
        urls.withColumn("suffix", explode(array_distinct(host_suffixes)))
        .withColumn("start", explode(array_distinct(path_prefixes)))
        .select(*urls.columns, concat("suffix", "start").alias("expression"))
    )
