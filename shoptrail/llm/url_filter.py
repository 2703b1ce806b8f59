"""Allow or block pages using host and path rules.

Each URL is expanded into the ``host suffix + path prefix`` expressions that could match a rule.
These are joined to the rules on the first four bytes of their SHA-256 digests, and matches are
verified against the full digest. The cost per URL is therefore independent of the number of rules.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import lookup, salted_join

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")
PREFIX_BYTES = 4
MAX_RULE_CHARS = 4096

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the applied ``rule`` and its ``verdict``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
    path extends from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule (``host``, ``path``, ``verdict``) matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest rule takes precedence; ties go to block rules, then to the
    last rule in code point order. If none matches, ``rule`` is null and the verdict is ``default``.
    A rule with a null path matches every path, and one with a null host or verdict is ignored.
    Every page row gets a verdict, including duplicates.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    rules = rules.dropna(subset=["host", "verdict"]).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    url = F.coalesce("url", F.lit(""))
    parsed = pages.drop("rule", "verdict").withColumns(
        {
            "host": _ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, _HOST_PATH_PATTERN, 2),
        }
    )
    candidates = _expand_url_expressions(
        parsed.select("host", "path"), *_collect_rule_lengths(rules)
    )
    rule = F.concat("host", "path")
    rule_index = rules.select(
        _digest_prefix(_digest(rule)).alias("prefix"),
        _digest(rule).alias("rule_digest"),
        F.struct(F.length(rule), "verdict", rule.alias("rule")).alias("precedence"),
    )
    match_precedence = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("precedence")
    )
    best_matches = (
        salted_join(candidates, rule_index, "prefix")
        .groupBy("host", "path")
        .agg(F.max(match_precedence).alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    return lookup(parsed, best_matches, ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def _collect_rule_lengths(rules: DataFrame) -> tuple[list[int], list[int]]:
    """Validate the rules and return their distinct host label counts and path lengths.

    URLs only need to be expanded at these lengths.
    """
    is_valid = (
        F.col("verdict").isin(*VERDICTS)
        & ~F.col("host").contains("/")
        & F.substring("path", 1, 1).isin("", "/")
        & (F.length(F.concat("host", "path")) <= MAX_RULE_CHARS)
    )
    label_counts, path_lengths, invalid_rule = rules.agg(
        F.collect_set(F.when(is_valid, _label_count())),
        F.collect_set(F.when(is_valid, F.length("path"))),
        F.min(F.when(~is_valid, F.concat_ws(" ", "verdict", "host", "path"))),
    ).first()
    if invalid_rule is not None:
        raise ValueError(f"Not a valid rule: {invalid_rule}")
    return sorted(label_counts), sorted(path_lengths)


def _expand_url_expressions(
    urls: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Explode each URL into one row per (host suffix, path prefix) pair, with the pair's digest."""
    host_suffix = F.expr("substring_index(host, '.', -labels)")
    return (
        urls.withColumn("labels", F.explode(F.lit(label_counts).cast("array<int>")))
        .filter(F.col("labels") <= _label_count())
        .withColumn("chars", F.explode(F.lit(path_lengths).cast("array<int>")))
        .filter(F.col("chars") <= F.length("path"))
        .select(
            "host",
            "path",
            _digest(F.concat(host_suffix, F.left("path", "chars"))).alias("digest"),
        )
        .withColumn("prefix", _digest_prefix(F.col("digest")))
    )


def _label_count() -> Column:
    return F.size(F.split("host", r"\."))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(expression: Column) -> Column:
    return F.sha2(expression, 256)


def _digest_prefix(digest: Column) -> Column:
    """Return the digest's leading bytes as a non-nullable join key.

    With a nullable key, the join would hash every expression a second time to filter out nulls.
    """
    prefix = F.conv(F.substring(digest, 1, 2 * PREFIX_BYTES), 16, 10)
    return F.coalesce(prefix.cast("long"), F.lit(0))
