"""Filter URLs against blocklists and allowlists of any size, using only built-in Spark functions.

Each URL is expanded into the candidate expressions a rule could match: a host suffix followed by
a path prefix. Candidates are equi-joined to the rules on a SHA-256 prefix, and each match is
verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.llm.corpus import exclude_by_digest
from recallhouse.operators.skew import lookup_join
from recallhouse.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _ascii_lower(host: Column | str) -> Column:
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)


def _digest(expression: Column | str) -> Column:
    return F.unhex(F.sha2(expression, 256))


def _hash_prefix(digest: str, length: int) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, length)), 16, 10).cast("bigint")


def _hashed_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate rules by host and path and hash them. ``max`` resolves conflicts to block."""
    path = F.coalesce("path", F.lit(""))
    normalized_path = F.when((path == "") | path.startswith("/"), path).otherwise(
        F.concat(F.lit("/"), path)
    )
    return (
        rules.where((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _ascii_lower("host").alias("rule_host"), normalized_path.alias("rule_path")
        )
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", F.concat("rule_host", "rule_path"))
        .withColumn("rule_digest", _digest("rule"))
        .withColumn("prefix", _hash_prefix("rule_digest", prefix_bytes))
    )


def _url_expressions(rules: DataFrame) -> Column:
    """Build a URL's candidate expressions for the host label counts and path lengths in use."""
    label_counts, path_lengths = rules.agg(
        F.collect_set(F.size(F.split("rule_host", r"\."))),
        F.collect_set(F.length("rule_path")),
    ).first()

    def filter_sizes(sizes: list[int], max_size: Column) -> Column:
        return F.filter(
            F.lit(sorted(sizes)).cast("array<int>"), lambda size: size <= max_size
        )

    def build_candidates(num_labels: Column) -> Column:
        host_suffix = F.array_join(F.slice("labels", -num_labels, num_labels), ".")
        return F.transform(
            filter_sizes(path_lengths, F.length("path")),
            lambda length: F.concat(host_suffix, F.left("path", length)),
        )

    return F.flatten(
        F.transform(filter_sizes(label_counts, F.size("labels")), build_candidates)
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return each ``page_id, url`` with its ``host``, ``path``, matched ``rule`` and ``verdict``.

    ``rules`` has the columns ``host, path, verdict``. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule takes precedence, with ties going
    to the longer host. Unmatched URLs get the ``default`` verdict. ``prefix_bytes`` (1 to 7) sets
    the width of the join key and does not affect results.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased.
    The path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    The number of candidates per URL is bounded by the rules, regardless of URL length.

    Pages are deduplicated, null ids are preserved, and empty input returns no rows. A rule without
    a path covers its entire host, rules without a host or a valid verdict are ignored, and block
    overrides allow for the same host and path.
    """
    rules = materialize(_hashed_rules(rules, prefix_bytes))
    host = _ascii_lower(_url_part(1)).alias("host")
    path = _url_part(2).alias("path")
    candidates = (
        pages.select("page_id", "url", F.split(host, r"\.").alias("labels"), path)
        .select(
            "page_id",
            "url",
            F.explode_outer(_url_expressions(rules)).alias("expression"),
        )
        .select("page_id", "url", _digest("expression").alias("digest"))
        .withColumn("prefix", _hash_prefix("digest", prefix_bytes))
    )
    precedence = "struct(length(rule), length(rule_host), rule, verdict)"
    return (
        lookup_join(candidates, rules, ["prefix"], "left")
        .groupBy("page_id", "url")
        .agg(
            *named_exprs(
                winner=f"max({precedence}) FILTER (WHERE digest = rule_digest)"
            )
        )
        .select(
            "page_id",
            host,
            path,
            "winner.rule",
            F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
            "url",
        )
    )


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Filter to the pages that ``classify_urls`` allows, preserving all columns and duplicates."""
    digest = _digest(F.coalesce("url", F.lit("")))
    blocked = classify_urls(pages, rules, default).where(F.col("verdict") == BLOCK)
    return exclude_by_digest(
        pages, digest, materialize(blocked.select(digest.alias("digest")).distinct())
    )
