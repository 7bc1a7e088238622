"""Allow and block rules for URLs, matched by hashing host suffixes and path prefixes.

Each URL is expanded into the lookup keys that a matching rule could have, such as `example.org/en/`
and `org/`. This turns rule matching into an equi-join on a four-byte digest prefix. Matches are
verified against the full SHA-256 digest, and the most specific one determines the verdict.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    call_function,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode_outer,
    inline,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    right,
    sha2,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from wattline.errors import InvalidInputError
from wattline.llm.expressions import valid_text
from wattline.llm.salting import explode_salts, salt, salt_bitmask

ALLOW, BLOCK = "allow", "block"

# An indexed rule takes under 100 bytes, regardless of its text length.
MAX_BROADCAST_RULES = 500_000

_LENGTH_BITS = 16
_MAX_RULE_LENGTH = (1 << _LENGTH_BITS) - 1
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (verdict, host, path) rules. Load large lists from files."""
    literals = array(*(struct(*map(lit, rule)) for rule in rules))
    array_type = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(0, 1, 1, 1).select(inline(literals.cast(array_type)))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_broadcast_rules: int = MAX_BROADCAST_RULES,
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return the `page_id`, `url`, `host`, `path`, best matching `rule` and `verdict` of each page.

    The host follows the first `://`, with A-Z lowercased. The path extends from the host to the
    query or fragment. A rule (`verdict`, `host`, `path`) matches its host and all subdomains if its
    path is a prefix of the URL's. The longest rule takes precedence; ties go to the longer host,
    then to the block rule. If no rule matches, `rule` is null and the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path and matches no rule. Rows are
    deduplicated by id and URL, null ids are treated like any other, and other columns are ignored.
    Rules without a host or verdict are skipped, and a rule without a path matches every path. Rules
    with an unknown verdict, a path that does not start with `/`, or over 65,535 characters raise
    `InvalidInputError`. Empty input produces empty output.
    """
    rules = _normalized(rules)
    n_rules, host_depths, path_lengths = _collect_rule_stats(rules)
    lookup_keys = _generate_lookup_keys(_parse_urls(pages), host_depths, path_lengths)
    probes = lookup_keys.withColumn("prefix", substring("digest", 1, prefix_bytes))
    rule_digest = _digest(concat("host", "path"))
    rule_index = rules.distinct().select(
        substring(rule_digest, 1, prefix_bytes).alias("prefix"),
        rule_digest.alias("rule_digest"),
        _rule_precedence().alias("precedence"),
    )

    if n_rules <= max_broadcast_rules:
        matches = probes.join(broadcast(rule_index), "prefix", "left")
    else:
        probes = probes.select("*", salt("page_id", "url"))
        candidate_rules = (
            probes.groupBy("prefix").agg(salt_bitmask()).join(rule_index, "prefix")
        )
        matches = probes.join(
            explode_salts(candidate_rules), ["prefix", "salt"], "left"
        )

    match_precedence = when(col("digest") == col("rule_digest"), col("precedence"))
    best_matches = matches.groupBy("page_id", "url").agg(
        F.max(match_precedence).alias("precedence")
    )
    return _decode_verdicts(_parse_urls(best_matches, "precedence"), default)


def drop_blocked(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Return the rows of `pages` that `classify_urls` allows, preserving columns and duplicates."""
    blocked = (
        classify_urls(pages, rules, default)
        .filter(col("verdict") == BLOCK)
        .alias("blocked")
    )
    join_condition = [
        col(f"page.{key}").eqNullSafe(col(f"blocked.{key}"))
        for key in ("page_id", "url")
    ]
    return pages.alias("page").join(blocked, join_condition, "left_anti")


def _lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _digest(lookup_key: Column) -> Column:
    return unhex(sha2(lookup_key, 256))


def _parse_urls(pages: DataFrame, *extra_cols: str) -> DataFrame:
    host, path = (
        regexp_extract(valid_text("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    return pages.select(
        "page_id", "url", _lower(host).alias("host"), path.alias("path"), *extra_cols
    )


def _normalized(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        "verdict",
        _lower(valid_text("host")).alias("host"),
        valid_text("path").alias("path"),
    )
    return rules.filter(col("verdict").isNotNull() & (col("host") != ""))


def _collect_rule_stats(rules: DataFrame) -> tuple[int, list[int], list[int]]:
    """Validate the rules and return their count, distinct host label counts and path lengths."""
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & ~col("host").contains("/")
        & ((col("path") == "") | col("path").startswith("/"))
        & (length(concat("host", "path")) <= _MAX_RULE_LENGTH)
    )
    n_rules, n_invalid, host_depths, path_lengths = rules.agg(
        count("*"),
        count_if(~is_valid),
        collect_set(when(is_valid, size(split("host", r"\.")))),
        collect_set(when(is_valid, length("path"))),
    ).first()
    if n_invalid:
        raise InvalidInputError(
            f"{n_invalid} URL rules have an unusable verdict, host or path"
        )
    return n_rules, sorted(host_depths), sorted(path_lengths)


def _generate_lookup_keys(
    urls: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Hash each combination of host suffix and path prefix, at the lengths used by the rules."""
    suffixes = transform(
        lit(host_depths).cast("array<int>"),
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    prefixes = transform(
        F.filter(
            lit(path_lengths).cast("array<int>"), lambda n: n <= octet_length("path")
        ),
        lambda n: left("path", n),
    )
    return (
        urls.withColumn("suffix", explode_outer(array_distinct(suffixes)))
        .withColumn("path_prefix", explode_outer(prefixes))
        .select(
            "page_id", "url", _digest(concat("suffix", "path_prefix")).alias("digest")
        )
    )


def _rule_precedence() -> Column:
    """Pack a rule's length, host length and block flag into the bit fields of one integer.

    Unlike a struct, an integer lets Spark pick each URL's best match with a hash aggregate instead
    of a sort aggregate.
    """
    rule_length = length(concat("host", "path")).cast("long")
    packed_lengths = shiftleft(rule_length, _LENGTH_BITS) + length("host")
    return shiftleft(packed_lengths, 1) + (col("verdict") == BLOCK).cast("int")


def _decode_verdicts(best_matches: DataFrame, default: str) -> DataFrame:
    """Reconstruct the best matching rule and its verdict from the packed precedence and the URL."""
    precedence = col("precedence")
    host_length = shiftright(precedence, 1).bitwiseAND(_MAX_RULE_LENGTH).cast("int")
    path_length = shiftright(precedence, _LENGTH_BITS + 1).cast("int") - host_length
    rule = concat(right("host", host_length), left("path", path_length))
    verdict = (
        when(precedence.isNull(), default)
        .when(precedence % 2 == 1, BLOCK)
        .otherwise(ALLOW)
    )
    return best_matches.select(
        "page_id", "url", "host", "path", rule.alias("rule"), verdict.alias("verdict")
    )
