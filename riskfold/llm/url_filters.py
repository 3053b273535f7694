"""URL filtering with a sort-merge range join against rules, using only Spark SQL functions.

Hosts are keyed by their reversed labels, so ``a.example.net`` becomes ``net.example.a.`` and a
domain and its subdomains form one key interval. Any two intervals are either nested or disjoint.
Pages and rule hosts are sorted together by key, and a sweep maintains a stack of open intervals
with one entry per depth. An entry is popped once it is no longer a prefix of the current key.

The sorted rows are range partitioned and swept in parallel, so a skewed host is spread across many
tasks. Each partition is seeded with the intervals that contain its first key. No broadcast is
required, so the number of rule hosts is unbounded.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    isnotnull,
    last,
    length,
    lit,
    regexp_extract,
    reverse,
    size,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from riskfold.operators.ordering import RANGE_PARTITION_ID, with_range_partition_id
from riskfold.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"

# All rules for a host are collected into one stack entry, so larger rule sets are rejected.
MAX_RULES_PER_HOST = 100_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_SCHEMA = "struct<verdict string, host string, path string>"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame for :func:`apply_url_rules` from (verdict, host, path) tuples."""
    rule_array = array(*[struct(*map(lit, rule)).cast(_RULE_SCHEMA) for rule in rules])
    return spark.range(1, numPartitions=1).select(
        inline(rule_array.cast(f"array<{_RULE_SCHEMA}>"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each page to its best rule, returning ``page_id, url, host, path, rule, verdict``.

    A rule has a ``verdict``, a ``host`` and a ``path``. It matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest combined host and path takes
    precedence, with ties broken by the longer host and then in favour of ``block``. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    Hosts are lowercased (ASCII only). A URL that is null or lacks ``://`` has an empty host and
    path. Rules with a null host or verdict are ignored, and a null path matches all paths. Each
    page is evaluated independently and yields one row, even if its id is null or duplicated.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    page = struct("page_id", "url", host.alias("host"), path.alias("path"))
    keyed_pages = pages.select(
        _reversed_host_key(host).alias("key"), page.alias("page")
    )

    intervals, depths = _build_host_intervals(rules)
    events = intervals.unionByName(keyed_pages, allowMissingColumns=True)
    sort_cols = (col("key"), isnotnull("page"))
    events = materialize(
        with_range_partition_id(events, *sort_cols, xxhash64("page")), "url-events"
    )
    events = events.unionByName(
        _find_open_intervals(events, intervals, depths), allowMissingColumns=True
    )

    sweep_window = (
        Window.partitionBy(RANGE_PARTITION_ID)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    stack_entry = struct("key", "rules")
    last_entry_by_depth = [
        last(when(col("depth") == depth, stack_entry), True).over(sweep_window)
        for depth in depths
    ]
    open_intervals = F.filter(
        "pushed", lambda interval: col("key").startswith(interval["key"])
    )
    host_rules = flatten(open_intervals["rules"])
    matching_rules = F.filter(
        host_rules, lambda rule: col("page.path").startswith(rule["path"])
    )
    return (
        events.withColumn("pushed", array(*last_entry_by_depth))
        .filter(isnotnull("page"))
        .select("page", array_max(matching_rules).alias("best"))
        .select(
            "page.*",
            concat("best.host", "best.path").alias("rule"),
            coalesce("best.verdict", lit(default)).alias("verdict"),
        )
    )


def _build_host_intervals(rules: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return ``key, depth, rules`` per rule host, and the distinct depths (``[1]`` if none)."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    # Fields are ordered by precedence, so the maximum struct is the best match.
    rule = struct(
        (length(host) + length(path)).alias("length"),
        length(host).alias("host_length"),
        "verdict",
        host.alias("host"),
        path.alias("path"),
    )
    rules_by_host = rules.dropna(subset=["host", "verdict"]).groupBy(
        _reversed_host_key(host).alias("key"), size(split(host, r"\.")).alias("depth")
    )
    max_rules_by_depth = dict(
        rules_by_host.count().groupBy("depth").max("count").collect()
    )
    if max(max_rules_by_depth.values(), default=0) > MAX_RULES_PER_HOST:
        raise ValueError(f"A host may have at most {MAX_RULES_PER_HOST} rules.")
    return rules_by_host.agg(collect_set(rule).alias("rules")), sorted(
        max_rules_by_depth
    ) or [1]


def _find_open_intervals(
    events: DataFrame, intervals: DataFrame, depths: list[int]
) -> DataFrame:
    """Find the intervals that contain the first key of each range partition."""
    labels = split(F.min("key"), r"\.")
    domains = [_join_host_labels(F.slice(labels, 1, depth)) for depth in depths]
    partition_domains = events.groupBy(RANGE_PARTITION_ID).agg(
        array_distinct(array(*domains)).alias("domains")
    )
    return partition_domains.select(
        RANGE_PARTITION_ID, explode("domains").alias("key")
    ).join(intervals, "key")


def _reversed_host_key(host: Column) -> Column:
    return _join_host_labels(reverse(split(host, r"\.")))


def _join_host_labels(labels: Column) -> Column:
    return concat(array_join(labels, "."), lit("."))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
