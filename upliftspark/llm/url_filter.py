"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, a host sorts immediately before all its subdomains, so a rule's host
defines a key interval, as does a path prefix. These intervals are either nested or disjoint. Rules
and URLs are sorted together, and a sweep line maintains a stack of open intervals.

The first sweep matches each URL to rule hosts, and the second matches the path rules of each of
those hosts. A host with millions of path rules therefore does not increase the stack depth. Neither
side is broadcast, and only distinct hosts and paths are sorted. Uses only built-in SQL functions.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from upliftspark.functions.sql import aggregate, array, literal, project, with_columns
from upliftspark.llm.frames import salted_join, row_hash, unpack_rows
from upliftspark.operators.slicing import Slicing
from upliftspark.sources.tables import stored

ALLOW, BLOCK = "allow", "block"

HOST_AND_PATH = literal("://([^/?#]*)([^?#]*)")

# Sentinel bytes that never occur in UTF-8: a host/path separator and an interval upper bound.
SEPARATOR, ABOVE_ALL = "X'FE'", "X'FF'"

RUNNING_WINDOW = (
    "OVER (PARTITION BY slice ORDER BY key, step DESC ROWS UNBOUNDED PRECEDING)"
)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matched ``rule`` (its host and path) and ``verdict`` columns.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by longer host, then block over allow. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    The host is parsed after the first ``://`` and ASCII-lowercased. A URL that is null or has no
    ``://`` gets an empty host and path. A rule without a path covers its whole host; rules with a
    missing host or unknown verdict are ignored. Rules are deduplicated, while duplicate pages each
    get a verdict. Very long URLs are not truncated. Empty input yields empty output, an empty rule
    set gives every page ``default``, and existing output columns are overwritten.
    """
    parsed = project(
        project(pages, row="struct(*)", url=f"STRING(`{url}`)", spread=row_hash(pages)),
        "row",
        "spread",
        place=f"""struct(
            {_ascii_lower_sql(f"regexp_extract(nvl(url, ''), {HOST_AND_PATH}, 1)")} AS host,
            regexp_extract(nvl(url, ''), {HOST_AND_PATH}, 2) AS path)""",
    )
    distinct_urls = stored(aggregate(parsed, "place", group_size="count(*)"), "places")
    matched_rules = _resolve_rules(distinct_urls, _canonical(rules))
    return unpack_rows(
        salted_join(parsed, matched_rules, "place", "left", hint="merge"),
        host="place.host",
        path="place.path",
        rule="rule.name",
        verdict=f"nvl(rule.verdict, {literal(default)})",
    )


def _ascii_lower_sql(host: str) -> str:
    return f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _reversed_host_sql(host: str) -> str:
    """Return SQL that reverses a host's labels, so that parent domains become prefixes.

    For example, ``www.example.net`` becomes ``net.example.www.``, prefixed by ``net.example.``.
    """
    return f"BINARY(concat(array_join(reverse(split({host}, '[.]', -1)), '.'), '.'))"


def _canonical(rules: DataFrame) -> DataFrame:
    valid_rules = rules.filter(f"host <> '' AND verdict IN ('{ALLOW}', '{BLOCK}')")
    valid_rules = project(
        valid_rules, "verdict", host=_ascii_lower_sql("host"), path="nvl(path, '')"
    )
    distinct_rules = aggregate(valid_rules, "host", "path", verdict="max(verdict)")
    precedence = "length(host) + length(path) AS length, length(host) AS host_length"
    keyed = project(
        distinct_rules,
        "path",
        host_key=_reversed_host_sql("host"),
        rule=f"struct({precedence}, verdict, concat(host, path) AS name)",
    )
    return stored(keyed, "rules")


def _resolve_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``place``, ``group_size`` and the highest-precedence ``rule`` for each matched URL."""
    host_matches = _join_on_prefix(
        with_columns(urls, key=_reversed_host_sql("place.host")),
        project(rules, key="host_key", entry="host_key").distinct(),
    )
    keyed_by_path = with_columns(
        host_matches, key=f"concat(entry, {SEPARATOR}, BINARY(place.path))"
    )
    path_matches = _join_on_prefix(
        stored(keyed_by_path.drop("entry"), "under_hosts"),
        project(
            rules, key=f"concat(host_key, {SEPARATOR}, BINARY(path))", entry="rule"
        ),
    )
    return aggregate(path_matches, "place", "group_size", rule="max(entry)")


def _join_on_prefix(urls: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each URL to the ``entry`` of every prefix of its ``key``. Prefixes must be distinct.

    Tasks sweep equal-sized range partitions, and one host's URLs may span many of them. Each
    interval is replicated to every partition it overlaps. Stack slot ``d`` holds the interval most
    recently opened at depth ``d``.
    """
    urls = with_columns(urls, tie="xxhash64(place)")
    prefixes = with_columns(
        prefixes, tie="BIGINT(NULL)", end=f"concat(key, {ABOVE_ALL})"
    )
    sort_keys = ["key", "tie"]
    slicing = Slicing.sample(
        urls.select(*sort_keys).union(prefixes.select(*sort_keys)), sort_keys
    )

    overlapping_slices = (
        f"explode(sequence({slicing.slice_of()}, {slicing.slice_of(key='end')}))"
    )
    endpoints = with_columns(prefixes, slice=overlapping_slices).selectExpr(
        "slice", "entry", "stack(2, key, 1, end, -1) AS (key, step)"
    )

    def with_depth(events: DataFrame) -> DataFrame:
        return with_columns(
            slicing.deal(events, "slice"), depth=f"INT(sum(step) {RUNNING_WINDOW})"
        )

    (max_depth,) = aggregate(
        with_depth(endpoints.drop("entry")), deepest="nvl(max(depth), 1)"
    ).first()
    slots = array(
        f"last(IF(step = 1 AND depth = {depth}, entry, NULL)) IGNORE NULLS {RUNNING_WINDOW}"
        for depth in range(1, max_depth + 1)
    )
    url_events = with_columns(urls, slice=slicing.slice_of(), step="0").drop("tie")
    events = with_columns(
        with_depth(url_events.unionByName(endpoints, allowMissingColumns=True)),
        slots=slots,
    )
    return project(
        events.filter("step = 0"),
        "place",
        "group_size",
        entry="explode(slice(slots, 1, depth))",
    )
