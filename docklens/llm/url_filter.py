"""URL allowlist and blocklist filtering that also blocks aliases of blocked pages.

Addresses linked by redirects or canonical links are aliases. Connected components are computed
over the whole crawl, and a block propagates to every alias that no rule explicitly allows.
Uses only built-in DataFrame functions.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docklens.llm.rows import skew_aware_left_join, stepwise
from docklens.llm.stars import find_connected_components
from docklens.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"

# Larger rule sets use a salted shuffle join, which replicates each rule across several tasks.
BROADCAST_RULE_BYTES = 8 << 20
_RULE_REPLICATION_FACTOR = 16

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_CANONICAL_TAG_PATTERN = r"""(?i)<link\b[^<>]*\srel\s*=\s*["']?canonical\b[^<>]*>"""
_REFRESH_TAG_PATTERN = r"""(?i)<meta\b[^<>]*\shttp-equiv\s*=\s*["']?refresh\b[^<>]*>"""
_CANONICAL_TARGET_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]*)"""
_REFRESH_TARGET_PATTERN = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]*)"""


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    broadcast_rule_bytes: int = BROADCAST_RULE_BYTES,
) -> DataFrame:
    """Classify each ``url`` using ``rules`` (host, path, verdict) and ``links`` (source, target).

    A rule matches its host and all subdomains by path prefix. The longest rule wins; ties go to
    the longer host, then to allow. A URL with no matching rule is blocked if a rule blocks any of
    its aliases, crawled or not, and allowed otherwise. URLs that differ only in scheme, fragment
    or host case normalize to the same address.

    Returns one row per input row: ``page_id``, ``host``, ``path``, the winning ``rule``, the
    ``verdict``, and ``blocked_alias`` (the smallest blocked address, if the block was inherited).

    A null URL, or one without ``://``, has an empty host and path, no aliases, and is allowed.
    Long URLs are not truncated. IDs are passed through, and duplicate rows get the same verdict.
    Links with an invalid endpoint are ignored, as are rules without a host or a known verdict; a
    null rule path is treated as empty. Empty input gives an empty result, and extra columns are
    ignored.
    """
    rule_set = _UrlRuleSet(rules, broadcast_rule_bytes)
    with stepwise(pages.sparkSession, "urls"):
        url = F.col("url").cast("string")
        page_verdicts = materialize(
            rule_set.apply(pages.select("page_id", address(url).alias("address")))
        )
        edges = links.select(address(F.col("source")), address(F.col("target"))).toDF(
            "a", "b"
        )
        aliases = materialize(
            rule_set.apply(
                find_connected_components(edges).withColumnRenamed("node", "address")
            )
        )

        is_blocked = F.col("verdict") == BLOCK
        component_blocks = aliases.groupBy("component").agg(
            F.min(F.when(is_blocked, F.col("address"))).alias("blocked_alias"),
            F.count("*").alias("aliases"),
        )
        visit_counts = page_verdicts.groupBy("address").agg(
            F.count("*").alias("visits")
        )
        inherited_blocks = materialize(
            skew_aware_left_join(
                aliases,
                component_blocks.dropna(),
                ["component"],
                weight="aliases",
                spread="address",
            )
            .filter(F.col("rule").isNull() & F.col("blocked_alias").isNotNull())
            .select("address", "blocked_alias")
            .join(visit_counts, "address", "right")
        )
    alias_verdict = F.when(F.col("blocked_alias").isNull(), ALLOW).otherwise(BLOCK)
    return skew_aware_left_join(
        page_verdicts, inherited_blocks, ["address"], weight="visits", spread="page_id"
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", alias_verdict).alias("verdict"),
        "blocked_alias",
    )


def address(url: Column) -> Column:
    """Normalize a URL to its host (lowercased), path and query. Null if it has no ``://``."""
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return F.when(url.contains("://"), F.concat(_ascii_lower(host), path, query))


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return ``(source, target)`` for each canonical link and meta refresh in the pages' ``html``.

    Relative targets are resolved against the ``url``. Tags in comments and scripts are ignored.
    """

    def extract_targets(tag_pattern: str, target_pattern: str) -> Column:
        tags = F.regexp_extract_all("markup", F.lit(tag_pattern), 0)
        return F.transform(tags, lambda tag: F.regexp_extract(tag, target_pattern, 1))

    targets = F.concat(
        extract_targets(_CANONICAL_TAG_PATTERN, _CANONICAL_TARGET_PATTERN),
        extract_targets(_REFRESH_TAG_PATTERN, _REFRESH_TARGET_PATTERN),
    )
    return (
        pages.filter(F.col("html").rlike("(?i)canonical|refresh"))
        .select(
            "url",
            F.regexp_replace("html", _COMMENT_OR_SCRIPT_PATTERN, "").alias("markup"),
        )
        .select("url", F.explode(targets).alias("reference"))
        .withColumn("reference", F.regexp_replace("reference", "&amp;", "&"))
        .filter(F.col("reference").rlike("^[^#]"))
        .select(
            F.col("url").alias("source"),
            _resolve_url(F.col("url"), F.col("reference")).alias("target"),
        )
        .dropna()
    )


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a reference to an absolute URL, or null if it has a scheme but no host."""
    origin = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    base_path = F.regexp_extract(base, _URL_PARTS_PATTERN, 2)
    ref_path, ref_suffix = (
        F.regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.regexp_extract(base_path, r"(?s)^(.*)/", 1)
    path = (
        F.when(ref_path == "", base_path)
        .when(ref_path.startswith("/"), ref_path)
        .otherwise(F.concat(base_dir, F.lit("/"), ref_path))
    )
    scheme = F.substring_index(base, "://", 1)
    return (
        F.when(reference.rlike(r"^[A-Za-z][\w+.-]*://"), reference)
        .when(reference.startswith("//"), F.concat(scheme, F.lit(":"), reference))
        .when(
            ~reference.rlike(r"^[A-Za-z][\w+.-]*:"),
            F.concat(origin, _remove_dot_segments(path), ref_suffix),
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    terminated_path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.regexp_extract_all(terminated_path, F.lit("/([^/]*)")),
        F.lit(""),
        apply_segment,
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


class _UrlRuleSet:
    """Valid URL rules, materialized once along with their size and maximum domain depth."""

    def __init__(self, rules: DataFrame, broadcast_bytes: int):
        valid_rules = rules.filter(
            (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
        ).select(
            _ascii_lower(F.col("host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
            "verdict",
        )
        self._rules, metrics = materialize_with_metrics(
            valid_rules,
            size=F.sum(F.octet_length(F.concat("domain", "prefix")) + 64),
            depth=F.max(F.size(F.split("domain", r"\."))),
        )
        self._depth = metrics["depth"] or 1
        self._is_small = (metrics["size"] or 0) <= broadcast_bytes

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``host``, ``path``, ``rule`` and ``verdict``. Each ``address`` is matched once."""
        host, path = (
            F.regexp_extract("address", r"^([^/?]*)([^?]*)", group) for group in (1, 2)
        )
        url_parts = {
            "host": F.coalesce(host, F.lit("")),
            "path": F.coalesce(path, F.lit("")),
        }
        host_suffixes = [
            F.substring_index("host", ".", -level - 1) for level in range(self._depth)
        ]
        candidates = (
            df.groupBy("address")
            .agg(F.count("*").alias("uses"))
            .withColumns(url_parts)
            .withColumn("suffix", F.explode(F.array_distinct(F.array(*host_suffixes))))
        )
        join_condition = (F.col("suffix") == F.col("domain")) & F.col(
            "path"
        ).startswith(F.col("prefix"))
        if self._is_small:
            rules = F.broadcast(self._rules)
        else:
            rules = self._rules.withColumn(
                "copy", F.explode(F.lit(list(range(_RULE_REPLICATION_FACTOR))))
            )
            join_condition &= F.pmod(
                F.hash("address"), F.lit(_RULE_REPLICATION_FACTOR)
            ) == F.col("copy")

        rule = F.concat("domain", "prefix")
        precedence = F.struct(
            F.length(rule).alias("length"),
            F.length("domain").alias("host_length"),
            (F.col("verdict") == ALLOW).alias("allows"),
            rule.alias("rule"),
            "verdict",
        )
        best_matches = materialize(
            candidates.join(rules, join_condition, "left")
            .groupBy("address", "uses")
            .agg(F.max(precedence).alias("best"))
            .select("address", "uses", "best.rule", "best.verdict")
        )
        joined = skew_aware_left_join(
            df, best_matches, ["address"], weight="uses", spread=df.columns[0]
        )
        return joined.drop("uses").withColumns(url_parts)
