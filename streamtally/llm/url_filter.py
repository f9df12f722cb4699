"""URL filtering with site rules and an arbitrarily large blocklist.

A Bloom filter built from the blocklist clears most pages without a shuffle. Only candidate matches
are shuffled and hash-joined with the blocklist to remove false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from streamtally.llm.common.bloom import BlockedBloomFilter
from streamtally.llm.common.frames import with_struct_fields
from streamtally.llm.common.urls import canonical_url, extract_host, extract_path
from streamtally.sinks.scratch import materialize


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks a path prefix on a host and its subdomains. The host must be lowercase."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host followed by the path."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL's host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[SiteRule] = (),
    filter_bytes: int = 1 << 26,
) -> DataFrame:
    """Allow or block each row's `url` by the longest matching rule, falling back to the blocklist.

    Ties between rules go to the first one. A page is listed if its canonical URL equals that of a
    `url` in `blocklist`. A URL that is null, empty or missing `://` has an empty host and path, is
    never listed and is allowed. URLs are never truncated, and rows are classified independently, so
    duplicates get the same result. An empty blocklist blocks nothing, and empty input produces
    empty output. `filter_bytes` caps the Bloom filter size and does not affect the results.

    Returns:
        The input rows with these columns added or overwritten: `host`, `path`, `canonical_url`,
        `listed`, `rule` (the matching rule's name, or null) and `verdict`.
    """
    url = col("url").cast("string")
    canonical = canonical_url(url).alias("canonical_url")
    blocked_urls = materialize(blocklist.select(canonical).dropna().distinct())
    bloom = BlockedBloomFilter(blocked_urls, "canonical_url", max_bytes=filter_bytes)

    url_parts = struct(
        extract_host(url).alias("host"), extract_path(url).alias("path"), canonical
    )
    probed = with_struct_fields(
        with_struct_fields(pages, url_parts),
        struct(bloom.might_contain("canonical_url").alias("listed")),
    )
    # Both join sides are plain shuffles, so Spark can split the skewed partition of a hot URL.
    lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    verified = (
        probed.filter("listed").drop("listed").join(lookup, "canonical_url", "left")
    )
    flagged = (
        probed.filter(~col("listed")).unionByName(verified).fillna(False, ["listed"])
    )

    blocklist_verdict = when(col("listed"), "block").otherwise("allow")
    rule_verdicts = (
        when(
            rule.fits(col("host"), col("path")),
            _verdict_struct(rule.name, lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return with_struct_fields(
        flagged, coalesce(*rule_verdicts, _verdict_struct(None, blocklist_verdict))
    )


def _verdict_struct(rule_name: str | None, verdict: Column) -> Column:
    return struct(lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict"))
