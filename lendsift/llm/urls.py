"""URL allowlist and blocklist rules, with blocks propagated to the aliases of a blocked URL.

Redirects and canonical links indicate that two URLs serve the same content. Each connected
component of that link graph is a group of aliases. If one URL is blocked, so is its whole
component, except for URLs that a rule explicitly allows.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsift.llm.columns import let, text_or_empty
from lendsift.llm.components import COMPONENT, NODE, connected_components
from lendsift.llm.tasks import limit_arrow_batch_size, elementwise_udf
from lendsift.operators.joins import join_on_key
from lendsift.sources.workspace import materialize, scratch_space

ALLOW, BLOCK = "allow", "block"

# Also match comments and scripts, so that any tags inside them are skipped.
_HEAD_TAG = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*+>)"
)
_REFRESH = re.compile(
    r"""\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a lowercase host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Returns ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias``.

    The longest matching rule applies, and allow takes precedence on ties. A URL that matches no
    rule is blocked if a rule blocks any of its aliases, crawled or not; ``blocked_alias`` then
    holds the lexicographically smallest one. Aliases come from the pages' ``html`` (see
    ``extract_page_links``) and from ``redirects``, the ``source`` and ``target`` URLs followed by
    a crawler. URL comparison ignores the scheme, the fragment and the case of the host.

    A URL that is null or lacks ``://`` has an empty host and path, has no aliases, and is allowed.
    Null HTML yields no links, and long HTML is searched in full. Every row is classified, including
    duplicates and rows with null ids, and empty input returns no rows. No other column is read.
    """
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    with scratch_space(pages.sparkSession) as scratch:
        edges = links.select(
            _normalise_url(F.col("source")), _normalise_url(F.col("target"))
        )
        aliases = connected_components(edges, scratch)
        blocked = aliases.filter(_match_rule(F.col(NODE), rules)["verdict"] == BLOCK)
        blocked_components = scratch.store(
            blocked.groupBy(COMPONENT).agg(F.min(NODE).alias("cause")), "causes"
        )
        blocked_aliases = join_on_key(
            aliases, blocked_components, COMPONENT, unique_right=True
        ).drop(COMPONENT)
        blocked_aliases = materialize(blocked_aliases, "blocked_aliases")

    url = text_or_empty("url")
    page_urls = pages.select("page_id", "url", _normalise_url(url).alias(NODE))
    classified = join_on_key(page_urls, blocked_aliases, NODE, "left").withColumn(
        "ruling", _match_rule(url, rules)
    )
    blocked_alias = F.when(F.isnull("ruling"), F.col("cause"))
    verdict = F.coalesce(
        "ruling.verdict", F.when(F.isnull("cause"), ALLOW).otherwise(BLOCK)
    )
    return classified.select(
        "page_id",
        "url",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "ruling.rule",
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract ``source`` and absolute ``target`` URLs from canonical links and meta refreshes."""
    tags = F.regexp_extract_all(text_or_empty("html"), F.lit(_HEAD_TAG), 1)
    candidate_tags = F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh"))
    page_tags = pages.select(
        text_or_empty("url").alias("source"), F.explode(candidate_tags).alias("tag")
    )
    target = elementwise_udf(link_target, "string")("source", "tag")
    return limit_arrow_batch_size(page_tags).select("source", target.alias("target"))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the path, query or fragment."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def link_target(page_url: str, tag: str) -> str | None:
    """Resolve the URL of a canonical ``link`` or ``meta`` refresh; None if missing or invalid."""
    parser = _LinkParser()
    parser.feed(tag)
    try:
        return urljoin(page_url, parser.target.strip()) if parser.target else None
    except ValueError:
        return None


class _LinkParser(HTMLParser):
    target: str | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.target = attributes.get("href")
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            refresh = _REFRESH.match(attributes.get("content", ""))
            self.target = refresh and refresh[1]


def _normalise_url(url: Column) -> Column:
    """Normalise a URL for use as a graph node id; return null if it has no host."""
    path_and_query = F.regexp_extract(url, "://[^/?#]*([^#]*)", 1)
    return F.concat(
        F.lit("https://"), F.nullif(extract_host(url), F.lit("")), path_and_query
    )


def _match_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the highest-precedence matching ``rule`` and its ``verdict``, or null if no match."""
    by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != ALLOW)
    )

    def find_first_match(parts: Column) -> Column:
        matches = (
            F.when(
                parts["host"].endswith(f".{rule.host}")
                & parts["path"].startswith(rule.path),
                F.struct(
                    F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
                ),
            )
            for rule in by_precedence
        )
        return F.coalesce(
            *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
        )

    dotted_host = F.concat(F.lit("."), extract_host(url))
    return let(
        F.struct(dotted_host.alias("host"), extract_path(url).alias("path")),
        find_first_match,
    )
