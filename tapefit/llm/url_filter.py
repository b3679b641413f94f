"""URL block and allow rules that follow redirects and canonical links, in pure Spark SQL."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    when,
)

from tapefit.llm.components import connected_components
from tapefit.llm.urls import (
    address_of,
    extract_alias_urls,
    extract_host,
    extract_path,
    resolve_url,
)
from tapefit.operators.frames import with_columns_evaluated_once
from tapefit.session import materialise

ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and alias_rule for each (page_id, url, html) row.

    `rules` has host, path and verdict. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest match takes precedence, and ties favour allow rules. Rules
    with a null field or an unknown verdict are ignored.

    Addresses are aliases if canonical links, meta refresh tags or `redirects` (two URL columns)
    connect them, transitively and in either direction. A URL with no matching rule is blocked if a
    rule blocks one of its aliases, unless a rule allows another; `alias_rule` holds the inherited
    rule. All other URLs are allowed.

    A URL that is null or lacks `://` has an empty host and path and no aliases. Null or empty HTML
    declares no aliases, and long pages are never truncated. All rows are preserved, including
    duplicates and rows with a null id. Extra columns are ignored.
    """
    url = col("url")
    parsed_pages = materialise(
        pages.select(
            "page_id",
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            address_of(url).alias("address"),
            extract_alias_urls(col("html")).alias("references"),
        )
    )
    references = parsed_pages.select(
        "address", explode("references").alias("reference")
    )
    edges = with_columns_evaluated_once(
        references, target=resolve_url(col("address"), col("reference"))
    )
    edges = edges.select("address", "target")
    if redirects is not None:
        edges = edges.union(redirects.select(*map(address_of, redirects)))

    components = connected_components(edges)
    aliases = components.union(components.select("component", "component").distinct())
    aliases = aliases.withColumnRenamed("node", "address")
    addresses = parsed_pages.select("address").dropna().union(aliases.select("address"))
    rule_matches = materialise(_match_rules(addresses.distinct(), rules))

    # "allow" sorts before "block", so taking the minimum gives allow rules precedence.
    component_verdicts = materialise(
        aliases.join(rule_matches, "address")
        .groupBy("component")
        .agg(F.min(struct("verdict", "rule")).alias("inherited"))
    )
    return (
        parsed_pages.join(rule_matches, "address", "left")
        .join(aliases.join(component_verdicts, "component"), "address", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            coalesce("verdict", "inherited.verdict", lit(ALLOW)).alias("verdict"),
            when(col("rule").isNull(), col("inherited.rule")).alias("alias_rule"),
        )
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (address, verdict, rule) per matched address, using an equi-join on host suffixes."""
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).dropna(
        subset=["host", "path"]
    )
    valid_rules = valid_rules.select(
        extract_host(concat(lit("://"), "host")).alias("domain"),
        col("path").alias("prefix"),
        "verdict",
    )
    max_domain_labels = (
        valid_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )
    host_suffixes = [
        substring_index("host", ".", -count)
        for count in range(1, max_domain_labels + 1)
    ]
    address = col("address")
    rule = concat("domain", "prefix")
    return (
        addresses.withColumns(
            {"host": extract_host(address), "path": extract_path(address)}
        )
        .withColumn("domain", explode(array_distinct(array(*host_suffixes))))
        .join(valid_rules, "domain")
        .filter(col("path").startswith(col("prefix")))
        .groupBy("address")
        .agg(F.min(struct(-length(rule), "verdict", rule.alias("rule"))).alias("best"))
        .select("address", "best.verdict", "best.rule")
    )
