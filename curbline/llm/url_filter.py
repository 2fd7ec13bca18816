"""URL allowlist and blocklist rules, propagated across URL aliases.

URLs linked by redirects or canonical links are grouped into connected components. A URL that
matches a rule gets that rule's verdict. An unmatched URL is blocked if any URL in its component is
blocked and none is explicitly allowed. Aliases apply even if they are not among the input pages.

A null URL, or one without ``://``, has an empty host and path, joins no component and is allowed.
Duplicate rows each get a verdict. Empty input produces empty output, and an empty rule table allows
every URL.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    length,
    lit,
    size,
    split,
    startswith,
    struct,
    when,
)

from curbline.llm.components import Components
from curbline.llm.rows import unpack_row, pack_row
from curbline.llm.urls import address_of, host_of, path_of
from curbline.operators.joins import broadcast_if_small, join_lookup
from curbline.runtime.frames import create_small_df
from curbline.runtime.workspace import Scratch

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rule table for ``apply_url_rules`` from a short list of (verdict, host, path)."""
    return create_small_df(spark, rules, "verdict string, host string, path string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` to rows with a ``url``.

    A rule matches URLs on its host or any subdomain by path prefix. The longest rule takes
    precedence, with ties resolved in favor of allow. ``aliases`` has the columns ``url`` and
    ``target``, from crawler redirects, ``urls.extract_url_aliases`` or both. ``alias_rule`` is the
    block rule that a URL inherited through an alias.
    """
    if not rules.filter(
        ~col("verdict").isin(ALLOW, BLOCK) | isnull("verdict")
    ).isEmpty():
        raise ValueError(f"The verdict of a rule must be {ALLOW} or {BLOCK}")
    packed = pages.select(pack_row(), *_url_part_columns(col("url")))
    with Scratch(pages.sparkSession, "urls") as scratch:
        aliases = scratch.store(aliases.select("url", "target"))
        alias_urls = aliases.select(explode(array("url", "target")).alias("url"))
        urls = (
            pages.select("url")
            .union(alias_urls)
            .select(*_url_part_columns(col("url")))
            .dropna()
        )
        url_rules = scratch.store(_with_best_rule(urls, rules))

        edges = aliases.select(address_of(col("url")), address_of(col("target"))).toDF(
            "a", "b"
        )
        url_components = Components(scratch).link(edges).label(url_rules, "address")
        # "allow" sorts before "block", which gives it precedence.
        component_verdicts = (
            url_components.filter("rule IS NOT NULL")
            .groupBy("component")
            .agg(F.min(struct("verdict", "rule")).alias("first"))
        )
        blocked = component_verdicts.filter(col("first.verdict") == BLOCK)
        blocked = scratch.store(
            blocked.selectExpr("component", "first.rule AS alias_rule")
        )
        inherited = (
            url_components.filter("rule IS NULL")
            .join(blocked, "component")
            .drop("component")
        )
        inherited = inherited.withColumn("verdict", lit(BLOCK))
        verdicts = url_rules.filter("rule IS NOT NULL").unionByName(
            inherited, allowMissingColumns=True
        )
        verdicts = scratch.keep(verdicts)

    joined = packed.join(
        broadcast_if_small(verdicts), ["host", "path", "address"], "left"
    )
    output_cols = {
        name: col(name) for name in ("host", "path", "rule", "verdict", "alias_rule")
    }
    return unpack_row(joined.fillna(ALLOW, "verdict"), **output_cols)


def _url_part_columns(url: Column) -> list[Column]:
    extractors = {"host": host_of, "path": path_of, "address": address_of}
    return [extract(url).alias(name) for name, extract in extractors.items()]


def _with_best_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct URL with its best matching ``rule`` and ``verdict``, null if unmatched."""
    rules = rules.select(
        host_of(concat(lit("://"), "host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "verdict",
    ).filter("domain != ''")
    (max_domain_labels,) = rules.agg(F.max(size(split("domain", r"\.")))).first()
    suffixes_sql = f"transform(sequence(1, {max_domain_labels or 1}), n -> substring_index(host, '.', -n))"
    url_domains = urls.selectExpr(
        "*", f"explode(array_distinct({suffixes_sql})) AS domain"
    )
    rule = concat("domain", "prefix")
    precedence = struct(
        (-length(rule)).alias("shortness"), "verdict", rule.alias("rule")
    )
    return (
        join_lookup(url_domains, rules, ["domain"])
        .groupBy(*urls.columns)
        .agg(F.min(when(startswith("path", "prefix"), precedence)).alias("best"))
        .select(*urls.columns, "best.rule", "best.verdict")
    )
