"""URL filtering with explicit rules, falling back to a per-host tree of path templates.

The tree is built from the root, one path segment level at a time:

- Numbers and hexadecimal IDs are normalized to `{n}` and `{id}`, and rare segments to `*`.
- Sibling branches with statistically similar labels are merged, as in `{es..fr}`, and then share
  their subtrees and label counts.

A template is rejected if its smoothed block rate is high. As a result, a handful of labels cannot
reject a template, and an unlabelled branch does not inherit its siblings' verdict.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.texts import sanitize_text
from rowtide.operators.columns import union_all
from rowtide.operators.joins import lookup_join
from rowtide.session import materialize

ALLOW, BLOCK = "allow", "block"

_HEX_ID_PATTERN = r"(?<![0-9A-Za-z])(?=[A-Fa-f]*+[0-9])[0-9A-Fa-f]{8,}+(?:-[0-9A-Fa-f]{4,}+)*+(?![G-Zg-z])"
_RULE_SCHEMA = "verdict string, host string, path string"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_blocked")


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for the path prefix `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must allow or block, not {self.verdict!r}")


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Configuration for building and scoring path templates.

    A segment needs `min_support` URLs to stay literal, and `min_support` labels to be merged.
    Merged branches are within `max_z` standard errors of their pooled block rate. Anything beyond
    `max_depth` segments is treated as one final segment. Purity (the block rate) is smoothed with
    `prior_labels` pseudo-labels, of which a fraction `prior_purity` are blocked.
    """

    min_support: int = 5
    max_z: float = 2.0
    max_depth: int = 8
    prior_purity: float = 0.25
    prior_labels: float = 4.0
    reject_purity: float = 0.8


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame = (),
    is_bad: Column | None = None,
    settings: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify each page (`page_id`, `url`) as allowed or blocked.

    The longest matching rule applies, and block rules win ties. Unmatched pages get their
    template's verdict. Templates are trained on the nullable label `is_bad`, falling back to the
    rule verdict where it is null. Returns `page_id`, `host`, `path`, `rule`, `verdict`, `template`
    and `purity` for every row, including duplicates and rows with a null ID. A URL that is null or
    has no `://` gets an empty host and path.

    A blocklist of any size can be passed as a DataFrame with the fields of `Rule`. In that form, a
    null path matches every path, and rows with a null host or an unknown verdict are ignored.
    """
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(
            list(map(astuple, rules)), _RULE_SCHEMA
        )
    label = (F.lit(None) if is_bad is None else is_bad).cast("boolean")
    urls = pages.select(
        "page_id", *_parse_host_and_path(sanitize_text("url")), label.alias("bad")
    )
    urls = materialize(urls.withColumn("shape", _normalize_path(F.col("path"))), "urls")
    urls = _match_longest_rule(urls, rules)
    is_blocked = F.coalesce("bad", F.col("fit.verdict") == BLOCK)
    path_counts = urls.groupBy("host", "shape").agg(
        F.count("*").alias("n_urls"),
        F.count(is_blocked).alias("n_labelled"),
        F.count_if(is_blocked).alias("n_blocked"),
    )
    templates = materialize(
        _with_purity(_build_template_tree(path_counts, settings), settings), "templates"
    )
    template_verdict = F.when(
        F.col("purity") >= settings.reject_purity, BLOCK
    ).otherwise(ALLOW)
    return urls.join(templates, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _match_longest_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a `fit` struct with each URL's longest matching `rule` and its `verdict`.

    Uses only equi-joins: each host is expanded to the domain suffixes that have rules, and each
    path is truncated to those rules' prefix lengths. The cost per URL therefore does not grow with
    the number of rules.
    """
    domain = _ascii_lower(F.col("host")).alias("domain")
    prefix = sanitize_text("path").alias("prefix")
    valid_rules = rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    rules = materialize(
        valid_rules.select(domain, prefix, "verdict").distinct(), "rules"
    )
    max_domain_labels = (
        rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )

    def host_suffix(n_labels: Column) -> Column:
        return F.call_function("substring_index", F.col("host"), F.lit("."), -n_labels)

    domains = F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.lit(max_domain_labels)), host_suffix)
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    url_domains = urls.select("host", "path", F.explode(domains).alias("domain"))
    candidates = url_domains.join(materialize(prefix_lengths, "rule-lengths"), "domain")
    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("path", length))
    )
    matches = candidates.withColumn("prefix", F.explode(prefixes)).join(
        rules, ["domain", "prefix"]
    )
    rule = F.concat("domain", "prefix")
    ranked_rule = F.struct(
        F.length(rule), F.col("verdict") == BLOCK, rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("host", "path").agg(F.max(ranked_rule).alias("fit"))
    return materialize(lookup_join(urls, best_matches, ["host", "path"]), "ruled-urls")


def _normalize_path(path: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _build_template_tree(
    path_counts: DataFrame, settings: TemplateTreeConfig
) -> DataFrame:
    """Assign a `template` to each normalized path. Each level processes only paths of that depth or more."""
    # A path is empty or starts with a slash, so the first element of the split is always empty.
    segments = F.slice(
        F.split("shape", "/", settings.max_depth + 2), 2, settings.max_depth + 1
    )
    level = materialize(
        path_counts.withColumns({"template": F.lit(""), "rest": segments}), "paths"
    )
    levels = [level]
    while not (pending := level.filter(F.size("rest") > 0)).isEmpty():
        level_segments = pending.withColumn("segment", F.col("rest")[0])
        branch_names = _assign_branch_names(level_segments, settings)
        named_segments = level_segments.join(
            branch_names, ["host", "template", "segment"], "left"
        )
        template = F.concat("template", F.lit("/"), F.coalesce("name", F.lit("*")))
        remaining_segments = F.slice("rest", 2, F.size("rest"))
        next_level = named_segments.withColumns(
            {"template": template, "rest": remaining_segments}
        )
        level = materialize(next_level.select(level.columns), "paths")
        levels.append(level)
    return union_all(levels).filter(F.size("rest") == 0)


def _assign_branch_names(
    level_segments: DataFrame, settings: TemplateTreeConfig
) -> DataFrame:
    """Return a `name` for each frequent segment under a template: the segment or its merged range."""
    branches = level_segments.groupBy("host", "template", "segment").agg(
        *_sum_columns(*_COUNT_COLUMNS)
    )
    n_labelled = F.col("n_labelled")
    n_blocked = F.col("n_blocked")
    is_majority_blocked = F.when(
        n_labelled >= settings.min_support, 2 * n_blocked > n_labelled
    )
    branches = branches.filter(F.col("n_urls") >= settings.min_support)
    branches = materialize(
        branches.withColumn("leaning", is_majority_blocked), "branches"
    )

    sibling_keys = ["host", "template", "leaning"]
    sibling_groups = branches.filter(F.col("leaning").isNotNull()).groupBy(
        *sibling_keys
    )
    pooled_rates = sibling_groups.agg(
        F.try_divide(F.sum(n_blocked), F.sum(n_labelled)).alias("rate")
    )
    rate = F.col("rate")
    tolerance = settings.max_z * F.sqrt(n_labelled * rate * (1 - rate))
    within_tolerance = F.abs(n_blocked - n_labelled * rate) <= tolerance
    compared = lookup_join(branches, pooled_rates, sibling_keys).withColumn(
        "alike", within_tolerance
    )
    compared = materialize(compared, "siblings")

    segment_range = F.format_string("{%s..%s}", F.min("segment"), F.max("segment"))
    merge_groups = compared.filter("alike").groupBy(*sibling_keys, "alike")
    merged_names = merge_groups.agg(
        F.when(F.count("*") > 1, segment_range).alias("merger")
    )
    name = F.coalesce("merger", "segment").alias("name")
    named_branches = lookup_join(compared, merged_names, [*sibling_keys, "alike"])
    return named_branches.select("host", "template", "segment", name)


def _with_purity(path_counts: DataFrame, settings: TemplateTreeConfig) -> DataFrame:
    smoothed_blocked = (
        F.sum("n_blocked") + settings.prior_purity * settings.prior_labels
    )
    purity = F.try_divide(smoothed_blocked, F.sum("n_labelled") + settings.prior_labels)
    templates = path_counts.groupBy("host", "template").agg(purity.alias("purity"))
    return lookup_join(
        path_counts.select("host", "shape", "template"), templates, ["host", "template"]
    )
