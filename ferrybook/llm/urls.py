"""URL filtering with explicit rules and a path template tree that propagates labels to similar URLs.

Uses only built-in Spark functions. The tree is built iteratively from one row per host and path shape. Each iteration
advances to the next branch point, aggregating and joining only the shapes with segments remaining. This supports
paths of any depth, and no task has to hold all URLs or all branches of a host.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrybook.operators.fields import union_by_name
from ferrybook.operators.joins import attach, broadcast_if_small
from ferrybook.session import configure, materialize, materialize_with_metrics

# (regex, wildcard) pairs for inherently variable parts of a path: UUIDs, hex ids and numbers.
_WILDCARD_PATTERNS = (
    (
        r"\b\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\b|\b\p{XDigit}{16,}\b",
        "{id}",
    ),
    (r"\b\d+\b", "{n}"),
)
_PARENT_KEYS = ("host", "template")
_COUNT_COLUMNS = ("urls", "labelled", "bad")
_RATE_BINS = 20
_RARE_BIN = -1


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Thresholds for generalizing paths into templates and classifying them."""

    # Siblings with fewer than ``min_urls`` URLs each collapse to ``*`` if there are at least ``min_variants`` of them.
    min_urls: int = 5
    min_variants: int = 8
    # Siblings with at least ``min_labels`` labels each are merged unless the z-score of the difference in their
    # bad-label rates exceeds ``max_z``.
    min_labels: int = 5
    max_z: float = 1.96
    # Purity is a template's bad-label rate after adding ``smoothing`` pseudo-counts, half of them bad.
    smoothing: float = 2.0
    min_purity: float = 0.8

    def __post_init__(self) -> None:
        if self.min_variants < 2:
            raise ValueError("A wildcard must stand for at least two segments")


def parse_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path. Both are empty if the URL is null or has no ``://``."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def find_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule, or null. Ties go to the first rule listed."""
    match = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    for rule in sorted(rules, key=lambda rule: -len(rule.name)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        match = match.when(
            is_match,
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
    return match


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    is_bad: Column | None = None,
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify each row's ``url`` by its matching rule, falling back to its path template.

    URLs that match a rule are labelled with its verdict. The rest are labelled by ``is_bad``, where null means unknown.
    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and the template's ``purity``, one row
    per input row. Duplicate rows are counted individually. A null or malformed URL has an empty host and path.
    Unlabelled templates are allowed. Other input columns are used only by ``is_bad``. Empty input gives empty output.
    """
    configure(pages.sparkSession)
    host, path = parse_url(F.col("url"))
    label = F.lit(None).cast("boolean") if is_bad is None else is_bad
    parsed_df = pages.select(
        "page_id", host.alias("host"), path.alias("path"), label.alias("is_bad")
    )
    host, path = F.col("host"), F.col("path")
    urls = parsed_df.withColumns(
        {"rule": find_matching_rule(host, path, rules), "shape": _path_shape(path)}
    )
    label = F.coalesce(F.col("rule.verdict") == "block", "is_bad")
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*"), F.count(label), F.count_if(label)
    )
    templates, _ = broadcast_if_small(
        materialize(
            _build_templates(shapes.toDF("host", "shape", *_COUNT_COLUMNS), config)
        )
    )

    template_verdict = F.when(
        (F.col("labelled") > 0) & (F.col("purity") >= config.min_purity), "block"
    ).otherwise("allow")
    verdict_cols = [
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", template_verdict).alias("verdict"),
    ]
    return attach(urls, templates, ["host", "shape"]).select(
        "page_id", "host", "path", *verdict_cols, "template", "purity"
    )


def _path_shape(path: Column) -> Column:
    """Split a path into segments, replacing numbers and ids with wildcards."""
    for pattern, wildcard in _WILDCARD_PATTERNS:
        path = F.regexp_replace(path, pattern, wildcard)
    return F.array_remove(F.split(path, "/"), "")


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _build_templates(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Map each host and shape to its ``template``, with the template's label count and purity."""
    active_df = shapes.withColumns({"template": F.lit(""), "rest": F.col("shape")})
    completed_dfs = []
    while True:
        active_df, metrics = materialize_with_metrics(
            active_df, unfinished=F.count_if(F.size("rest") > 0)
        )
        completed_dfs.append(active_df.where(F.size("rest") == 0).drop("rest"))
        if not metrics["unfinished"]:
            break
        frontier_df = materialize(
            _advance_to_next_fork(active_df.where(F.size("rest") > 0))
        ).withColumn("segment", F.get("rest", 0))
        nodes = (
            frontier_df.dropna(subset="segment")
            .groupBy(*_PARENT_KEYS, "segment")
            .agg(*_sum_counts())
        )
        branched_df = attach(
            frontier_df, _assign_branches(nodes, config), [*_PARENT_KEYS, "segment"]
        )
        active_df = _extend_template(branched_df, F.col("branch"), F.lit(1))

    shapes = union_by_name(completed_dfs).replace("", "/", "template")
    purity = F.try_divide(
        F.col("bad") + config.smoothing / 2, F.col("labelled") + config.smoothing
    ).alias("purity")
    stats_df = (
        shapes.groupBy("host", "template")
        .agg(*_sum_counts())
        .select("host", "template", "labelled", purity)
    )
    return attach(shapes.drop(*_COUNT_COLUMNS), stats_df, ["host", "template"])


def _advance_to_next_fork(shapes: DataFrame) -> DataFrame:
    """Extend each template by the common prefix of its remaining paths. Segments without siblings stay unchanged."""
    longest_df = shapes.groupBy(*_PARENT_KEYS).agg(
        F.max_by("rest", F.size("rest")).alias("longest")
    )
    mismatches = F.transform(
        "rest", lambda segment, index: segment != F.get("longest", index)
    )
    prefix_length = F.min(
        F.nullif(F.array_position(mismatches, True), F.lit(0)).cast("int") - 1
    )
    prefix_df = (
        attach(shapes, longest_df, _PARENT_KEYS)
        .groupBy(*_PARENT_KEYS)
        .agg(prefix_length.alias("agreed"))
    )
    num_segments = F.coalesce("agreed", F.size("rest"))
    return _extend_template(
        attach(shapes, prefix_df, _PARENT_KEYS),
        F.slice("rest", 1, num_segments),
        num_segments,
    )


def _extend_template(
    shapes: DataFrame, segments: Column, num_segments: Column
) -> DataFrame:
    template = F.concat_ws("/", "template", segments)
    remaining = F.slice("rest", num_segments + 1, F.size("rest"))
    return shapes.select(
        "host",
        "shape",
        *_COUNT_COLUMNS,
        template.alias("template"),
        remaining.alias("rest"),
    )


def _assign_branches(nodes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Assign each child segment a ``branch``: ``*``, a merged branch such as ``{de,...}``, or the segment itself.

    Siblings are first binned by bad-label rate, which bounds the state per parent regardless of fan-out.
    Each bin is then assigned to the statistically indistinguishable bin with the most labels.
    """
    rate_bin = F.when(
        F.col("labelled") >= max(config.min_labels, 1),
        F.expr(f"bad * {_RATE_BINS} DIV labelled"),
    )
    nodes = nodes.withColumn(
        "bin", F.when(F.col("urls") < config.min_urls, _RARE_BIN).otherwise(rate_bin)
    )
    bins = nodes.dropna(subset="bin").groupBy("host", "template", "bin")
    bin_stats = bins.agg(
        *_sum_counts(), F.count("*").alias("members"), F.min("segment").alias("name")
    )
    parents = bin_stats.groupBy("host", "template").agg(
        F.collect_list(F.struct("labelled", "bin", "bad", "members", "name")).alias(
            "bins"
        )
    )

    def assign_leader(current: Column) -> Column:
        similar_bins = F.filter(
            "bins",
            lambda other: (other["bin"] != _RARE_BIN)
            & _are_rates_similar(current, other, config.max_z),
        )
        return current.withField(
            "leader",
            F.when(current["bin"] != _RARE_BIN, F.array_max(similar_bins)["bin"]),
        )

    def build_branch_entry(current: Column) -> Column:
        merged_bins = F.filter(
            "bins", lambda other: other["leader"] == current["leader"]
        )
        is_merged = (F.size(merged_bins) > 1) | (current["members"] > 1)
        wildcard = F.when(current["members"] >= config.min_variants, "*")
        merged_name = F.when(
            is_merged,
            F.concat(F.lit("{"), F.array_min(merged_bins["name"]), F.lit(",...}")),
        )
        return F.struct(
            current["bin"],
            F.when(current["bin"] == _RARE_BIN, wildcard).otherwise(merged_name),
        )

    leaders_df = parents.withColumn("bins", F.transform("bins", assign_leader))
    branch_lookup = leaders_df.select(
        "host",
        "template",
        F.map_from_entries(F.transform("bins", build_branch_entry)).alias("branch_of"),
    )
    branch = F.coalesce(F.try_element_at("branch_of", "bin"), "segment").alias("branch")
    return attach(nodes, branch_lookup, ["host", "template"]).select(
        "host", "template", "segment", branch
    )


def _are_rates_similar(left: Column, right: Column, max_z: float) -> Column:
    """Return whether a two-proportion z-test finds no significant difference between two bad-label rates."""
    sizes = [F.greatest(sample["labelled"], F.lit(1)) for sample in (left, right)]
    pooled_rate = (left["bad"] + right["bad"]) / (sizes[0] + sizes[1])
    variance = pooled_rate * (1 - pooled_rate) * (1 / sizes[0] + 1 / sizes[1])
    return F.abs(left["bad"] / sizes[0] - right["bad"] / sizes[1]) <= max_z * F.sqrt(
        variance
    )
