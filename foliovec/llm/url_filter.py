"""Allow or block URLs by rules and learned path templates, using only built-in Spark expressions.

Each host's paths form a tree. Numbers and long hexadecimal ids in a segment are normalised to `{n}`
and `{id}`. At each level, a segment gets its own branch only if it is frequent and its bad-label
rate differs significantly from that of its siblings. The remaining segments collapse into `*`.
Significant segments with similar rates are merged with each other, along with their subtrees. A
template is blocked if its bad-label rate, smoothed towards the host's rate, is high.

Path depth is unlimited. After the first few levels, fitting skips to the next level with a
significant segment and replaces the skipped segments with `*`. A crawler trap thousands of
segments deep therefore costs one extra pass rather than one per segment.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliovec.scaling.joins import lookup_join
from foliovec.storage.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = "[0-9a-fA-F]{8}(?:-?[0-9a-fA-F]{4}){2}[0-9a-fA-F-]*"
_PURITY_BANDS = 5
_NODE_KEY = ["host", "template"]
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class Rule(NamedTuple):
    """An allow or block rule for the prefix `path` on `host` and its subdomains."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class PathTree:
    """A fitted path tree: `branches` by depth, and bad-label rates per template and host."""

    branches: dict[int, DataFrame]
    templates: DataFrame
    hosts: DataFrame

    def judge(
        self, pages: DataFrame, rules: Sequence[Rule] = (), block_threshold: float = 0.6
    ) -> DataFrame:
        """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `bad_share` per page.

        The longest matching rule takes precedence, with ties broken by order in `rules`. If none
        matches, a page is blocked when its template's `bad_share` is at least `block_threshold`.
        Unseen templates fall back to the host's rate. Unseen hosts get a null rate and are allowed.

        A URL that is null or lacks `://` has an empty host and path. Every row gets a verdict,
        including duplicates. Other columns are ignored, and empty input gives an empty result.
        """
        urls = _parse_urls(pages.select("page_id", "url"))
        next_depth = 0
        for depth, branches in self.branches.items():
            urls = _extend_templates(
                _append_wildcards(urls, next_depth, depth), branches, depth, ["page_id"]
            )
            next_depth = depth + 1
        urls = _append_wildcards(urls, next_depth)
        urls = lookup_join(
            urls, self.templates, _NODE_KEY, "left", spread_by=["page_id"]
        )
        urls = lookup_join(urls, self.hosts, ["host"], "left", spread_by=["page_id"])

        rule = _longest_matching_rule(rules)
        bad_rate = F.coalesce("template_share", "host_share")
        predicted_verdict = F.when(bad_rate >= block_threshold, BLOCK).otherwise(ALLOW)
        return urls.select(
            "page_id",
            "host",
            "path",
            rule["name"].alias("rule"),
            F.coalesce(rule["verdict"], predicted_verdict).alias("verdict"),
            "template",
            bad_rate.alias("bad_share"),
        )


def fit_path_tree(
    pages: DataFrame,
    min_support: int = 5,
    min_z_score: float = 3.0,
    smoothing: float = 5.0,
    named_levels: int = 6,
) -> PathTree:
    """Learn path templates from `pages` with columns `url` and `is_bad` (null if unlabelled).

    At any depth, a segment is kept rather than replaced with `*` if it has at least `min_support`
    URLs and an absolute two-proportion z-score of at least `min_z_score` against its siblings. A
    segment without siblings needs only the support, in the first `named_levels` levels and in any
    deeper level that branches elsewhere. `smoothing` is the pseudo-count given to the prior: the
    host's rate for a template, and the global rate for a host. Rows are not deduplicated.
    """
    counts = F.count("*"), F.count("is_bad"), F.count_if("is_bad")
    paths = _parse_urls(pages.select("url", "is_bad")).groupBy(*_NODE_KEY, "segments")
    paths = paths.agg(
        *(count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS, strict=True))
    )
    paths = materialize(paths, "shapes")
    max_depth, global_bad_rate = paths.agg(
        F.max(F.array_size("segments")), F.try_divide(F.sum("bad"), F.sum("labelled"))
    ).first()

    branches, next_depth = {}, 0
    while next_depth < (max_depth or 0):
        depth = next_depth
        if next_depth >= named_levels:
            if (
                depth := _find_next_branch_depth(
                    paths, next_depth, min_support, min_z_score
                )
            ) is None:
                break
            paths = _append_wildcards(paths, next_depth, depth)
        branches[depth] = _find_branches(paths, depth, min_support, min_z_score)
        paths = materialize(
            _extend_templates(paths, branches[depth], depth, ["segments"]), "shapes"
        )
        next_depth = depth + 1
    paths = _append_wildcards(paths, next_depth)

    def smooth_bad_rate(prior: Column) -> Column:
        return F.try_divide(
            F.col("bad") + smoothing * prior, F.col("labelled") + smoothing
        )

    hosts = _sum_counts(paths, ["host"]).withColumn(
        "host_share", smooth_bad_rate(F.lit(global_bad_rate or 0.0))
    )
    hosts = materialize(hosts.select("host", "host_share"), "hosts")
    templates = lookup_join(
        _sum_counts(paths, _NODE_KEY), hosts, ["host"], "inner", ["template"]
    )
    templates = templates.select(
        *_NODE_KEY, smooth_bad_rate(F.col("host_share")).alias("template_share")
    )
    return PathTree(branches, materialize(templates, "templates"), hosts)


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Replace `url` with `host`, `path`, normalised path `segments` and an empty `template`."""
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    normalised_path = F.regexp_replace(
        F.regexp_replace("path", _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    segments = F.array_remove(F.split(normalised_path, "/"), "")
    parsed = pages.withColumns(
        {"host": host, "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    return parsed.withColumns({"segments": segments, "template": F.lit("")}).drop("url")


def _sum_counts(df: DataFrame, keys: Sequence[str], prefix: str = "") -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS)
    )


def _find_frequent_children(
    segments: DataFrame, parent_keys: list[str], min_support: int, min_z_score: float
) -> DataFrame:
    """Return counts for child segments meeting `min_support`; `differs` flags significant ones."""
    children = materialize(_sum_counts(segments, [*parent_keys, "segment"]), "children")
    frequent = children.filter(F.col("urls") >= min_support)
    frequent = lookup_join(
        frequent,
        _sum_counts(children, parent_keys, "all_"),
        parent_keys,
        "inner",
        ["segment"],
    )

    n_labelled = F.col("labelled")
    n_bad = F.col("bad")
    pooled_rate = F.try_divide("all_bad", "all_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * n_labelled
        * (1 - F.try_divide("labelled", "all_labelled"))
    )
    is_significant = (
        F.abs(F.try_divide(n_bad - n_labelled * pooled_rate, F.sqrt(variance)))
        >= min_z_score
    )
    return frequent.withColumn("differs", is_significant)


def _find_next_branch_depth(
    paths: DataFrame, min_depth: int, min_support: int, min_z_score: float
) -> int | None:
    """Find the first depth >= `min_depth` with a significant segment, testing all in one pass."""
    segments = paths.select(
        *_NODE_KEY, *_COUNT_COLUMNS, F.posexplode("segments").alias("depth", "segment")
    )
    remaining = segments.filter(F.col("depth") >= min_depth)
    frequent = _find_frequent_children(
        remaining, [*_NODE_KEY, "depth"], min_support, min_z_score
    )
    return frequent.filter("differs").agg(F.min("depth")).first()[0]


def _find_branches(
    paths: DataFrame, depth: int, min_support: int, min_z_score: float
) -> DataFrame:
    """Return the `branch` name for each segment at `depth` that does not collapse into `*`."""
    segments = paths.withColumn("segment", F.get("segments", depth)).dropna(
        subset="segment"
    )
    frequent = _find_frequent_children(segments, _NODE_KEY, min_support, min_z_score)
    band = F.floor(
        _PURITY_BANDS * (F.col("bad") + 0.5) / (F.col("labelled") + 1)
    ).alias("band")
    branch_segments = frequent.filter("differs OR urls = all_urls").select(
        *_NODE_KEY, "segment", band
    )

    name_expr = F.expr(
        "min(segment) || if(count(*) > 1, '|+' || (count(*) - 1), '') AS branch"
    )
    branch_names = branch_segments.groupBy(*_NODE_KEY, "band").agg(name_expr)
    branches = lookup_join(
        branch_segments,
        branch_names,
        [*_NODE_KEY, "band"],
        "inner",
        spread_by=["segment"],
    )
    return materialize(branches.drop("band"), "branches")


def _extend_templates(
    df: DataFrame, branches: DataFrame, depth: int, spread_by: list[str]
) -> DataFrame:
    """Append the branch name or `*` to each `template` whose path has a segment at `depth`."""
    with_segment = df.withColumn("segment", F.get("segments", depth))
    joined = lookup_join(
        with_segment, branches, [*_NODE_KEY, "segment"], "left", spread_by
    )
    suffix = F.when(F.isnotnull("segment"), F.coalesce("branch", F.lit("*")))
    return joined.withColumn("template", F.concat_ws("/", "template", suffix)).select(
        df.columns
    )


def _append_wildcards(df: DataFrame, start: int, stop: int | None = None) -> DataFrame:
    """Append one `*` to `template` for each path segment in [`start`, `stop`)."""
    if start == stop:
        return df
    count = F.least(F.array_size("segments"), F.lit(stop).cast("int")) - start
    return df.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), count)))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return a (`name`, `verdict`) struct column for the longest matching rule, null if none."""
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    cases = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        cases.append(
            F.when(is_match, F.struct(name.alias("name"), verdict.alias("verdict")))
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))
