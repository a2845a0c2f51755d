"""Which pages to leave out, judged by their URLs alone.

Rules for hosts and sections come first. Their verdicts label the pages that they fit, and a tree of
path templates carries the labels over to pages that no rule fits. Each host has a tree of its own,
whose branches are path segments:

1. Variable parts of segments, such as numbers and long hexadecimal ids, become `#`.
2. A branch that differs from its siblings by no more than chance is merged with them into `*`. What
   is compared is how its paths go on and how they are labelled (chi-squared test). So the pages of a
   blog share one template, while a section that a rule singles out stays apart from its siblings.
3. A template is rejected if enough of its labelled pages are blocked: the share is smoothed, so one
   or two labels decide nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.sources.sinks import materialize

# Branches stay apart if chance alone makes siblings differ as much in one of a thousand cases.
CHANCE_DEVIATIONS = 3.09
# Added to every template: so many labelled pages, half of them blocked.
SMOOTHING_PAGES = 2
LEAST_PURITY = 0.8

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_VARIABLE = r"(?i)\b(?=[a-f-]*[0-9])[0-9a-f-]{8,}\b|[0-9]+"
_NODE = ["host", "depth", "above"]


@dataclass(frozen=True)
class Rule:
    """Allow or block the pages of a host and all its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @staticmethod
    def of(verdict: str, place: str) -> Rule:
        """A rule for a place such as `example.com/news/`."""
        host, slash, rest = place.partition("/")
        return Rule(verdict, host.lower(), slash + rest)

    @property
    def place(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path, of a URL; both empty without `://`."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), _UPPER, _UPPER.lower()), part(2)


def with_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `rule` and `verdict` of the longest rule that fits a page's host and path, else NULL. Of
    rules as long as each other the one with the longer host wins, then the one that blocks."""
    ordered = sorted(rules, key=lambda r: (len(r.place), len(r.host), r.verdict == "block"), reverse=True)
    first = lambda value: F.coalesce(*(F.when(r.fits(F.col("host"), F.col("path")), value(r)) for r in ordered), F.lit(None).cast("string"))
    return pages.withColumns({"rule": first(lambda r: r.place), "verdict": first(lambda r: r.verdict)})


def critical_value(freedom: Column) -> Column:
    """Chi-squared value that chance exceeds as rarely as a normal one exceeds CHANCE_DEVIATIONS
    (the cube-root approximation)."""
    spread = F.lit(2.0) / (9 * freedom)
    return freedom * F.pow(1 - spread + CHANCE_DEVIATIONS * F.sqrt(spread), 3)


def distinct_branches(paths: DataFrame) -> DataFrame:
    """Branches that differ from their siblings: host, depth, above, segment.

    `paths` has host, segments, blocked, allowed and n (pages of the path). `above` is the hash of the
    segments before the branch.
    """
    onward = F.try_element_at("segments", F.col("depth") + 2)
    continues = F.when(onward.isNull(), "end").when(onward == "", "slash").when(onward.contains("#"), "variable").otherwise("word")
    label = F.when(F.col("blocked") > 0, "blocked").when(F.col("allowed") > 0, "allowed").otherwise("none")
    counts = (
        _branches(paths).withColumn("kind", F.concat_ws(" ", continues, label))
        .groupBy(*_NODE, "segment", "kind").agg(F.sum("n").alias("n"))
    )
    kinds = counts.groupBy(*_NODE, "kind").agg(F.sum("n").alias("of_kind"))
    siblings = kinds.groupBy(*_NODE).agg(F.sum("of_kind").alias("total"), (F.count(F.lit(1)) - 1).alias("freedom"))
    branches = (
        counts.join(kinds, [*_NODE, "kind"])
        .groupBy(*_NODE, "segment").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n") / F.col("of_kind")).alias("squares"))
        .join(siblings.where("freedom > 0"), _NODE)
        .where("n < total")
    )
    # Sum over kinds of (found - expected)**2 / expected, for the branch and for the rest of its siblings.
    difference = (F.col("squares") * F.col("total") / F.col("n") - F.col("n")) * F.col("total") / (F.col("total") - F.col("n"))
    return branches.where(difference > critical_value(F.col("freedom"))).select(*_NODE, "segment")


def _branches(paths: DataFrame) -> DataFrame:
    """One row for every segment of every path, with its depth and the hash of the segments above."""
    rows = paths.select("*", F.posexplode("segments").alias("depth", "segment"))
    return rows.withColumn("above", F.xxhash64(F.slice("segments", F.lit(1), F.col("depth"))))


def path_templates(paths: DataFrame) -> DataFrame:
    """host, segments and the `template` of every path, with `*` for segments merged with their siblings."""
    apart = distinct_branches(paths).withColumn("apart", F.lit(True))
    segments = _branches(paths.select("host", "segments")).join(apart, [*_NODE, "segment"], "left")
    shown = F.when(F.col("apart") | F.col("segment").isin("", "#"), F.col("segment")).otherwise("*")
    ordered = F.array_sort(F.collect_list(F.struct("depth", shown.alias("shown"))))
    return segments.groupBy("host", "segments").agg(F.concat_ws("/", F.transform(ordered, lambda s: s["shown"])).alias("template"))


def rejected_paths(paths: DataFrame) -> DataFrame:
    """host and segments of all paths whose template's smoothed share of blocked pages reaches LEAST_PURITY."""
    of_path = paths.join(path_templates(paths), ["host", "segments"])
    purity = (F.sum("blocked") + SMOOTHING_PAGES / 2) / (F.sum("blocked") + F.sum("allowed") + SMOOTHING_PAGES)
    rejected = of_path.groupBy("host", "template").agg(purity.alias("purity")).where(F.col("purity") >= LEAST_PURITY)
    return of_path.where("blocked + allowed < n").join(rejected, ["host", "template"]).select("host", "segments").distinct()


def judged_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add host, path, rule and verdict (`allow` or `block`) to pages by their `url`.

    The longest fitting rule decides; without one, the page is blocked if its path template is
    rejected. URLs that are NULL or lack `://` have an empty host and path and are allowed. Repeated
    rows get equal verdicts. Columns with the names of added ones are replaced.
    """
    host, path = url_parts(F.col("url"))
    others = pages.drop("host", "path", "rule", "verdict")
    ruled = with_rule(others.withColumns({"host": host, "path": path}), rules)
    ruled = ruled.withColumn("_segments", F.split(F.regexp_replace(F.substring("path", 2, 1 << 30), _VARIABLE, "#"), "/"))
    labels = {"blocked": F.count_if(F.col("verdict") == "block"), "allowed": F.count_if(F.col("verdict") == "allow"), "n": F.count(F.lit(1))}
    paths = ruled.groupBy("host", F.col("_segments").alias("segments")).agg(*(count.alias(name) for name, count in labels.items()))
    rejected = rejected_paths(materialize(paths, "url-paths")).select("host", F.col("segments").alias("_segments"), F.lit(True).alias("_rejected"))
    verdict = F.coalesce("verdict", F.when(F.col("_rejected"), "block").otherwise("allow"))
    judged = ruled.join(rejected, ["host", "_segments"], "left").withColumn("verdict", verdict)
    return judged.select(*others.columns, "host", "path", "rule", "verdict")
