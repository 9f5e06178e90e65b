"""Judge urls by host and path rules, and else by the path template that they follow.

Paths of a host form a tree of segments. Variable segments (numbers, long identifiers, or
one of very many siblings) become wildcards, and so do branches whose labelled pages are as good or
bad as those of their siblings. What is left are templates such as ``/en/*``, each with its
labelled pages, and a template with too small a share of good ones is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm import quality_cascade
from riskloom.session import stage

#: Segments of a path that form the tree; what follows the last one belongs to it.
DEPTH = 6
#: Siblings beyond which the rarer ones are one variable segment.
MANY_SIBLINGS = 30
#: Standard errors by which a branch must differ from its siblings to be judged on its own.
DIFFERENT = 2.0
#: Labelled pages of average quality that each template is given before its share is taken.
PRIOR_PAGES = 5.0
#: Least smoothed share of good pages of an allowed template.
LEAST_PURITY = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for null or without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and start of a path) that fits a url's host or a parent domain of it; null if none does."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def shape(path: Column) -> Column:
    """Path segments with runs of digits, and long identifiers, as wildcards; the last one keeps all that is deeper."""
    segments = F.split(F.regexp_replace(path, "^/+|/+$", ""), "/+", DEPTH)
    return F.transform(segments, lambda s: F.regexp_replace(F.regexp_replace(s, "[0-9a-fA-F-]{16,}", "*"), r"\d+", "*"))


def templates(pages: DataFrame) -> DataFrame:
    """The template and smoothed share of good pages of every (host, shape), from pages with labels (good or null)."""
    tree = stage(pages.groupBy("host", "shape").agg(
        F.count("*").alias("pages"), F.count("good").alias("labelled"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")), "url-shapes")
    overall = tree.agg((F.sum("good") + 1) / (F.sum("labelled") + 1)).first()[0] or 1.0
    depth = tree.agg(F.max(F.size("shape"))).first()[0] or 0
    tree = tree.withColumn("template", F.array().cast("array<string>"))
    for level in range(depth):
        segment = F.get("shape", F.lit(level))
        branch = tree.withColumn("segment", segment).groupBy("host", "template", "segment").agg(
            *(F.sum(c).alias(c) for c in ("pages", "labelled", "good")))
        parent = branch.groupBy("host", "template").agg(
            F.count("*").alias("siblings"), *(F.sum(c).alias("all_" + c) for c in ("pages", "labelled", "good")))
        variable = (F.col("siblings") > MANY_SIBLINGS) & (F.col("pages") * MANY_SIBLINGS < F.col("all_pages"))
        others, other_good = F.col("all_labelled") - F.col("labelled"), F.col("all_good") - F.col("good")
        rate = (F.col("all_good") + 1) / (F.col("all_labelled") + 2)
        error = F.sqrt(rate * (1 - rate) * (1 / F.greatest("labelled", F.lit(1)) + 1 / F.greatest(others, F.lit(1))))
        gap = F.abs(F.col("good") / F.greatest("labelled", F.lit(1)) - other_good / F.greatest(others, F.lit(1)))
        similar = (F.col("labelled") == 0) | (others == 0) | (gap < DIFFERENT * error)
        named = stage(branch.join(parent, ["host", "template"]).select(
            "host", "template", "segment", F.when(variable | similar, "*").otherwise(F.col("segment")).alias("name")), "url-branches")
        tree = stage(tree.withColumn("segment", segment).alias("t").join(named.alias("n"), (
            F.col("t.host") == F.col("n.host")) & (F.col("t.template") == F.col("n.template")) & F.col("t.segment").eqNullSafe(F.col("n.segment")))
            .select("t.host", "shape", "pages", "labelled", "good", F.when(
                F.col("t.segment").isNull(), F.col("t.template")).otherwise(F.concat("t.template", F.array("name"))).alias("template")), "url-tree")
    purity = tree.groupBy("host", "template").agg(
        ((F.sum("good") + PRIOR_PAGES * overall) / (F.sum("labelled") + PRIOR_PAGES)).alias("purity"))
    return tree.join(purity, ["host", "template"]).select("host", "shape", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity")


def page_text(html: Column) -> Column:
    """The text of a page, without its scripts, styles, menus and comments; ends of blocks are line ends."""
    shown = F.regexp_replace(html, r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->", " ")
    lines = F.regexp_replace(shown, r"(?i)</?(?:p|br|div|li|ul|ol|h[1-6]|tr|table|title|article|section)\b[^>]*>", "\n")
    return F.regexp_replace(lines, "<[^>]*>", " ")


def quality_labels(pages: DataFrame) -> DataFrame:
    """page_id and good (1 if the page's text passes all quality rules, else 0) of every page whose html is known."""
    texts = pages.where("html IS NOT NULL").select("page_id", page_text(F.col("html").cast("string")).alias("text"))
    return quality_cascade.judge(texts).select("page_id", F.col("kept").cast("int").alias("good"))


def judge(pages: DataFrame, labels: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Verdict (allow or block) for every page's url, with host, path, rule, template and purity.

    pages: page_id and url. labels: page_id and good (1 or 0) for some pages. rules: action by
    host and start of a path, such as ``{"example.com/en/": "block"}``; where none fits, the url's template
    decides. Urls that are null or have no ``://`` have an empty host and path and share one template.
    Repeated rows are judged alike and each counts; a page labelled more than once is good if all labels are.
    An empty table gives no rows. Only counts per host and path shape are joined with the pages.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("shape", shape(F.col("path")))
    good = labels.groupBy("page_id").agg(F.min("good").alias("good"))
    known = templates(parsed.join(good, "page_id", "left"))
    actions = F.create_map(*(F.lit(x) for rule in rules.items() for x in rule))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_template = F.when(F.col("purity") < LEAST_PURITY, "block").otherwise("allow")
    return (parsed.join(known, ["host", "shape"]).withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(F.try_element_at(actions, "rule"), by_template))
            .select("page_id", "host", "path", "rule", "verdict", "template", "purity"))
