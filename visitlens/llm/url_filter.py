"""Judge urls by rules and, where none fits, by templates of their paths.

The paths of each host form a tree. A segment value with no more urls than
chance gives one of its many siblings is variable and becomes a wildcard, so ``/en/15700.html`` and
``/en/93`` share the template ``/en/*``. Urls that a rule decides label their
templates. Sibling branches whose labels don't differ significantly are merged;
a template is then rejected if the smoothed share of allowed urls is too low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.stored import stored

#: Host and path prefixes with their verdicts.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Path segments that every template covers. Further ones follow while they have
#: enough urls for branches of their own.
DEPTH = 3
#: Urls that make a segment value a branch of its own, per doubling of the number
#: of different siblings: the highest of many chance counts grows with its logarithm.
MIN_URLS = 5
#: Standard errors between a branch and its siblings that keep it separate.
DIFFERENT = 2.0
#: Weight, in urls, of the wider estimate that smooths a share.
SMOOTHING = 10.0
MIN_PURITY = 0.5


def url_parts(url: str) -> tuple[Column, Column]:
    """Host in lower case and path, without query and fragment.

    Both are empty for a null and for a url without ``://``.
    """
    rest = F.when(F.contains(F.col(url), F.lit("://")), F.substring(F.col(url), F.locate("://", F.col(url)) + F.lit(3), F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits columns ``host`` and ``path``, or null.

    A rule fits its host and all subdomains if the path starts with its own.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))
        found.append(F.when(fits & F.startswith(F.col("path"), F.lit(slash + path)), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def _with_templates(urls: DataFrame, depth: int) -> DataFrame:
    """Add ``template`` and ``parent``: the path with variable segments as wildcards.

    From ``depth`` on, a path goes on only below branches of their own whose
    paths differ; it ends with the first variable segment.
    """
    rows = urls.withColumns({"segments": F.split(F.substring("path", 2, 1 << 30), "/", -1), "template": F.lit(""), "parent": F.lit(""), "open": F.lit(True)})
    level = 0
    while level < depth or not rows.where("open").isEmpty():
        rows = rows.withColumn("segment", F.when(F.col("open"), F.get("segments", F.lit(level))))
        branch = ["host", "template", "segment"]
        values = rows.where("segment is not null").groupBy(*branch).agg(F.count(F.lit(1)).alias("n"), (F.min("path") != F.max("path")).alias("differ"))
        whole = values.groupBy("host", "template").agg(F.count(F.lit(1)).alias("n_values"))
        # The first condition is implied by the last. It keeps the many rare values of a large host from meeting.
        fixed = values.where((F.col("n") >= MIN_URLS) & (F.lit(level < depth) | F.col("differ")))
        fixed = fixed.join(whole, ["host", "template"]).where(F.col("n") >= MIN_URLS * F.log2(F.col("n_values") + 1))
        rows = rows.join(fixed.select(*branch, F.lit(True).alias("fixed")), branch, "left").withColumns({
            "parent": F.when(F.col("segment").isNull(), F.col("parent")).otherwise(F.col("template")),
            "template": F.concat("template", F.when(F.col("segment").isNull(), "").when(F.col("fixed"), F.concat(F.lit("/"), "segment")).otherwise("/*")),
            "open": F.col("segment").isNotNull() & (F.lit(level + 1 < depth) | F.coalesce("fixed", F.lit(False))),
        }).drop("fixed", "segment")
        # Every level reads the rows three times; written once, the plan stays small.
        rows = stored(rows)
        level += 1
    return rows.drop("segments", "open")


def _share(good: Column, n: Column, prior: Column) -> Column:
    return (good + SMOOTHING * prior) / (n + SMOOTHING)


def template_purity(urls: DataFrame) -> DataFrame:
    """Smoothed share of allowed urls per (host, template).

    ``urls`` has one row per url: host, template, parent and ``allowed``, null
    if unknown. A branch that differs from its siblings keeps its own counts,
    others pool theirs. Counts are smoothed towards the same template on all
    hosts, and those towards the share among all labelled urls.
    """
    own = urls.groupBy("host", "parent", "template").agg(F.count("allowed").alias("n"), F.coalesce(F.sum(F.col("allowed").cast("long")), F.lit(0)).alias("good"))
    overall = own.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = F.lit(0.5 if overall is None else float(overall))
    siblings = own.groupBy("host", "parent").agg(F.sum("n").alias("n_all"), F.sum("good").alias("good_all"))
    rate = F.col("good_all") / F.greatest("n_all", F.lit(1))
    error = F.sqrt(F.greatest(rate * (1 - rate), F.lit(0.01)) / F.greatest("n", F.lit(1)))
    judged = own.join(siblings, ["host", "parent"]).withColumn("apart", (F.col("n") > 0) & (F.abs(F.col("good") / F.greatest("n", F.lit(1)) - rate) > DIFFERENT * error))
    pooled = judged.where("not apart").groupBy("host", "parent").agg(F.sum("n").alias("n_pool"), F.sum("good").alias("good_pool"))
    wide = own.groupBy("template").agg(F.sum("n").alias("n_wide"), F.sum("good").alias("good_wide"))
    joined = judged.join(pooled, ["host", "parent"], "left").join(wide, "template")
    prior = _share(F.col("good_wide"), F.col("n_wide"), overall)
    n, good = (F.when(F.col("apart"), F.col(c)).otherwise(F.col(f"{c}_pool")) for c in ("n", "good"))
    return joined.select("host", "parent", "template", _share(good, n, prior).alias("purity"))


def judge_urls(pages: DataFrame, page_id: str = "page_id", url: str = "url", rules: dict[str, str] | None = None, depth: int = DEPTH) -> DataFrame:
    """Return page_id, host, path, rule, verdict, template and purity of every page.

    The longest fitting rule decides; without one the template's purity does.
    Urls that can't be read have an empty host and path and share one template.
    Repeated pages are judged and counted each; other columns are ignored.
    """
    rules = RULES if rules is None else rules
    host, path = url_parts("url")
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).select("page_id", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", matching_rule(rules))
    known = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    rows = _with_templates(rows.withColumn("known", known).withColumn("allowed", F.col("known") == "allow"), depth)
    keys = ["host", "parent", "template"]
    judged = rows.join(template_purity(rows), keys)
    verdict = F.coalesce("known", F.when(F.col("purity") >= MIN_PURITY, "allow").otherwise("block"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template", "purity")


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every crawled page with the verdict on its url."""
    return judge_urls(spark.read.parquet(f"{source_dir}/pages.parquet"))
