"""URL filter: host and path rules first, gradient-boosted trees on the look of the URL for the rest.

The trees learn from the URLs that a rule decides. All features are built-in expressions on the URL
string and the trees are Spark's own, so no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apportion.llm.tables import keep, read

# Host and path prefix, and what they decide. A host covers its subdomains; the longest match wins.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

SUFFIX_BUCKETS = 512
MAX_TRAINING_ROWS = 20_000
"""Labelled URLs that the trees are fitted on: about this many, drawn evenly. Every URL is judged."""

FEATURES = ("length", "host_length", "depth", "digit_ratio", "entropy", "n_parameters", "n_host_labels", "n_hyphens",
            "suffix_share", "suffix_block_rate")


def host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A to Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(found, upper, upper.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_match(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits a host and path, written like `net/`, and its verdict; null if none fits."""
    rule = verdict = F.lit(None).cast("string")
    for domain, prefix, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(prefix)
        rule = F.when(fits, domain + prefix).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return rule, verdict


def entropy(text: Column) -> Column:
    """Shannon entropy of a string's characters in bits; 0 for an empty one."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    letters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))


def _suffix_bucket(host: Column) -> Column:
    """Bucket of a host's last label. Hashing bounds the table of suffix statistics for any web."""
    return F.pmod(F.xxhash64(F.element_at(F.split(host, r"\."), -1)), F.lit(SUFFIX_BUCKETS)).cast("int")


def _with_features(urls: DataFrame, url: str, stats: dict[int, tuple[float, float]]) -> DataFrame:
    """Add the features in one struct column. `stats`: by suffix bucket, its share of URLs and of blocks."""
    text, h, p = F.coalesce(F.col(url), F.lit("")), F.col("_host"), F.col("_path")
    table = lambda k: F.get(F.array(*[F.lit(stats.get(b, (0.0, 0.5))[k]) for b in range(SUFFIX_BUCKETS)]), F.col("_suffix"))
    size = F.greatest(F.length(text), F.lit(1))
    values = {
        "length": F.length(text), "host_length": F.length(h), "depth": F.regexp_count(p, F.lit("/[^/]")),
        "digit_ratio": F.regexp_count(text, F.lit("[0-9]")) / size, "entropy": entropy(text),
        "n_parameters": F.regexp_count(text, F.lit("[?&][^=&#]+=")), "n_host_labels": F.size(F.split(h, r"\.")),
        "n_hyphens": F.regexp_count(h, F.lit("-")), "suffix_share": table(0), "suffix_block_rate": table(1),
    }
    return urls.withColumns({f"_{k}": F.coalesce(values[k].cast("double"), F.lit(0.0)) for k in FEATURES})


def filter_urls(urls: DataFrame, url: str = "url", key: str = "page_id", rules=RULES) -> DataFrame:
    """Judge every URL: key, host, path, rule, verdict and the trees' probability of `block`.

    A URL that a rule fits gets that rule's verdict and a null probability. The others get `block` if the
    trees find it likelier. A null or malformed URL has an empty host and path and is judged like any
    other. If the rules label fewer than two kinds of URL, there is nothing to learn: the others then get
    the one verdict seen, or `allow` if there is none. Equal URLs get equal verdicts. Columns other than
    the key and the URL are not read.
    """
    rows = urls.select(F.col(key).alias("_key"), F.col(url).alias("_url")).withColumns(
        {"_host": host(F.col("_url")), "_path": path(F.col("_url"))})
    rule, says = rule_match(F.col("_host"), F.col("_path"), rules)
    rows = rows.withColumns({"_rule": rule, "_says": says, "_suffix": _suffix_bucket(F.col("_host"))})

    # At most one row a bucket reaches the driver, whatever the number of URLs.
    blocked = F.count_if(F.col("_says") == "block")
    seen = rows.groupBy("_suffix").agg(F.count("*").alias("n"), F.count("_says").alias("labelled"), blocked.alias("blocked")).collect()
    total, labelled, n_blocked = (sum(r[k] for r in seen) for k in ("n", "labelled", "blocked"))
    judged = lambda df, verdict, p: df.select(
        F.col("_key").alias(key), F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule").alias("rule"),
        F.coalesce("_says", verdict).alias("verdict"), F.when(F.col("_says").isNull(), p).alias("block_probability"))
    if n_blocked in (0, labelled):
        one = "block" if n_blocked else "allow"
        return judged(rows, F.lit(one), F.lit(float(one == "block")))

    prior = n_blocked / labelled
    # A suffix with one kind of label would give that label away, and its other URLs would all get it. So the trees
    # learn from suffixes with both kinds, if there are any, and only these have a rate of their own.
    mixed = [r["_suffix"] for r in seen if 0 < r["blocked"] < r["labelled"]]
    stats = {r["_suffix"]: (r["n"] / total, (r["blocked"] + 10 * prior) / (r["labelled"] + 10) if r["_suffix"] in mixed else prior) for r in seen}
    if not mixed:
        stats = {b: (0.0, prior) for b in range(SUFFIX_BUCKETS)}
    ready = _with_features(rows, "_url", stats)
    vectors = VectorAssembler(inputCols=[f"_{k}" for k in FEATURES], outputCol="_features")
    n_taught = sum(r["labelled"] for r in seen if r["_suffix"] in mixed) or labelled
    taught = F.col("_says").isNotNull() & (F.col("_suffix").isin(mixed) if mixed else F.lit(True))
    sample = ready.where(taught).sample(min(1.0, MAX_TRAINING_ROWS / n_taught), seed=11)
    sample = sample.withColumn("_label", (F.col("_says") == "block").cast("double"))
    # Both verdicts weigh the same: how often the rules say either is no measure of the other URLs.
    sample = sample.withColumn("_weight", F.when(F.col("_label") == 1, 1 - prior).otherwise(prior))
    trees = GBTClassifier(featuresCol="_features", labelCol="_label", predictionCol="_block", weightCol="_weight",
                          maxIter=10, maxDepth=4, stepSize=0.3, seed=11, checkpointInterval=-1).setProbabilityCol("_p")
    model = trees.fit(keep(vectors.transform(sample).select("_features", "_label", "_weight")))  # read once per tree level
    scored = model.transform(vectors.transform(ready))
    return judged(scored, F.when(F.col("_block") == 1, "block").otherwise("allow"), vector_to_array("_p")[1])


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's URL."""
    return filter_urls(read(spark, data_dir, "pages", "page_id", "url"))
