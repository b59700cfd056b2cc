"""URL filter: rules for hosts and paths, and a model for the URLs that no rule covers.

The model is a set of gradient-boosted trees on measures of the URL's text and on the runs of four
characters in its host, fitted on labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlytics.llm.common import stored

#: Rules as (verdict, host, path).
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
#: Words that name unwanted sites in a host; they label the URLs the model learns from.
UNWANTED = ("ads", "adult", "bets", "casino", "pills", "porn", "spam", "track", "win")
#: Labelled URLs the model is fitted on, those with the lowest hash.
LABELLED = 10_000
TREES, DEPTH = 20, 5
#: Vowels and consonants, and the same moved on by one: makes new words from given ones.
OTHER_LETTERS = ("aeioubcdfghjklmnpqrstvwxyz", "eiouacdfghjklmnpqrstvwxyzb")
#: Features that the character runs of a host are hashed to.
RUNS = 2048
FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "labels", "suffix_blocked", "suffix_urls"]


def host_of(url: Column) -> Column:
    """After the first :// up to a slash, question mark, hash or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """After the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as struct<rule, verdict>, or null. A rule fits its host and all
    subdomains when the path starts with the rule's."""
    longest = sorted(rules, key=lambda rule: -len(rule[1] + rule[2]))
    fits = [((host == name) | host.endswith("." + name)) & path.startswith(start) for _, name, start in longest]
    found = [F.when(fit, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))) for fit, (verdict, name, start) in zip(fits, longest, strict=True)]
    return F.coalesce(*found)


def weak_labels(urls: DataFrame) -> DataFrame:
    """`url, blocked`: 1 where a part of the host, between dots and hyphens, is an unwanted word.

    Few hosts hold such a word, and those that do have more in common, hyphens for one. So each URL
    comes again in two made-up forms that leave the word as the only difference: with an unwanted word
    beside or in place of a part of its host, and with a harmless one, made from that part with other
    letters.
    """
    url = F.col("url")
    parts = F.split(host_of(url), "[.-]")
    labelled = urls.select("url", F.arrays_overlap(parts, F.array(*map(F.lit, UNWANTED))).cast("double").alias("blocked"))

    split = r"(?s)^(.*?://)([^/?#]*)(.*)$"
    before, host, after = (F.regexp_extract(url, split, i) for i in (1, 2, 3))
    parts = F.split(F.regexp_replace(host, r"\.[^.]*$", ""), "[.-]")
    name = F.element_at(parts, (F.pmod(F.xxhash64("url", F.lit("part")), F.size(parts)) + 1).cast("int"))
    word = F.element_at(F.array(*map(F.lit, UNWANTED)), (F.pmod(F.xxhash64("url"), F.lit(len(UNWANTED))) + 1).cast("int"))
    clean = labelled.where("blocked = 0").select("url", before.alias("before"), host.alias("host"), after.alias("after"), name.alias("name"), word.alias("word"))

    def forms(word: Column) -> list[Column]:
        """Short unwanted words occur inside harmless ones, so only longer ones are joined to others; the
        harmless form of a URL is built like its unwanted one."""
        glue = F.when(F.length("word") > 4, "").otherwise("-")
        return [word, F.concat_ws("-", word, "name"), F.concat_ws("-", "name", word), F.concat(word, glue, "name"), F.concat("name", glue, word)]

    def made_up(word: Column, blocked: float) -> Column:
        every = F.array(*forms(word))
        form = F.element_at(every, (F.pmod(F.xxhash64("url", F.lit("form")), F.size(every)) + 1).cast("int"))
        return F.struct(F.concat("before", F.replace("host", "name", form), "after").alias("url"), F.lit(blocked).alias("blocked"))

    pairs = F.array(made_up(F.col("word"), 1.0), made_up(F.translate("name", *OTHER_LETTERS), 0.0))
    return labelled.union(clean.where("name != ''").select(F.inline(pairs)))


def _measures(rows: DataFrame) -> DataFrame:
    """Adds the measures of `url` that need nothing but the URL, and `suffix`, its host's last part."""
    host, path = F.col("host"), F.col("path")
    letters = F.filter(F.split("host", ""), lambda x: x != "")
    shares = F.transform(F.array_distinct("letters"), lambda x: (F.length("host") - F.length(F.replace("host", x, F.lit("")))) / F.length("host"))
    rows = rows.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url"))).withColumn("letters", letters)
    return rows.withColumns(
        {
            "length": F.length("url").cast("double"),
            "host_length": F.length(host).cast("double"),
            "depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
            "digits": F.regexp_count("url", F.lit("[0-9]")) / F.greatest(F.length("url"), F.lit(1)),
            "entropy": F.aggregate(shares, F.lit(0.0), lambda total, share: total - share * F.log2(share)),
            "parameters": F.regexp_count("url", F.lit("[?&][^=&#]+=")).cast("double"),
            "labels": F.size(F.split("host", r"\.")).cast("double"),
            "suffix": F.substring_index("host", ".", -1),
            # runs within a part of the host, whose ends count as characters
            "runs": F.regexp_extract_all(F.concat(F.lit("^"), F.regexp_replace(host, "[.-]", r"\$^"), F.lit("$")), F.lit(r"(?s)(?=([^$][^$^]{2}[^^]))"), 1),
        }
    ).drop("letters")


@dataclass
class UrlModel:
    """Fitted trees, with the share of blocked URLs in all labels and per suffix."""

    trees: PipelineModel
    suffixes: DataFrame
    blocked: float

    def probability(self, rows: DataFrame) -> DataFrame:
        """`rows` with `p_blocked` for their url."""
        found = self.trees.transform(_with_suffixes(_measures(rows), self.suffixes, self.blocked))
        return found.select(*rows.columns, vector_to_array("probability")[1].alias("p_blocked"))


def fit_url_model(labelled: DataFrame) -> UrlModel | None:
    """Trees fitted on `labelled` (url, blocked 0 or 1). None when the labels don't show both classes."""
    sample = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").orderBy(F.xxhash64("url"), "url").limit(LABELLED)
    rows = stored(_measures(sample).coalesce(1), "labelled-urls")
    blocked = rows.agg(F.avg("blocked")).first()[0]
    if not blocked or blocked == 1:
        return None
    share = (F.sum("blocked") + 10 * blocked) / (F.count("*") + 10)
    suffixes = rows.groupBy("suffix").agg(share.alias("suffix_blocked"), F.log1p(F.count("*")).alias("suffix_urls"))
    suffixes = stored(suffixes.coalesce(1), "url-suffixes")
    weight = F.when(F.col("blocked") == 1, 0.5 / blocked).otherwise(0.5 / (1 - blocked))
    hashed = HashingTF(inputCol="runs", outputCol="run_features", numFeatures=RUNS, binary=True)
    gather = PipelineModel([hashed, VectorAssembler(inputCols=[*FEATURES, "run_features"], outputCol="features")])
    trees = GBTClassifier(labelCol="blocked", weightCol="weight", maxIter=TREES, maxDepth=DEPTH, seed=1)
    fitted = trees.fit(gather.transform(_with_suffixes(rows, suffixes, blocked).withColumn("weight", weight)))
    return UrlModel(PipelineModel([gather, fitted]), suffixes, blocked)


def _with_suffixes(rows: DataFrame, suffixes: DataFrame, usual: float) -> DataFrame:
    """Suffix statistics come from the bounded sample, so there are no more of them than it has URLs."""
    rows = rows.join(F.broadcast(suffixes), "suffix", "left")
    return rows.fillna({"suffix_blocked": usual, "suffix_urls": 0.0})


def judge_urls(pages: DataFrame, labelled: DataFrame, rules=RULES) -> DataFrame:
    """`page_id, host, path, rule, verdict, p_blocked` for each row of `pages` (page_id, url).

    The longest fitting rule decides; without one the model does, from one half on. A URL that is null
    or has no :// has an empty host and path. Without usable labels, what no rule blocks is allowed.
    """
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    model = fit_url_model(labelled)
    rows = model.probability(rows) if model else rows.withColumn("p_blocked", F.lit(0.0))
    rows = rows.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("p_blocked") >= 0.5, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", learned).alias("verdict"), "p_blocked")
