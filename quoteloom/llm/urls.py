"""Allow or block web pages by their addresses.

Rules decide where one fits. The other addresses go by a naive Bayes model of
their words. It starts from words of unwanted topics and learns from the hosts
that use them which other words give such hosts away. Host names run words
together, so each is first split into the likeliest words, by how often pages
use them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.plans.storage import written

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
WORD_SHARE = 1e-5  # of all words that a word needs to be known: 100,000 words at most
LONGEST_WORD = 24
# Words of gambling, adult, pill, advertising and piracy sites.
TOPICS = (
    "ads", "adult", "adware", "bets", "betting", "casino", "clickbait", "doorway", "escort", "gambling", "hentai", "jackpot", "lottery", "malware",
    "nude", "phishing", "pills", "poker", "porn", "roulette", "slots", "spam", "torrent", "viagra", "warez", "xxx",
)
TOPIC_HOSTS = 100  # unwanted hosts that a topic word counts as seen in before any page is read
CERTAINTY = 0.95  # that an address is unwanted before it is blocked
FEATURES = 1 << 18
KEPT = 100_000  # split names that a worker remembers


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host: after the first ``://``, A-Z in small letters; path: from there to ``?``, ``#`` or the end."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits columns host and path: the host itself or a subdomain, and the path's start."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, path = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + path)
        found = F.when(fits, rule).otherwise(found)
    return found


def word_costs(pages: DataFrame, share: float = WORD_SHARE) -> dict[str, float]:
    """Negative log probabilities of the words that are at least ``share`` of all in the pages, markup included."""
    words = pages.select(F.explode(F.split(F.lower("html"), r"[^\p{L}]+")).alias("word")).where(F.length("word").between(1, LONGEST_WORD))
    counts = written(pages.sparkSession, words.groupBy("word").agg(F.count("*").alias("n")), "url_words")
    total = counts.agg(F.sum("n")).first()[0] or 1
    return {r.word: math.log(total / r.n) for r in counts.where(F.col("n") >= total * share).collect()}


def split_name(name: str, costs: dict[str, float]) -> list[str]:
    """The likeliest words that make up ``name``; an unknown letter costs more than any word."""
    unknown = math.log(1 / WORD_SHARE) + 3
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + costs.get(name[start:end], unknown * (end - start)), start) for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def with_tokens(urls: DataFrame, costs: dict[str, float]) -> DataFrame:
    """Adds the words of host and path; a number counts by its digits."""
    shipped = urls.sparkSession.sparkContext.broadcast(costs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[str]] = {}

        def split(name: str) -> list[str]:
            if name not in known:
                if len(known) > KEPT:
                    known.clear()
                known[name] = [name] if name.isdigit() else split_name(name, shipped.value)
            return known[name]

        for batch in batches:
            tokens = []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                names = [("h:", x) for x in re.findall(r"[^\W\d_]+|\d+", host)] + [("p:", re.sub(r"\d", "0", x)) for x in re.findall(r"[^\W\d_]+|\d+", path.lower())]
                tokens.append([kind + word for kind, name in names for word in split(name)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.list_(pa.string()))], names=[*batch.schema.names, "tokens"])

    return urls.mapInArrow(run, urls.withColumn("tokens", F.array().cast("array<string>")).schema)


def has_topic_word(topics: Sequence[str]) -> Column:
    """Whether a word of the host is one of ``topics``."""
    return F.arrays_overlap("tokens", F.array(*(F.lit(f"h:{word}") for word in topics)))


def hashed(rows: DataFrame) -> DataFrame:
    """Adds the tokens as a vector; a repeated token counts once."""
    return HashingTF(inputCol="tokens", outputCol="features", numFeatures=FEATURES, binary=True).transform(rows)


def word_model(urls: DataFrame, topics: Sequence[str], certainty: float) -> NaiveBayesModel | None:
    """A model of the tokens of unwanted hosts, those named by a topic word, against all others; None if either kind is missing.

    A host counts once for each of its tokens, however many pages it has, so
    one large site can't make its own name a sign of unwanted ones.
    """
    spark = urls.sparkSession
    seen = urls.select("host", has_topic_word(topics).alias("unwanted"), F.explode("tokens").alias("token")).distinct()
    counts = written(spark, seen.groupBy("token", "unwanted").agg(F.count("*").alias("n")), "url_words_by_kind")
    bad, good = counts.agg(F.sum(F.when(F.col("unwanted"), F.col("n"))), F.sum(F.when(~F.col("unwanted"), F.col("n")))).first()
    if not bad or not good:
        return None
    # Both kinds weigh the same in all, so that words seen in neither favour neither.
    weight = F.col("n") * F.when(F.col("unwanted"), 1.0).otherwise(bad / good)
    known = [([f"h:{word}"], 1.0, float(TOPIC_HOSTS)) for word in topics] + [([], 0.0, float(TOPIC_HOSTS * len(topics)))]
    rows = counts.select(F.array("token").alias("tokens"), F.col("unwanted").cast("double").alias("label"), weight.alias("weight"))
    rows = rows.union(spark.createDataFrame(known, "tokens array<string>, label double, weight double"))
    bayes = NaiveBayes(modelType="multinomial", smoothing=1.0, weightCol="weight", thresholds=[1 - certainty, certainty])
    return bayes.fit(hashed(rows))


def judge_urls(
    pages: DataFrame, rules: dict[str, str] = RULES, topics: Sequence[str] = TOPICS, certainty: float = CERTAINTY, word_share: float = WORD_SHARE
) -> DataFrame:
    """Returns page_id, host, path, rule and verdict for every row of page_id, url and html.

    Where no rule fits, an address is blocked if the model is at least
    ``certainty`` sure that it is unwanted. Names are split into words that are
    at least ``word_share`` of all words in the pages and have up to
    ``LONGEST_WORD`` letters, and into ``topics``.

    A null url, or one without ``://``, has an empty host and path and is
    allowed. Where no host, or every host, has a topic word, there is nothing to
    learn: the topic words alone decide. Repeated rows stay; an empty table
    gives no row. Other columns are left out, whatever their names.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url").cast("string"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", longest_rule(rules))
    by_rule = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), F.col("rule"))
    costs = dict.fromkeys(topics, math.log(1 / word_share)) | word_costs(pages, word_share)
    urls = written(spark, with_tokens(urls.withColumn("by_rule", by_rule), costs), "url_tokens")
    model = word_model(urls, topics, certainty)
    if model is None:
        judged = urls.withColumn("prediction", has_topic_word(topics).cast("double"))
    else:
        judged = model.transform(hashed(urls))
    verdict = F.coalesce("by_rule", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def judge_all_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for the whole ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
