"""URL filtering: block and allow rules, and a classifier for the URLs that no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and path, trained from a small
labelled URL table. Everything runs in the JVM, as DataFrame functions and Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdmforge.llm.text import ascii_lower

NGRAMS = (3, 4, 5)
FEATURES = 1 << 14

#: Invented URLs of kinds of sites that corpora leave out (gambling, pills, advertising, link farms, adult,
#: malware) and of kinds that they want. A starting point; pass a table of your own where there is one.
UNWANTED = """
casino-royal.test/en/1 www.online-casino.test/win best-casino-games.test/play win-money-now.test/en/777
jackpot-slots.test/spin poker-win.test/bonus cheap-meds.test/order www.cheap-viagra.test/pills
pills-online.test/en/buy discount-pills.test/cart ads-server.test/click ads.banner.test/track track-pixel.test/t
click-track.test/ads popup-ads.test/go spam-links.test/en/12 link-farm.test/page spam-blog.test/free
seo-farm.test/backlinks free-spam.test/offer xxx-videos.test/watch adult-cams.test/live payday-loans.test/apply
cheap-loans.test/fast cracked-software.test/keygen free-download-crack.test/serial replica-watches.test/cheap
cheap-bags.test/sale casino-bonus.test/fr/44 win-prize.test/de/9 cheap-tickets-win.test/es/2 tracker-ads.test/en/5
"""
WANTED = """
www.gardening.test/en/12 blog.history.test/post/5 news.city.test/local m.weather.test/today library.test/books/44
www.university.test/research/paper blog.cooking.test/recipes/7 museum.test/fr/8 docs.software.test/guide
school.test/de/lessons www.mountains.test/trails/3 science.test/articles/99 blog.travel.test/en/61.html
m.sports.test/results forum.bikes.test/thread/21 www.theatre.test/es/plays radio.test/programme health.test/en/sleep
archive.test/1920/letters www.birds.test/species/14 blog.thermal.test/en/30 maps.test/region/7 wiki.test/page/Physics
photos.test/album/9 www.teaching.test/en/102.html council.test/meetings ocean.test/fr/301 blog.poetry.test/de/17
m.trains.test/timetable stories.test/en/455 www.theory.test/notes farming.test/en/crops
"""


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``url, block`` (1.0 or 0.0)."""
    kinds = [F.struct(F.lit(" ".join(urls.split())).alias("urls"), F.lit(block).alias("block")) for urls, block in ((UNWANTED, 1.0), (WANTED, 0.0))]
    rows = spark.range(1).select(F.explode(F.array(*kinds)).alias("kind"))
    rows = rows.select(F.explode(F.split("kind.urls", " ")).alias("url"), "kind.block")
    return rows.select(F.concat(F.lit("https://"), "url").alias("url"), "block")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or null. A rule is a host and a path, such as ``example.net/en/``.

    It fits its host and all subdomains, where the path starts with the rule's. Rules become part of the plan,
    which suits lists of some hundred.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, rest = rule.partition("/")
        same = (host == domain) | F.endswith(host, F.lit("." + domain))
        fits.append(F.when(same & F.startswith(path, F.lit(slash + rest)), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def features(urls: DataFrame) -> DataFrame:
    """``urls`` (``host, path``) with a vector ``features`` of hashed character n-grams, host and path apart."""

    def grams(text: Column, mark: str) -> list[Column]:
        edged = F.concat(F.lit("^"), text, F.lit("$"))
        return [
            F.when(
                F.length(edged) >= n,
                F.transform(F.sequence(F.lit(1), F.length(edged) - n + 1), lambda i: F.concat(F.lit(mark), edged.substr(i, F.lit(n)))),
            ).otherwise(F.array().cast("array<string>"))
            for n in NGRAMS
        ]

    parts = F.concat(*grams(F.col("host"), "h"), *grams(F.col("path"), "p"))
    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True)
    return hashing.transform(urls.withColumn("ngrams", parts)).drop("ngrams")


def fit(labelled: DataFrame) -> LogisticRegressionModel:
    """Train on ``url, block``."""
    table = features(labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "block"))
    return LogisticRegression(labelCol="block", regParam=0.01, maxIter=50, standardization=False).fit(table.coalesce(1))


def judge(
    pages: DataFrame,
    model: LogisticRegressionModel,
    block: Sequence[str] = (),
    allow: Sequence[str] = (),
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """``page_id, host, path, rule, verdict, p_block`` of every row.

    The longest rule that fits decides (an allow rule, if a rule is on both lists); without one the classifier
    does, and blocks from a probability of 0.5. A null URL, or one without ``://``, has an empty host and
    path and is judged by the classifier like others. Repeated rows come back repeated. Other columns are ignored.
    """
    url = F.col(url_col)
    split = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*block, *allow]))
    scored = model.transform(features(ruled)).withColumn("p_block", vector_to_array("probability")[1])
    by_model = F.when(F.col("p_block") >= 0.5, "block").otherwise("allow")
    by_rule = F.when(F.col("rule").isin(list(allow)), "allow").otherwise("block")
    return scored.select(
        "page_id", "host", "path", "rule", F.when(F.col("rule").isNull(), by_model).otherwise(by_rule).alias("verdict"), "p_block"
    )

