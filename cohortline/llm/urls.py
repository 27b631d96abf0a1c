"""URLs to allow or to block: fixed rules first, boosted trees on the URL's wording for the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.session import checkpoint_root, fresh_dir


@dataclass(frozen=True)
class Rule:
    """Allows or blocks a host and its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    block: bool

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", block=True),
    Rule("example.net", "/en/", block=False),
    Rule("example.com", "/de/", block=True),
    Rule("org", "/fr/", block=False),
)

#: Parts of the host from the right whose labelled URLs are counted: the last label, and the last two.
SUFFIXES = (1, 2)
#: A suffix with this many labelled URLs counts as much as the average over all of them.
PRIOR = 20
_LEXICAL = ["chars", "host_chars", "labels", "depth", "digits", "hyphens", "entropy", "parameters", "fragment", "secure", "extension", "longest"]


def url_host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.translate(_parts(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column) -> Column:
    """What follows the host up to a ``?`` or ``#``."""
    return _parts(url, 2)


def _parts(url: str | Column, group: int) -> Column:
    url = F.col(url) if isinstance(url, str) else url
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*+)([^?#]*+)", group), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as ``rule`` and ``block``; NULL where none does."""
    found = F.lit(None).cast("struct<rule:string,block:boolean>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.block).alias("block"))).otherwise(found)
    return found


def _lexical(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe the wording of a URL.

    The entropy follows from the lengths of runs in the sorted characters.
    """
    count = lambda pattern: F.regexp_count(url, F.lit(pattern)).cast("double")
    runs = F.regexp_extract_all(F.array_join(F.array_sort(F.split(url, "")), ""), F.lit(r"(?s)(.)\1*+"), F.lit(0))
    bits = F.aggregate(runs, F.lit(0.0), lambda total, r: total + F.length(r) * F.log2(F.length(r)))
    n = F.greatest(F.length(url), F.lit(1)).cast("double")
    longest = F.aggregate(F.split(path, "[^A-Za-z]+"), F.lit(0), lambda most, w: F.greatest(most, F.length(w)))
    columns = [
        n, F.length(host), F.size(F.split(host, r"\.")), F.regexp_count(path, F.lit("/[^/]")), count("[0-9]") / n, count("-") / n,
        F.log2(n) - bits / n, count("[?&][^?&#]"), url.contains("#"), url.startswith("https"), path.rlike(r"\.[A-Za-z0-9]+\z"), longest,
    ]
    return {name: c.cast("double") for name, c in zip(_LEXICAL, columns)}


def _suffix(host: Column, labels: int) -> Column:
    return F.substring_index(host, ".", -labels)


def _with_suffix_shares(urls: DataFrame, labels: int, share: float) -> DataFrame:
    """Add how many labelled URLs the host's suffix has, and which share of them is blocked.

    A labelled URL counts those of the other half only, so that it never sees its own label.
    """
    name = f"suffix{labels}"
    half = F.when(F.col("half") == 0, F.struct("n", "blocked"))
    other = F.when(F.col("half") == 1, F.struct("n", "blocked"))
    counts = urls.where("label IS NOT NULL").groupBy(name, "half").agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
    folder = fresh_dir(urls.sparkSession, "url_suffixes")
    counts.groupBy(name).agg(F.max(half).alias("h0"), F.max(other).alias("h1")).write.parquet(folder)
    told = urls.join(urls.sparkSession.read.parquet(folder), name, "left")
    use = lambda h, field: F.when(F.col("label").isNull() | (F.col("half") != h), F.coalesce(F.col(f"h{h}.{field}"), F.lit(0))).otherwise(0)
    n, blocked = use(0, "n") + use(1, "n"), use(0, "blocked") + use(1, "blocked")
    return told.withColumns({f"{name}_n": F.log1p(n), f"{name}_share": (blocked + PRIOR * share) / (n + PRIOR)}).drop("h0", "h1")


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, labelled: DataFrame | None = None, sample: int = 20000) -> DataFrame:
    """Whether each URL is allowed or blocked.

    The longest rule that fits decides.  Boosted trees judge the other URLs by
    length, depth, digits, entropy, parameters and by how often labelled URLs
    with the same host suffix are blocked.  They learn from ``labelled``
    (``url`` and a boolean ``blocked``), or from the URLs that a rule decides.
    The suffix counts cover all labelled URLs; the trees are fitted on those
    with the smallest hashes, about ``sample`` of them.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (its host and path, or NULL), ``blocked`` and ``score`` (of the trees, 0 to
    1; NULL where a rule decides).  A NULL URL, and one without ``://``, has an
    empty host and path, which no rule fits; the trees judge it like any other.
    Without labels of both kinds, URLs that no rule fits are allowed.
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    fits = matching_rule(F.col("host"), F.col("path"), rules)
    split = lambda df: df.withColumns({"host": url_host("url"), "path": url_path("url")}).withColumn("fits", fits)
    judged = split(pages.select("page_id", F.col("url").cast("string").alias("url"))).withColumn("label", F.col("fits.block").cast("double"))
    if labelled is not None:
        known = split(labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select(F.lit(None).alias("page_id"), "url", F.col("blocked").cast("double").alias("label")))
        judged = judged.withColumn("label", F.lit(None).cast("double")).withColumn("asked", F.lit(True)).unionByName(known.withColumn("asked", F.lit(False)))
    else:
        judged = judged.withColumn("asked", F.lit(True))

    text = F.coalesce("url", F.lit(""))
    half = F.pmod(F.xxhash64("url"), F.lit(2))
    suffixes = {f"suffix{k}": _suffix(F.col("host"), k) for k in SUFFIXES}
    folder = fresh_dir(spark, "urls")
    judged.withColumns({**_lexical(text, F.col("host"), F.col("path")), **suffixes, "half": half}).write.parquet(folder)
    urls = spark.read.parquet(folder)
    n, blocked = urls.agg(F.count("label"), F.sum("label")).first()
    rule_only = urls.where("asked").select("page_id", "host", "path", "fits.rule", F.coalesce("fits.block", F.lit(False)).alias("blocked"), F.lit(None).cast("double").alias("score"))
    if not blocked or blocked == n:
        return rule_only
    for k in SUFFIXES:
        urls = _with_suffix_shares(urls, k, blocked / n)
    model = _fit(urls, n, sample)
    if model is None:
        return rule_only
    score = F.when(F.col("fits").isNull(), vector_to_array("probability")[1])
    scored = model.transform(urls.where("asked")).select("page_id", "host", "path", "fits", score.alias("score"))
    return scored.select("page_id", "host", "path", "fits.rule", F.coalesce("fits.block", F.col("score") >= 0.5).alias("blocked"), "score")


def _fit(urls: DataFrame, n: int, sample: int) -> PipelineModel | None:
    """Trees fitted on about ``sample`` of ``n`` labelled URLs, or None if those carry one label only."""
    features = _LEXICAL + [f"suffix{k}_{what}" for k in SUFFIXES for what in ("n", "share")]
    vectors = VectorAssembler(inputCols=features, outputCol="features")
    steps = 1 << 30
    drawn = urls.where(F.col("label").isNotNull() & (F.pmod(F.xxhash64("url", F.lit("drawn")), F.lit(steps)) < min(1.0, sample / n) * steps))
    drawn = vectors.transform(drawn).select("features", "label").checkpoint()
    if drawn.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    return PipelineModel([vectors, GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(drawn)])
