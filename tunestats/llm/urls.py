"""URL filters: host and path rules, and a character model for all other URLs.

URLs that a rule decides are the examples of accepted and rejected ones.  For
each of the two a variable-order Markov model gives the probability of every
character after the ones before it; long contexts that are rare lean on
shorter ones.  A URL without a rule is blocked if the difference of its
log-likelihoods per character is above a threshold, which is calibrated on
examples that the models have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestats.llm.staging import staged
from tunestats.sources.tables import read_table

#: (host, start of the path, verdict)
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
ORDER = 5
#: Contexts are counted in this many cells for each order, which bounds a model's size.
CELLS = 1 << 16
#: Examples, by a hash of the URL, that calibrate the threshold.
CALIBRATION_SHARE = 5
#: Weight of the shorter context, in characters seen after the longer one.
SMOOTHING = 4.0
_BIN = 100
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class UrlModel:
    """Counts of characters after contexts, by order, cell and class, and the threshold."""

    following: np.ndarray
    contexts: np.ndarray
    threshold: float


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty for a null URL or one without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none does.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for own, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(start)
        rule, verdict = F.when(fits, own + start).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _cells(urls: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each character: cells of its contexts, cells with it added, and its URL's number."""
    raw = [b"\0" * ORDER + url.encode() + b"\n" for url in urls]
    chars = np.frombuffer(b"".join(raw), dtype=np.uint8).astype(np.uint64)
    sizes = np.array([len(x) for x in raw], dtype=np.int64)
    inside = np.arange(len(chars)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = np.flatnonzero(inside >= ORDER)
    contexts, following = np.zeros((2, ORDER + 1, len(at)), dtype=np.int64)
    value = np.zeros(len(at), dtype=np.uint64)
    for order in range(ORDER + 1):
        if order:
            value = (value + chars[at - order] + np.uint64(order)) * _FACTOR
        contexts[order] = value >> np.uint64(48)
        following[order] = ((value ^ (chars[at] + np.uint64(1))) * _FACTOR) >> np.uint64(48)
    return contexts, following, np.repeat(np.arange(len(urls)), sizes - ORDER)


def _difference(urls: list[str], model: UrlModel) -> np.ndarray:
    """Log-likelihood per character as a rejected URL, less that as an accepted one."""
    contexts, following, owner = _cells(urls)
    chance = np.full((2, len(owner)), 1 / 256)
    for order in range(ORDER + 1):
        for kind in (0, 1):
            seen = model.contexts[kind, order, contexts[order]]
            chance[kind] = (np.minimum(model.following[kind, order, following[order]], seen) + SMOOTHING * chance[kind]) / (
                seen + SMOOTHING
            )
    gain = np.log(chance[1]) - np.log(chance[0])
    return np.bincount(owner, weights=gain, minlength=len(urls)) / np.maximum(np.bincount(owner, minlength=len(urls)), 1)


def fit_urls(examples: DataFrame) -> UrlModel:
    """Fit both models on all ``examples`` (url, blocked), and calibrate the threshold.

    Tasks count cells and only sums leave them.  Without examples of both
    kinds nothing is blocked.
    """

    def counted(batches):
        totals = np.zeros((2, 2, ORDER + 1, CELLS), dtype=np.int64)
        for rows in batches:
            for kind in (0, 1):
                contexts, following, _ = _cells(rows["url"][rows["blocked"] == bool(kind)].tolist())
                for order in range(ORDER + 1):
                    totals[0, kind, order] += np.bincount(contexts[order], minlength=CELLS)
                    totals[1, kind, order] += np.bincount(following[order], minlength=CELLS)
        cell = np.flatnonzero(totals)
        yield pd.DataFrame({"cell": cell, "n": totals.ravel()[cell]})

    calibrates = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_SHARE)) == 0
    learned = examples.where(~calibrates).mapInPandas(counted, "cell long, n long")
    sums = learned.groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(4 * (ORDER + 1) * CELLS)
    totals[sums["cell"].to_numpy(dtype=np.int64)] = sums["n"]
    contexts, following = totals.reshape(2, 2, ORDER + 1, CELLS).astype(np.float32)
    model = UrlModel(following, contexts, np.inf)

    def binned(urls: pd.Series) -> pd.Series:
        return pd.Series(np.floor(_difference(urls.tolist(), model) * _BIN).astype(np.int64))

    bins = (
        examples.where(calibrates)
        .groupBy(F.pandas_udf(binned, "long")("url").alias("bin"))
        .agg(F.sum(F.col("blocked").cast("long")).alias("blocked"), F.count("*").alias("n"))
        .toPandas()
        .sort_values("bin")
    )
    blocked, allowed = bins["blocked"].to_numpy(), (bins["n"] - bins["blocked"]).to_numpy()
    if not blocked.sum() or not allowed.sum():
        return model
    # Share of blocked examples below each bin and of allowed ones from it on.
    wrong = (np.cumsum(blocked) - blocked) / blocked.sum() + np.cumsum(allowed[::-1])[::-1] / allowed.sum()
    return UrlModel(following, contexts, float(bins["bin"].iloc[int(wrong.argmin())]) / _BIN)


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES) -> DataFrame:
    """The verdict on each page's URL, by the longest rule or else by the models.

    Returns one row for each row of ``pages``: page_id, host, path, rule,
    verdict (``allow`` or ``block``) and difference, which is null where a
    rule decides.  A null URL counts as empty and is judged by the models.
    Repeated rows and null ids are judged like any other.  Other columns are
    not read; an empty table gives none.
    """
    host, path = url_parts(F.col("url"))
    found = pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"))
    found = found.withColumn("host", host).withColumn("path", path)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    found = staged(found.withColumn("rule", rule).withColumn("ruled", verdict), "urls")
    model = fit_urls(found.where("ruled IS NOT NULL").select("url", (F.col("ruled") == "block").alias("blocked")))

    def difference(urls: pd.Series) -> pd.Series:
        return pd.Series(_difference(urls.tolist(), model))

    open_urls = found.where("ruled IS NULL").withColumn("difference", F.pandas_udf(difference, "double")("url"))
    says = F.when(F.col("difference") >= model.threshold, "block").otherwise("allow")
    ruled = found.where("ruled IS NOT NULL").withColumn("difference", F.lit(None).cast("double"))
    return (
        open_urls.withColumn("ruled", says)
        .unionByName(ruled)
        .select("page_id", "host", "path", "rule", F.col("ruled").alias("verdict"), "difference")
    )


def page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return filter_urls(read_table(spark, data_dir, "pages"))
