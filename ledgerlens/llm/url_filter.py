"""URL filtering: host and path rules first, a character language-model ratio for the rest.

Two smoothed variable-order Markov models, one of accepted and one of rejected
URLs, are counted over every URL that a rule judges.  A URL without a rule is
rejected when the rejected model explains it better: the difference of the two
log-likelihoods per character is compared with a threshold that separates the
rule-judged URLs of a held-out fold best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.tables import ascii_lower, read_text_table

# (verdict, host, path): the rule judges the host, its subdomains and every path that starts so.
RULES = (("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/"))
ORDER = 4
SLOT_BITS = 16
PRIOR = 4.0
BINS = 400
BIN_WIDTH = 0.02


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands after the first ``://`` up to the path (A-Z lower-cased), and the path up to ``?`` or ``#``."""
    address = F.coalesce(url, F.lit(""))
    return (ascii_lower(F.regexp_extract(address, r"://([^/?#]*)", 1)),
            F.regexp_extract(address, r"://[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null where none does."""
    name = verdict = F.lit(None).cast("string")
    for judged, domain, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(prefix)
        name = F.when(fits, F.lit(domain + prefix)).otherwise(name)
        verdict = F.when(fits, F.lit(judged)).otherwise(verdict)
    return name, verdict


def _slots(urls: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each character of each URL: its URL's index, and per order the count slots of its context with and without it."""
    pad = b"\x02" * ORDER
    texts = [pad + (u or "").encode() + b"\x03" for u in urls]
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    owner = np.repeat(np.arange(len(texts)), lengths)
    inside = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = np.flatnonzero(inside >= ORDER)
    slots = np.empty((ORDER + 1, 2, len(at)), np.int64)
    context = np.zeros(len(at), np.uint64)
    for order in range(ORDER + 1):
        if order:
            context = (context + data[at - order]) * np.uint64(0x9E3779B97F4A7C15 + 2 * order)
        for kind, value in enumerate((context, (context ^ (data[at] * np.uint64(0xC2B2AE3D27D4EB4F))))):
            mixed = (value ^ (value >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
            slots[order, kind] = (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64) + ((order * 2 + kind) << SLOT_BITS)
    return owner[at], slots, lengths - ORDER


def count_models(labelled: DataFrame) -> np.ndarray:
    """Context and character counts [class, slot] of ``labelled`` (url, rejected) over all its rows.

    Counts are summed in fixed slots, so the table is at most
    2 * (ORDER + 1) * 2 ** SLOT_BITS rows whatever the number of URLs.
    """
    width = 2 * (ORDER + 1) << SLOT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, width), np.int64)
        for batch in batches:
            rejected = np.array(batch.column(1).to_pylist(), dtype=np.int64)
            owner, slots, _ = _slots(batch.column(0).to_pylist())
            for label in (0, 1):
                sums[label] += np.bincount(slots[:, :, rejected[owner] == label].ravel(), minlength=width)
        used = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[0, used]), pa.array(sums[1, used])],
                                         names=["slot", "accepted", "rejected"])

    partial = labelled.select("url", "rejected").mapInArrow(count, "slot long, accepted long, rejected long")
    table = partial.groupBy("slot").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")).toArrow()
    model = np.zeros((2, width), np.float32)
    model[:, table["slot"].to_numpy()] = [table["accepted"].to_numpy(), table["rejected"].to_numpy()]
    return model


def log_ratio(model: np.ndarray, urls: list) -> np.ndarray:
    """Per URL: (log-likelihood under the accepted model - under the rejected one) per character."""
    if not len(urls):
        return np.zeros(0)
    owner, slots, lengths = _slots(urls)
    logs = []
    for counts in model:
        chance = np.full(len(owner), 1 / 256)
        for context, character in slots:
            chance = (counts[character] + PRIOR * chance) / (np.maximum(counts[context], counts[character]) + PRIOR)
        logs.append(np.log(chance))
    return np.bincount(owner, logs[0] - logs[1], minlength=len(urls)) / lengths


def ratio_column(spark: SparkSession, model: np.ndarray):
    """A column function that scores URLs with the shared model."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(urls: pd.Series) -> pd.Series:
        return pd.Series(log_ratio(shared.value, urls.tolist()))

    return score


def best_threshold(scored: DataFrame) -> float:
    """The score that splits (score, rejected) rows with the best mean of both classes' hit rates; 0 without both."""
    bins = F.greatest(F.lit(-BINS), F.least(F.lit(BINS), F.floor(F.col("score") / BIN_WIDTH)))
    counted = scored.groupBy(bins.alias("bin")).agg(F.sum("rejected").alias("bad"), F.count("*").alias("all")).orderBy("bin")
    rows = counted.collect()
    bad, good = sum(r["bad"] for r in rows), sum(r["all"] - r["bad"] for r in rows)
    if not bad or not good:
        return 0.0
    best, threshold, caught, lost = 0.0, 0.0, 0, 0
    for row in rows:
        caught, lost = caught + row["bad"], lost + row["all"] - row["bad"]
        if (gain := caught / bad - lost / good) > best:
            best, threshold = gain, (row["bin"] + 1) * BIN_WIDTH
    return threshold


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """Per row of ``pages`` (page_id, url): (page_id, host, path, rule, verdict, score).

    A rule's verdict stands; otherwise the models decide and ``score`` is below
    the threshold for a blocked URL.  Null URLs and URLs without ``://`` have an
    empty host and path, so no rule fits, and are scored as they are (null as
    empty).  Without rule-judged URLs of both kinds the threshold is 0 and ties
    are allowed.  Repeated rows are judged alike; other columns are ignored.
    """
    spark = pages.sparkSession
    parts = pages.select(F.col("page_id"), F.col("url").cast("string").alias("url"))
    host, path = host_and_path(F.col("url"))
    parts = parts.withColumns({"host": host, "path": path})
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "rule_verdict": verdict})
    labelled = parts.where("rule_verdict IS NOT NULL").select(
        "url", (F.col("rule_verdict") == "block").cast("int").alias("rejected"),
        (F.pmod(F.xxhash64("url"), F.lit(5)) == 0).alias("held_out"))
    score = ratio_column(spark, count_models(labelled.where("NOT held_out")))
    threshold = best_threshold(labelled.where("held_out").withColumn("score", score("url")))
    decided = F.when(F.col("score") < threshold, F.lit("block")).otherwise(F.lit("allow"))
    return parts.withColumn("score", score("url")).select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", decided).alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's host, path, rule and verdict."""
    return judge_urls(read_text_table(spark, root, "pages"))
