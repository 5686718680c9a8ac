"""Language identification by Bayesian fusion of several kinds of evidence.

The likelihood of a text under each language comes from its byte trigrams. It is
combined with the language that the page's markup declares and with priors of the
address: how often each language occurs on the host, smoothed towards the address
suffix, which is smoothed towards all rows. Evidence that a row lacks says nothing.
A text that fits a blurred mixture of all languages better than any one of them is in
none of them: it is in a language that the model does not know, or in no language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from ontology_analytics.llm.storage import saved
from ontology_analytics.llm.wordhash import utf8_blocks

BUCKETS = 1 << 15
# Trigrams overlap, so that three of them say about as much as one.
TRIGRAM_WEIGHT = 1 / 3
# How often markup declares the true language.
DECLARED_RIGHT = 0.9
# Rows of the wider group that stand in for missing rows of a host or suffix.
SMOOTHING = 10.0
# Share of rows expected in none of the languages, and the power that blurs their mixture.
OUTSIDE = 0.01
BLUR = 0.3


class LanguageModel(NamedTuple):
    """Languages and the log probability of each trigram bucket under each, and last under none of them."""

    languages: list[str]
    log_probability: np.ndarray


def _trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte trigram and the row it lies in; trigrams over two rows are left out."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    x = data.astype(np.uint32)
    buckets = ((x[:-2] * 0x10000 + x[1:-1] * 0x100 + x[2:]) * np.uint32(2654435761)) >> np.uint32(17)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = owner[:-2] == owner[2:]
    return buckets[inside].astype(np.int64), owner[:-2][inside]


def fit_language_model(labelled: DataFrame, language_rows: int = 2_000) -> LanguageModel:
    """Trigram probabilities from up to about ``language_rows`` rows of each language of ``doc_id, text, lang``.

    Every label with a text of three bytes or more is a language, however rare. Rows are
    chosen by a hash and read whole; the bound keeps the fit as cheap on a large table as
    on a small one. Rows without a label or such a text are left out. The counts that
    reach the driver are ``BUCKETS`` for each language.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and octet_length(text) >= 3")
    sizes = saved(labelled.groupBy("lang").count(), "language-sizes")
    languages = sorted(r.lang for r in sizes.collect())
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    chosen = labelled.join(F.broadcast(sizes), "lang").where(place * F.col("count") < language_rows)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist())
            for row, data, bounds in utf8_blocks(batch.column(0)):
                buckets, owner = _trigrams(data, bounds)
                of = langs[row : row + len(bounds) - 1]
                for lang in np.unique(of):
                    counts = np.bincount(buckets[of[owner] == lang], minlength=BUCKETS)
                    seen = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([str(lang)] * len(seen)), pa.array(seen), pa.array(counts[seen])],
                        names=["lang", "bucket", "n"],
                    )

    rows = (
        chosen.select("text", "lang")
        .mapInArrow(tally, "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.ones((len(languages), BUCKETS))
    of = pc.index_in(rows.column("lang"), value_set=pa.array(languages, pa.string())).to_numpy()
    counts[of, rows.column("bucket").to_numpy()] += rows.column("n").to_numpy()
    shares = counts / counts.sum(axis=1, keepdims=True)
    blurred = shares.sum(axis=0) ** BLUR
    outside = (blurred / blurred.sum() + 1 / BUCKETS) / 2
    return LanguageModel(languages, np.log(np.vstack([shares, outside])))


def _with_likelihoods(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``_scores``: the weighted log likelihood of ``text`` under each row of the model, null without a trigram."""
    table = model.log_probability
    place = rows.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros((len(batch), len(table)))
            seen = np.zeros(len(batch), dtype=np.int64)
            for row, data, bounds in utf8_blocks(batch.column(place)):
                buckets, owner = _trigrams(data, bounds)
                here = slice(row, row + len(bounds) - 1)
                seen[here] = np.bincount(owner, minlength=len(bounds) - 1)
                for k, logs in enumerate(table):
                    scores[here, k] = np.bincount(owner, weights=logs[buckets], minlength=len(bounds) - 1)
            lists = [list(x) if n else None for x, n in zip(scores * TRIGRAM_WEIGHT, seen)]
            yield batch.append_column("_scores", pa.array(lists, pa.list_(pa.float64())))

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("_scores", ArrayType(DoubleType()))]))


def _host_priors(scored: DataFrame, size: int) -> DataFrame:
    """``_suffix, _host, _prior``: how likely each language is on a host before its text is read.

    A text counts for the language that it looks most like. The counts of a host are
    smoothed with the shares of its suffix, and those with the shares of all rows.
    """
    best = F.array_position("_scores", F.array_max("_scores")) - 1
    each = range(size)
    hosts = saved(
        scored.groupBy("_suffix", "_host").agg(*[F.count(F.when(best == k, 1)).alias(f"host_{k}") for k in each]),
        "host-counts",
    )
    suffixes = hosts.groupBy("_suffix").agg(*[F.sum(f"host_{k}").alias(f"suffix_{k}") for k in each])
    overall = hosts.agg(*[F.coalesce(F.sum(f"host_{k}"), F.lit(0)) for k in each]).first()
    shares = [F.lit((n + 1) / (sum(overall) + size)) for n in overall]
    for level in ("suffix", "host"):
        total = sum(F.col(f"{level}_{k}") for k in each) + SMOOTHING
        shares = [(F.col(f"{level}_{k}") + SMOOTHING * shares[k]) / total for k in each]
    return hosts.join(suffixes, "_suffix").select("_suffix", "_host", F.array(*shares).alias("_prior"))


def identify_languages(
    rows: DataFrame,
    model: LanguageModel,
    declared: Column | None = None,
    suffix: Column | None = None,
    host: Column | None = None,
    min_confidence: float = 0.8,
) -> DataFrame:
    """``rows`` with ``language``, ``confidence`` and ``kept``.

    ``declared``, ``suffix`` and ``host`` are expressions over ``rows`` and may be left
    out. A null or unknown declaration says nothing; rows without a host or suffix
    share one. ``kept`` marks rows whose language has a posterior probability of at
    least ``min_confidence``. A text in none of the languages of the model, and one of
    fewer than three bytes or null, has no language and is not kept. Repeated rows agree; an empty table gives an empty
    result. Input columns stay, but for those named like the added ones.
    """
    rows = rows.drop("language", "confidence", "kept")
    names = rows.columns
    languages = model.languages
    if not languages:
        nothing = {"language": F.lit(None).cast("string"), "confidence": F.lit(0.0), "kept": F.lit(False)}
        return rows.withColumns(nothing)
    evidence = {"_declared": declared, "_suffix": suffix, "_host": host}
    evidence = [(F.lit("") if v is None else F.coalesce(v.cast("string"), F.lit(""))).alias(k) for k, v in evidence.items()]
    # The other columns travel in one, so that no name of theirs meets one used here.
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{x}`") for x in names if x != "text"]).alias("_others")
    scored = _with_likelihoods(rows.select("text", *evidence), model)
    priors = saved(_host_priors(scored, len(languages)), "host-priors")

    rest = max(1, len(languages) - 1)
    posterior = [
        F.get("_scores", F.lit(k))
        + F.log((1 - OUTSIDE) * F.get("_prior", F.lit(k)))
        + F.when(F.col("_declared") == lang, float(np.log(DECLARED_RIGHT)))
        .when(F.col("_declared").isin(languages), float(np.log((1 - DECLARED_RIGHT) / rest)))
        .otherwise(0.0)
        for k, lang in enumerate(languages)
    ]
    # A declaration of a known language speaks against none of them as much as against the others.
    outside = F.get("_scores", F.lit(len(languages))) + float(np.log(OUTSIDE))
    outside += F.when(F.col("_declared").isin(languages), float(np.log((1 - DECLARED_RIGHT) / rest))).otherwise(0.0)
    known = F.col("_scores").isNotNull()
    relative = F.aggregate("_all", F.lit(0.0), lambda total, x: total + F.exp(x - F.array_max("_all")))
    best = F.get(F.array(*map(F.lit, languages)), (F.array_position("_all", F.array_max("_all")) - 1).cast("int"))
    return (
        _with_likelihoods(rows.select("text", *evidence, others), model)
        .join(priors, ["_suffix", "_host"])
        .withColumn("_all", F.when(known, F.array(*posterior, outside)))
        .withColumn("language", F.when(known, best))
        .withColumn("confidence", F.when(F.col("language").isNotNull(), 1 / relative).otherwise(0.0))
        .withColumn("kept", F.col("confidence") >= min_confidence)
        .select(*[F.col("text") if x == "text" else F.col("_others").getField(x).alias(x) for x in names], "language", "confidence", "kept")
    )
