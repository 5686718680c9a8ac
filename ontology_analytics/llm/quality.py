"""Quality rules: a threshold table compiled into one projection, in DataFrame functions only."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontology_analytics.llm.lines import WHITE_SPACE

WINDOW = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that was for with on as are be by it "
    "der die und das zu mit von ist ein eine den im für auf nicht sich "
    "le la les de des et un une en est que pour dans au sur avec "
    "el los las y por con del se una no su al"
).split()


class Rule(NamedTuple):
    """``100 * part`` must lie between ``low`` and ``high`` percent of ``whole``, from ``min_words`` words on."""

    part: str
    whole: str
    low: float = 0
    high: float = float("inf")
    min_words: int = 0


# What a readable text looks like. The limits are wide: they reject texts made of
# symbols, cells, shouting or repetition, not unusual prose.
RULES = (
    Rule("word_chars", "n_words", low=200, high=1500),
    Rule("n_symbols", "n_words", high=20),
    Rule("n_exclamations", "n_words", high=20),
    Rule("n_stop_words", "n_words", low=4, min_words=50),
    Rule("n_dup_lines", "n_lines", high=50),
)


def text_measures(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that rules refer to, for each row of ``doc_id, text``.

    ``n_words, word_chars, n_symbols, n_exclamations, n_stop_words, n_lines`` (with a
    word), ``n_dup_lines`` (equal to an earlier one) and ``n_repeat_words`` (words in
    runs of five that occur more than once). All are 0 for a null or blank text.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    runs = F.when(
        F.size("words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - WINDOW),
            lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
        ),
    )
    return (
        documents.select("doc_id", text.alias("text"), words.alias("words"), lines.alias("lines"))
        .withColumn("runs", runs)
        .select(
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            F.aggregate("words", F.lit(0).cast("bigint"), lambda n, x: n + F.char_length(x)).alias("word_chars"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
            F.regexp_count("text", F.lit("!")).cast("bigint").alias("n_exclamations"),
            F.size(F.filter("words", lambda x: x.isin(STOP_WORDS))).cast("bigint").alias("n_stop_words"),
            F.size("lines").cast("bigint").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
            F.when(F.size("runs") > F.size(F.array_distinct("runs")), _repeated(F.col("runs")))
            .otherwise(0)
            .cast("bigint")
            .alias("n_repeat_words"),
        )
    )


def _repeated(runs: Column) -> Column:
    """How many words the runs cover that occur more than once, overlaps counted once."""
    ranked = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    previous = F.concat(F.array(F.lit(None).cast("bigint")), ranked["h"])
    following = F.concat(F.slice(ranked["h"], 2, F.size(runs)), F.array(F.lit(None).cast("bigint")))
    marked = F.zip_with(
        ranked,
        F.arrays_zip(previous.alias("p"), following.alias("f")),
        lambda x, y: F.when((x["h"] == y["p"]) | (x["h"] == y["f"]), x["i"]),
    )
    places = F.sort_array(F.filter(marked, lambda i: i.isNotNull()))
    # Going up through the places, each adds what lies beyond the reach of the one before.
    start = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        places,
        start,
        lambda a, i: F.struct(
            (a["covered"] + F.least(F.lit(WINDOW), i - a["last"])).alias("covered"), i.alias("last")
        ),
        lambda a: a["covered"],
    )


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression over the measures: whether a text meets all rules."""

    def met(rule: Rule) -> Column:
        part, whole = 100 * F.col(rule.part), F.col(rule.whole)
        held = part >= rule.low * whole
        if rule.high != float("inf"):
            held &= part <= rule.high * whole
        return held | (F.col("n_words") < rule.min_words)

    return reduce(lambda a, b: a & b, map(met, rules), F.lit(True))


def judge_quality(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 10, max_repeated: int = 20
) -> DataFrame:
    """The measures of each text with ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more than
    ``max_repeated`` percent of their words in repeated runs; ``kept`` marks the
    others that meet all ``rules``. Null and blank texts fail. Rows are judged on
    their own, so repeated rows agree; extra columns are ignored.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        text_measures(documents).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(rules))
    )
