"""Document quality by weak supervision: rules vote, and EM learns how far to trust each."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import let, read_table, stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: A round of EM that moves no estimate by more than this is the last.
TOLERANCE = 1e-4
#: Right and wrong votes on good and on bad documents that each rule starts
#: with.  They weigh like a few documents, and only keep the two classes from swapping.
PRIOR_ON_GOOD, PRIOR_ON_BAD = (9, 1), (1, 1)
#: Characters outside words, numbers and their punctuation.
NOT_PLAIN = "[^\\p{L}\\p{M}\\p{N}\\p{Pd}\\p{Ps}\\p{Pe}\\p{Pi}\\p{Pf}.,:;!?'\"/…]"


def repeated_words(words: Column, window: int = 5) -> Column:
    """Words in windows of ``window`` words that stand twice or more in the array.

    Windows are compared by a 64-bit hash and sorted only where two are equal.
    """
    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - x, F.lit(window))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)

    def places(hashes: Column) -> Column:
        in_order = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(in_order, lambda s: F.array_sort(F.transform(
            F.filter(s, lambda x, i: F.coalesce(x.h == F.get(s, i - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(s, i + 1).h, F.lit(False))),
            lambda x: x.i)))

    def of(h: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(0), F.size(h) - window), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(window))))
        return F.when(F.size(h) < window, F.lit(0).cast("long")).otherwise(let(windows, lambda w: F.when(
            F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(let(places(w), covered))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), of)


def quality_signals(docs: DataFrame) -> DataFrame:
    """doc_id and what the rules look at, for each row of ``docs`` (doc_id, text, ...).

    A NULL text counts as empty; every count is then 0.
    """
    text = F.coalesce("text", F.lit(""))
    without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]"))
    return docs.select(
        "doc_id",
        let(words, lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct"),
            repeated_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: ~x.rlike(NOT_PLAIN))).cast("long").alias("n_plain"),
        )).alias("w"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("l"),
        (F.length(text) - without(SPACES)).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^\\p{Lu}]+", "")).cast("long").alias("n_capitals"),
    ).select("doc_id", "w.*", "word_chars", "n_symbols", "n_capitals",
             F.col("l.n").cast("long").alias("n_lines"), (F.col("l.n") - F.col("l.distinct")).cast("long").alias("n_dup_lines"))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    return F.when(value.isNull(), None).when(bad, F.lit(0)).when(good, F.lit(1))


def rule_votes() -> dict[str, Column]:
    """Each rule's vote on a row of signals: 1 for good, 0 for bad, NULL to abstain."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    length = F.col("word_chars") / words
    symbols = F.col("n_symbols") / words
    repeated = F.col("n_repeat_words") / words
    plain = F.col("n_plain") / words
    capitals = F.col("n_capitals") / F.nullif(F.col("word_chars"), F.lit(0))
    copied = F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0))
    variety = F.when(words >= 50, F.col("n_distinct") / F.sqrt(words))
    return {
        "long_enough": _vote(F.col("n_words"), F.col("n_words") >= 20, F.col("n_words") < 10),
        "word_length": _vote(length, length.between(3, 9), (length < 2) | (length > 14)),
        "few_symbols": _vote(symbols, symbols < 0.05, symbols > 0.25),
        "plain_words": _vote(plain, plain >= 0.9, plain < 0.7),
        "little_repeated": _vote(repeated, repeated < 0.05, repeated > 0.2),
        "few_capitals": _vote(capitals, capitals < 0.15, capitals > 0.4),
        "own_lines": _vote(copied, copied < 0.05, copied > 0.5),
        "varied_words": _vote(variety, variety > 4, variety < 2),
    }


class RuleModel:
    """How often each rule is right on good and on bad documents, and the share of good ones."""

    def __init__(self, right: dict[str, tuple[float, float]], share: float):
        self.right, self.share = right, share

    def probability(self) -> Column:
        """Posterior probability that a row of votes belongs to a good document."""
        odds = F.lit(math.log(self.share / (1 - self.share)))
        for rule, (on_good, on_bad) in self.right.items():
            odds += F.when(F.col(rule) == 1, math.log(on_good / (1 - on_bad))).when(
                F.col(rule) == 0, math.log((1 - on_good) / on_bad)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))

    def distance(self, other: RuleModel) -> float:
        return max(abs(self.share - other.share), *(abs(a - b) for r in self.right for a, b in zip(self.right[r], other.right[r])))


def learn_rules(votes: DataFrame, rules: list[str]) -> RuleModel:
    """Fits the rules' accuracies by expectation-maximisation, without labels.

    Rows with the same votes are counted together first, so a round handles at
    most 3 to the power of ``len(rules)`` rows.  A rule that often stands alone
    against the others is found to err on good documents, and is outvoted; one
    that others confirm counts for much.
    """
    patterns = stored(votes.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1))
    model = RuleModel({r: (0.9, 0.5) for r in rules}, 0.5)
    while True:
        good = F.col("n") * model.probability()
        bad = F.col("n") - good
        total = lambda n, name: F.coalesce(F.sum(n), F.lit(0.0)).alias(name)
        found = patterns.agg(total(good, "good"), total(bad, "bad"), *(
            total(F.when(F.col(r) == vote, n), f"{r} {vote} {kind}") for r in rules for vote in (0, 1) for kind, n in (("good", good), ("bad", bad)))).first()
        share = lambda right, wrong, prior: (right + prior[0]) / (right + wrong + sum(prior))
        new = RuleModel({r: (share(found[f"{r} 1 good"], found[f"{r} 0 good"], PRIOR_ON_GOOD),
                             share(found[f"{r} 0 bad"], found[f"{r} 1 bad"], PRIOR_ON_BAD)) for r in rules},
                        share(found["good"], found["bad"], (1, 1)))
        if new.distance(model) < TOLERANCE:
            return new
        model = new


def quality(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Signals, base_failed, quality and kept for each row of ``docs`` (doc_id, text, ...).

    ``quality`` is the posterior probability of a good document given all
    rules' votes.  ``base_failed`` marks texts of under ten words or with more
    than a fifth of their words in repeated passages; these are never kept,
    NULL and empty texts among them.  Repeated rows stay.
    """
    rules = rule_votes()
    rows = stored(quality_signals(docs).select("*", *(v.alias(k) for k, v in rules.items())))
    model = learn_rules(rows, list(rules))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("quality", model.probability()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= least))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts, quality and verdict for every document."""
    return quality(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
