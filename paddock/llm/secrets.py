"""Secrets in texts: known shapes, and strings that look random to character Markov models."""

from __future__ import annotations

import hashlib
import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import let, read_table, running_max, running_sum
from paddock.llm.licenses import NOTICES

#: Each kind's pattern, the group whose length counts, and its least length.  Spans at the same place come in this order.
KINDS = {
    "assign": ("(?:(?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 12),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}
RANDOM = "random"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: Strings that the Markov models judge.
CANDIDATE = "[A-Za-z0-9+/_-]{16,}"
#: Log-likelihood ratio for each character from which a string is random, also where its sum is small.
PER_CHARACTER = 0.5
#: Characters that keys are written in: capitals, small letters or both with digits, base64, and hexadecimal.
KEY_ALPHABETS = (ALPHABET[:26] + ALPHABET[52:62], ALPHABET[26:62], ALPHABET[:62], ALPHABET[:64], "0123456789abcdef")
#: Random strings made of each alphabet.
KEYS_EACH = 2000
#: Texts from which the models' samples are taken, about.
TRAINING_TEXTS = 2000

EMPTY_SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"


def spans(text: Column, pattern: str, kind: str, rank: int, least: int = 0, accept=None) -> Column:
    """Leftmost matches of ``pattern`` that don't overlap, as (start, rank, end, kind) in characters.

    Matches whose first group is shorter than ``least``, or refused by
    ``accept``, are dropped after matching.
    """
    # every piece is what lies before a match, and the match; \G keeps the tail after the last match from being searched again from each place
    step = f"\\G(?s)(.*?)(?:{pattern})"
    pieces = F.arrays_zip(F.regexp_extract_all(text, F.lit(step), F.lit(0)).alias("piece"),
                          F.regexp_extract_all(text, F.lit(step), F.lit(1)).alias("before"),
                          F.regexp_extract_all(text, F.lit(step), F.lit(2)).alias("value"))

    def placed(p: Column) -> Column:
        ends = running_sum(F.transform(p, lambda x: F.length(x.piece).cast("long")))
        found = let(ends, lambda e: F.transform(p, lambda x, i: F.struct(
            (F.get(e, i) - F.length(x.piece) + F.length(x.before)).alias("start"), F.lit(rank).alias("rank"),
            F.get(e, i).alias("end"), F.lit(kind).alias("kind"), x.value.alias("value"))))
        good = F.filter(found, lambda x: (F.length(x.value) >= least) & (F.lit(True) if accept is None else accept(x.value)))
        return F.transform(good, lambda x: F.struct(x.start.alias("start"), x.rank.alias("rank"), x.end.alias("end"), x.kind.alias("kind")))

    return let(pieces, placed)


def known_spans(text: Column) -> Column:
    """Spans of the known shapes, by start and then kind."""
    none = F.array().cast(EMPTY_SPANS)
    found = []
    for rank, (kind, (pattern, least)) in enumerate(KINDS.items()):
        # runs of one class keep their matches when the least length stands in the pattern, which skips most of the text
        long_enough = pattern if kind == "assign" else pattern.replace("+)", f"{{{least - pattern.count('AKIA') * 4},}})")
        found.append(F.when(text.rlike(long_enough), spans(text, long_enough, kind, rank, least)).otherwise(none))
    return F.array_sort(F.concat(*found))


def letter_pairs(samples: DataFrame) -> DataFrame:
    """(label, pair, n): how often each pair of neighbouring characters stands in the samples (text, label)."""
    places = F.when(F.length("text") > 1, F.sequence(F.lit(1), F.length("text") - 1))
    return samples.select("label", F.explode(F.transform(places, lambda i: F.substr("text", i, F.lit(2)))).alias("pair")).groupBy(
        "label", "pair").agg(F.count("*").alias("n"))


def learn_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each step from one character to the next, random strings against ordinary ones.

    ``samples`` holds text and label, 1 for random strings and 0 for ordinary
    identifiers.  Only counts of character pairs of the fixed alphabet reach
    the driver.  Unseen pairs count as half a sighting; without samples every
    ratio is 0.
    """
    size = len(ALPHABET)
    counts = {label: [[0.5] * size for _ in range(size)] for label in (0, 1)}
    for r in letter_pairs(samples.where("label in (0, 1)")).where(F.col("pair").rlike("^[A-Za-z0-9+/_-]{2}\\z")).collect():
        counts[r.label][ALPHABET.index(r.pair[0])][ALPHABET.index(r.pair[1])] += r.n
    share = {label: [[n / sum(row) for n in row] for row in rows] for label, rows in counts.items()}
    return [math.log(r / o) for random, ordinary in zip(share[1], share[0]) for r, o in zip(random, ordinary)]


def likelihood_ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of the ratios along ``value``, whose characters all belong to the alphabet."""
    table = F.expr(f"array({', '.join(f'{r!r}D' for r in ratios)})")  # a constant, unlike parsed JSON
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    steps = lambda c: F.zip_with(F.slice(c, F.lit(1), F.size(c) - 1), F.slice(c, F.lit(2), F.size(c) - 1), lambda a, b: a * len(ALPHABET) + b)
    return let(codes, lambda c: F.aggregate(steps(c), F.lit(0.0), lambda total, at: total + F.get(table, at)))


def identifiers() -> list[str]:
    """Names as programs and addresses have them, put together from English words, and ruled lines."""
    words = sorted({w.lower() for text in NOTICES.values() for w in re.findall("[A-Za-z]{3,}", text)})
    names = []
    for i, a in enumerate(words):
        b, c, n = words[(i * 7 + 3) % len(words)], words[(i * 13 + 5) % len(words)], i % 100
        names += [a + b.title() + c.title(), f"{a.title()}{b.title()}{n}", f"{a}_{b}_{c}".upper(), f"{a}_{b}_{n}", f"{a}/{b}/{c}", f"{a}-{b}-{c}",
                  f"{a}/{b.title()}{c.title()}"]
    return names + [c * 2000 for c in "-_/+"]


def random_keys() -> list[str]:
    """Strings of 40 characters of every alphabet of keys, the same in each run."""
    keys = []
    for i in range(KEYS_EACH):
        for alphabet in KEY_ALPHABETS:
            number, key = int.from_bytes(hashlib.sha256(f"{i} {alphabet}".encode()).digest()), ""
            while len(key) < 40:
                number, at = divmod(number, len(alphabet))
                key += alphabet[at]
            keys.append(key)
    return keys


def labelled_samples(docs: DataFrame, texts: int = TRAINING_TEXTS) -> DataFrame:
    """(text, label) made from about ``texts`` different texts, picked by their hash, and from keys and identifiers of many kinds.

    Random strings are ``random_keys`` and the texts' own digests in base64 and
    hexadecimal; ordinary ones are ``identifiers`` and the texts' words of eight
    letters and more.
    """
    random, ordinary = random_keys(), identifiers()
    made = docs.sparkSession.createDataFrame(pa.table({
        "text": random + ordinary, "label": pa.array([1] * len(random) + [0] * len(ordinary), pa.int32())}))
    share = min(1.0, texts / max(1, docs.count()))
    some = docs.where((F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)) & F.col("text").isNotNull()).select("text").distinct()
    digest = F.sha2("text", 256)
    words = F.regexp_extract_all("text", F.lit("[A-Za-z_-]{8,}"), F.lit(0))
    return some.select(F.explode(F.concat(
        F.array(*(F.struct(x.alias("text"), F.lit(1).alias("label")) for x in (F.rtrim(F.base64(F.unhex(digest)), F.lit("=")), digest))),
        F.transform(words, lambda w: F.struct(w.alias("text"), F.lit(0).alias("label"))),
    )).alias("s")).select("s.*").union(made)


def find_secrets(docs: DataFrame, ratios: list[float], least: float = 20.0) -> DataFrame:
    """``docs`` with known and random, each an array of (start, rank, end, kind).

    ``known`` has the spans of the known shapes; ``random`` those of strings of
    16 characters and more whose log-likelihood ratio is ``least`` or higher, or
    ``PER_CHARACTER`` for each character, which may lie over known ones.  Places count characters from 0, the end
    exclusive.  NULL and empty texts have no spans.  Other columns and repeated
    rows stay; earlier columns of these two names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    # without samples all ratios are 0, and nothing is random
    is_random = lambda value: likelihood_ratio(value, ratios) >= F.least(F.lit(least), PER_CHARACTER * F.length(value))
    candidates = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    random = F.when(F.exists(candidates, is_random), spans(text, f"({CANDIDATE})", RANDOM, len(KINDS), accept=is_random))
    return docs.withColumns({"known": known_spans(text), "random": F.coalesce(random, F.array().cast(EMPTY_SPANS))})


def masked(text: Column, found: Column, mask: str = "[secret]", block: int = 128) -> Column:
    """``text`` with each span of ``found``, sorted by start, replaced; spans that overlap give one mask.

    The text is cut for ``block`` spans at a time, as reaching a place in it
    takes longer the further on it is.
    """
    def pieces(s: Column, ends: Column) -> Column:
        # ``ends`` has the furthest end before each span, and that of all spans last
        def of_block(k: Column) -> Column:
            first = F.get(ends, k * block)
            return let(F.struct(first.alias("at"), substring(text, first, F.get(ends, F.least((k + 1) * block, F.size(s)))).alias("text")), lambda part: F.array_join(
                F.transform(F.slice(s, k * block + 1, F.lit(block)), lambda x, i: F.when(
                    (x.start >= F.get(ends, k * block + i)) & ((k + i == 0) | (x.start > 0)),
                    F.concat(substring(part.text, F.get(ends, k * block + i) - part.at, x.start - part.at), F.lit(mask))).otherwise("")), ""))

        blocks = F.sequence(F.lit(0), F.floor((F.size(s) - 1) / block).cast("int"))
        return F.concat(F.array_join(F.transform(blocks, of_block), ""), F.substr(text, (F.element_at(ends, -1) + 1).cast("int")))

    none = F.array(F.lit(0).cast("long"))
    return F.when(F.size(found) == 0, text).otherwise(
        let(found, lambda s: let(F.concat(none, running_max(F.transform(s, lambda x: x.end.cast("long")))), lambda ends: pieces(s, ends))))


def substring(text: Column, start: Column, end: Column) -> Column:
    """Characters from ``start``, counted from 0, up to ``end``."""
    return F.substr(text, (start + 1).cast("int"), (end - start).cast("int"))


def written(found: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return secret_report(find_secrets(docs, learn_models(labelled_samples(docs))))


def secret_report(found: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) of rows with their secrets."""
    count = lambda kind: F.size(F.filter("known", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written(F.col("known")), 256).alias("base_sha256"),
                        written(F.array_sort(F.concat("known", "random"))).alias("spans"))
