"""Token counts of documents from a broadcast table of frequent words and a cache in each worker.

A text is cut into pre-tokens that no piece of the vocabulary crosses, so its
tokens are the sum over its pre-tokens.  How many tokens a pre-token has is
looked up in two tiers: a compact table of the corpus's most frequent ones,
broadcast to all tasks, and what the worker has met itself.  Only what is in
neither goes to the tokenizer, and no pre-token is ever shuffled.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.common import read_table
from paddock.llm.sentencepiece_bpe import SPACE, parts, read_model

#: Pre-tokens in the broadcast table.
FREQUENT = 20_000
#: Pre-tokens that a worker remembers besides, and the longest that it keeps in memory.
REMEMBERED, LONGEST = 300_000, 64
#: Summaries of the corpus that reach Spark's driver at most.
SUMMARIES = 64


def pre_tokens(text: str) -> list[str]:
    """The text cut before every space that follows another character, each part without its first space.

    SentencePiece puts a space in front of a text and writes spaces as U+2581,
    so that character counts as a space here too.
    """
    text = text.replace(SPACE, " ")
    if "  " not in text and text[:1] != " " != text[-1:]:
        return text.split(" ") if text else []
    return [word[1:] for word in re.findall(" +[^ ]+| +", " " + text)]


class TokenLengths(dict):
    """Tokens of each pre-token met so far; starts from the frequent ones and falls back on them when full."""

    def __init__(self, model: bytes, frequent: dict[str, int]):
        from sentencepiece import SentencePieceProcessor

        super().__init__(frequent)
        self.frequent = frequent
        self.library = SentencePieceProcessor(model_proto=model)
        pieces = map(self.library.id_to_piece, range(self.library.vocab_size()))
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces) or self.library.normalize(text := " A\t ﬁ ") != SPACE + text.replace(" ", SPACE):
            raise ValueError("only models that keep the text as it is, with spaces at the start of pieces alone, are supported")
        #: No piece holds a line break, so one in front leaves the rest as it would be within a text.
        self.front = len(self.library.encode("\n"))

    def lengths(self, words: list[str]) -> list[int]:
        """Tokens of each pre-token, by the tokenizer."""
        return [len(ids) - self.front for ids in self.library.encode([f"\n {w}" for w in words], num_threads=1)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, without any that mark its start or end."""
        if len(self) > len(self.frequent) + REMEMBERED:
            self.clear()
            self.update(self.frequent)
        words = [pre_tokens(t) for t in texts]
        new = list(set().union(*words).difference(self))
        self.update(zip(new, self.lengths(new)))
        counts = [sum(map(self.__getitem__, own)) for own in words]
        for word in new:
            if len(word) > LONGEST:
                del self[word]
        return counts


@lru_cache(maxsize=1)
def token_lengths(frequent: Broadcast) -> TokenLengths:
    """One table for each Python worker and broadcast."""
    model, words, lengths = frequent.value
    return TokenLengths(model, dict(zip(words.split(" "), lengths)))


def frequent_pre_tokens(docs: DataFrame, size: int = FREQUENT, text: str = "text") -> list[str]:
    """About the ``size`` most frequent pre-tokens of all texts, the most frequent first.

    Every task keeps a summary of fixed size: when it has met too many
    pre-tokens, it forgets the rarer ones.  Tasks merge the summaries, so the
    driver gets no more than ``SUMMARIES`` of them, however large the corpus is.
    """

    def trimmed(counts: Counter) -> Counter:
        return Counter(dict(counts.most_common(size)))

    def summary(counts: Counter) -> pa.RecordBatch:
        top = counts.most_common(size)
        return pa.RecordBatch.from_pydict({"words": [[w for w, _ in top]], "counts": [[n for _, n in top]]},
                                          pa.schema({"words": pa.list_(pa.string()), "counts": pa.list_(pa.int64())}))

    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for part in parts(batches):
            for t in part[text].to_pylist():
                counts.update(pre_tokens(t or ""))
            if len(counts) > 4 * size:
                counts = trimmed(counts)
        yield summary(Counter({w: n for w, n in counts.items() if n > 1 and len(w) <= LONGEST}))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for words, numbers in zip(batch["words"], batch["counts"]):
                counts.update(dict(zip(words.as_py(), numbers.as_py())))
                if len(counts) > 4 * size:
                    counts = trimmed(counts)
        yield summary(counts)

    summaries = docs.select(text).mapInArrow(summarised, kind := "words array<string>, counts array<long>")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for n in sorted({tasks, min(tasks, SUMMARIES)}, reverse=True):
        summaries = summaries.repartition(n).mapInArrow(merged, kind)
    total: Counter = Counter()
    for row in summaries.collect():
        total.update(dict(zip(row.words, row.counts)))
    return [w for w, _ in total.most_common(size)]


def count_tokens(docs: DataFrame, model: bytes, frequent: list[str] | None = None, text: str = "text", n_tokens: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of SentencePiece tokens of each text in the new column ``n_tokens``.

    Start and end ids don't count, nothing is cut off, and NULL and empty
    texts have none.  Other columns and repeated rows stay; an earlier column
    ``n_tokens`` is replaced.  ``frequent`` are the pre-tokens to broadcast, by
    default those of ``docs``, which costs one more scan; those of an earlier
    run or a related corpus give the same counts.
    """
    kept = docs.drop(n_tokens)
    words = frequent_pre_tokens(docs, text=text) if frequent is None else frequent[:FREQUENT]
    words = [w for w in dict.fromkeys(words) if " " not in w and len(w) <= LONGEST]
    lengths = array("H", TokenLengths(model, {}).lengths(words))
    table = docs.sparkSession.sparkContext.broadcast((model, " ".join(words), lengths))

    def with_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_lengths(table)
        for part in parts(batches):
            yield part.append_column(n_tokens, pa.array(known.count([t or "" for t in part[text].to_pylist()]), pa.int64()))

    return kept.mapInArrow(with_counts, T.StructType([*kept.schema.fields, T.StructField(n_tokens, T.LongType())]))


def token_counts(docs: DataFrame, model: bytes, limit: int = 4096, frequent: list[str] | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for each row of ``docs`` (doc_id, text, ...); see :func:`count_tokens`.

    ``n_bytes`` is the text's length in UTF-8, and ``over_limit`` tells whether
    it has more than ``limit`` tokens.
    """
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(sized, model, frequent).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    return token_counts(read_table(spark, folder, "documents"), read_model())
