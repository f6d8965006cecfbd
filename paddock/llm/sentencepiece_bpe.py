"""SentencePiece BPE encoding and decoding in vectorised merge rounds."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.common import ranges, read_table

SPACE = "▁"
NO_PAIR = np.int32(2**31 - 1)
#: Distinct words a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
#: Symbols from which a word counts as long: its merges are then found place by place.
LONG_WORD = 200
#: Characters after which a batch's remaining texts wait for the next merge rounds.
ROUND_CHARS = 500_000
#: Rows that a task encodes and hands back at a time, so that its memory doesn't grow with Spark's batches.
PART_ROWS = 250


class MergeTable:
    """Vocabulary of a BPE model, laid out for array look-ups.

    A symbol is a piece's id, or for a character that is no piece the
    vocabulary size plus its code point.  The model file is read with the
    sentencepiece library; encoding and decoding are done here.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        lib = SentencePieceProcessor(model_proto=model)
        if lib.normalize(" A\t ﬁé ") != f"{SPACE}{SPACE}A\t ﬁé{SPACE}":
            raise ValueError("only models that keep the text as it is and add a leading space are supported")
        self.size, self.end = lib.vocab_size(), lib.eos_id()
        ids = range(self.size)
        special = {i for i in ids if lib.is_control(i) or lib.is_unknown(i)}
        byte = {i for i in ids if lib.is_byte(i)}
        if len(byte) != 256:
            raise ValueError("only models with a piece for every byte are supported")
        pieces = {lib.id_to_piece(i): i for i in ids if i not in special and i not in byte}
        self.byte_ids = np.array(sorted(byte, key=lib.id_to_piece), np.int32)
        #: Only where no piece holds a space after another character can a text be cut before its spaces.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces)

        scores = np.array([lib.get_score(i) for i in ids])
        rank = np.unique(-scores, return_inverse=True)[1]
        self.char = np.arange(0x110000, dtype=np.int64) + self.size
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.char[ord(piece)] = i
        symbol = lambda s: int(self.char[ord(s)]) if len(s) == 1 else pieces.get(s)
        merges, overtaken = {}, set()
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = symbol(piece[:cut]), symbol(piece[cut:])
                if left is None or right is None:
                    continue
                merges[left, right] = i
                overtaken.update(s for s in (left, right) if s < self.size and rank[i] <= rank[s])
        #: No merge reaches further than the longest piece.
        self.reach = max(map(len, pieces)) + 1
        keys = np.array([a * self._span + b for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.merged = keys[order], np.array(list(merges.values()), np.int64)[order]
        self.merged_rank = rank[self.merged].astype(np.int32)
        #: Symbols from which a merge of better or equal rank can follow; only the leftmost of these is made at a time.
        self.alone = np.zeros(self.size, bool)
        self.alone[list(overtaken)] = True

        #: What each id decodes to, in UTF-8.
        self.text = [b"" if i in special else lib.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for value, i in enumerate(self.byte_ids.tolist()):
            self.text[i] = bytes([value])
        self._forget()

    @property
    def _span(self) -> int:
        return self.size + 0x110000

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair; rank ``NO_PAIR`` where it makes no piece."""
        key = left * self._span + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = self.keys[at] == key
        return np.where(hit, self.merged_rank[at], NO_PAIR), self.merged[at]

    def words(self, text: str) -> list[str]:
        """The normalised text, cut where no piece can cross."""
        if not text:
            return []
        if self.by_word and SPACE not in text and "  " not in text and text[0] != " " != text[-1]:
            return (SPACE + text.replace(" ", " " + SPACE)).split(" ")
        text = SPACE + text.replace(" ", SPACE)
        return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", text) if self.by_word else [text]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text, the end id last."""
        part = np.cumsum([len(t) for t in texts]) // ROUND_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        return [ids for at, to in zip(cuts, cuts[1:]) if to > at for ids in self._encode(texts[at:to])]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        known, words, sizes = self.known, [], []
        for text in texts:
            own = self.words(text)
            words += own
            words.append(None)
            sizes.append(len(own) + 1)
        new = list(set(words).difference(known))
        if new:
            known.update(zip(new, range(len(known), len(known) + len(new))))
            ids, lengths = self.encode_words(new)
            self.flat, self.count = np.concatenate([self.flat, ids]), np.concatenate([self.count, lengths])
        numbers = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        count = self.count[numbers]
        ids = self.flat[ranges((np.cumsum(self.count) - self.count)[numbers], count)]
        return np.split(ids, np.cumsum(count)[np.cumsum(sizes)[:-1] - 1])

    def _forget(self) -> None:
        self.known: dict = {None: 0}  # None stands for the end of a text
        self.flat, self.count = np.array([self.end], np.int32), np.ones(1, np.int64)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and how many each word has.

        Each round finds every word's best-ranked pair of neighbours and
        merges it wherever it stands, from the left; words without a pair
        leave the arrays.

        A long word would need a round for each rank in it.  But a merge can
        only change what a piece around it can hold, so there every pair is
        merged that is the best within the reach of a piece.
        """
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbol = self.char[code_points]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_symbol, done_word = [], []
        rank, merged = self._pairs(symbol, word)
        while len(symbol):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            length = np.diff(np.r_[first, len(word)])
            best = np.minimum.reduceat(rank, first)
            open_ = np.repeat(best != NO_PAIR, length)
            if not open_.all():
                done_symbol.append(symbol[~open_])
                done_word.append(word[~open_])
                symbol, word, rank, merged = symbol[open_], word[open_], rank[open_], merged[open_]
                length, best = length[best != NO_PAIR], best[best != NO_PAIR]
                if not len(symbol):
                    break
            best = np.repeat(best, length)
            if length.max() > LONG_WORD:
                long = np.flatnonzero(np.repeat(length > LONG_WORD, length))
                best[long] = self._best_around(rank[long])
            at = np.flatnonzero((rank == best) & (rank != NO_PAIR))
            # a run of overlapping pairs merges at its first, third, ... place
            new_run = np.r_[True, (at[1:] != at[:-1] + 1)]
            run_start = at[new_run][np.cumsum(new_run) - 1]
            leftmost = np.r_[True, (word[at[1:]] != word[at[:-1]]) | (at[1:] - at[:-1] > self.reach)]
            # a run whose start has to wait for a better pair waits as a whole
            ready = (run_start == 0) | (rank[run_start - 1] != rank[run_start]) | (word[run_start - 1] != word[run_start])
            at = at[((at - run_start) % 2 == 0) & (leftmost | ~self.alone[merged[at]]) & ready]
            symbol[at] = merged[at]
            stay = np.ones(len(symbol), bool)
            stay[at + 1] = False
            changed = np.zeros(len(symbol), bool)
            changed[at] = True
            symbol, word, rank, merged, changed = (x[stay] for x in (symbol, word, rank, merged, changed))
            again = np.flatnonzero(changed | np.r_[changed[1:], False])
            rank[again], merged[again] = self._pairs(symbol, word, again)
        if not done_symbol:
            return np.zeros(0, np.int32), np.zeros(len(words), np.int64)
        symbol, word = np.concatenate(done_symbol), np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbol[order], word[order], len(words))

    def _best_around(self, rank: np.ndarray) -> np.ndarray:
        """Best rank within ``reach`` places to either side of each."""
        best, width = np.pad(rank, self.reach, constant_values=NO_PAIR), 1
        while width < 2 * self.reach + 1:
            step = min(width, 2 * self.reach + 1 - width)
            best, width = np.minimum(best[:-step], best[step:]), width + step
        return best

    def _pairs(self, symbol, word, at=None):
        """Look-up of each symbol (or those at ``at``) with its right neighbour in the same word."""
        at = np.arange(len(symbol)) if at is None else at
        after = np.minimum(at + 1, len(symbol) - 1)
        rank, merged = self.look_up(symbol[at], symbol[after])
        return np.where((word[at] == word[after]) & (after > at), rank, NO_PAIR), merged

    def _with_bytes(self, symbol, word, n_words):
        """Characters outside the vocabulary become the pieces of their UTF-8 bytes."""
        outside = symbol >= self.size
        if outside.any():
            points = symbol[outside] - self.size
            width = np.ones(len(symbol), np.int64)
            width[outside] = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
            raw = np.frombuffer("".join(map(chr, points)).encode(), np.uint8)
            symbol, word, outside = np.repeat(symbol, width), np.repeat(word, width), np.repeat(outside, width)
            symbol[outside] = self.byte_ids[raw]
        return symbol.astype(np.int32), np.bincount(word, minlength=n_words)

    def decode(self, ids: np.ndarray) -> str:
        """Text that the ids stand for, without the space that encoding put in front."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=1)
def merge_table(model: bytes) -> MergeTable:
    """One table for each Python worker, with the words it has met."""
    return MergeTable(model)


def read_model(path: str | None = None) -> bytes:
    """Bytes of the model file; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode(docs: DataFrame, model: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the text's piece ids, an end id last, in the new column ``ids``.

    NULL and empty texts give the end id alone.  All other columns, and
    repeated rows, stay; an earlier column named ``ids`` is replaced.  The
    model (its size doesn't depend on the data) travels with the tasks, and
    each distinct word is encoded once in a task's memory.
    """
    kept = docs.drop(ids)

    def with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            yield part.append_column(ids, id_lists(merge_table(model), part[text]))

    return kept.mapInArrow(with_ids, T.StructType([*kept.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, PART_ROWS):
            yield batch.slice(at, PART_ROWS)


def id_lists(table: MergeTable, texts: pa.Array) -> pa.Array:
    return pa.array(table.encode([t or "" for t in texts.to_pylist()]), pa.list_(pa.int32()))


def decode(docs: DataFrame, model: bytes, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in column ``ids`` stand for; NULL where the ids are."""

    @F.pandas_udf("string")
    def to_text(lists: pd.Series) -> pd.Series:
        table = merge_table(model)
        return pd.Series([None if x is None else table.decode(x) for x in lists], dtype=object)

    return docs.withColumn(text, to_text(F.col(ids)))


def sentencepiece_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, and digest of the text they decode to."""
    return round_trip(read_table(spark, folder, "documents"), read_model())


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for each row of ``docs`` (doc_id, text, ...).

    Ids are decoded in the task that made them, so a text goes to Python once.
    """

    def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = merge_table(model)
        for part in parts(batches):
            ids = id_lists(table, part["text"])
            decoded = pa.array([table.decode(x.values.to_numpy()) for x in ids], pa.string())
            yield pa.RecordBatch.from_arrays([part["doc_id"], ids, decoded], ["doc_id", "ids", "decoded"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(there_and_back, schema).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
