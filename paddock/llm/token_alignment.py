"""Alignment of two tokenizers' tokens over a corpus: which ids stand for the same bytes.

One side is a byte-level BPE of the tokenizers library, the other a
SentencePiece BPE.  Their own spans give coarse cuts; tokens that are only
part of a character, and pieces that stand for single bytes, are placed by the
bytes they decode to.  Texts are cut where both tokenizers always start a new
token, and each distinct part is aligned once in a worker's memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.common import ranges, read_table, stored
from paddock.llm.sentencepiece_bpe import SPACE, parts, read_model

#: Parts of texts that a worker remembers, and the longest that it does.
REMEMBERED, LONGEST = 500_000, 64
#: Most rows of the broadcast table of frequent id pairs.
FREQUENT_PAIRS = 200_000
#: Places where both tokenizers start a new token, whatever stands further off: at spaces behind other text, at a sign
#: or line break behind a letter, and behind a single line break.
CUT = re.compile(r"(?<=\S)(?= +\S)|(?<=[^\W\d_²])(?=[\n!-/:-@])|(?<=\S\n)(?=\S)")


def byte_alphabet() -> dict[str, int]:
    """Byte of each character in a byte-level vocabulary: printable ones stand for themselves, the others follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


def token_ends(start: np.ndarray, stop: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Byte offset where each token ends, from the tokenizer's spans in bytes and how many bytes the tokens decode to.

    A span as long as the token's bytes covers whole characters, so its end is
    taken.  Any other belongs to a part of a character, which follows the last
    such end with the bytes in between.
    """
    exact = np.where(stop - start == length, np.arange(len(stop)), -1)
    last, total = np.maximum.accumulate(exact), np.cumsum(length)
    return np.where(exact >= 0, stop, total + np.where(last >= 0, stop[last] - total[last], 0))


class Aligner:
    """Tokens, groups and linked ids of the parts of texts met so far.

    ``flat_pairs`` and ``flat_times`` hold the distinct linked id pairs of all
    parts one after another; ``sizes`` has for each part its number of pairs,
    tokens of either side, groups and links, and 1 if it can't be aligned.
    """

    def __init__(self, byte_model: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.a, self.b = Tokenizer.from_str(byte_model), SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        byte, n = byte_alphabet(), self.b.vocab_size()
        self.a_bytes = [bytes(byte.get(c, 0x3F) for c in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i in range(n) for p in [self.b.id_to_piece(i)]]
        self.a_length, self.b_length = np.array([len(x) for x in self.a_bytes]), np.array([len(x) for x in self.b_bytes])
        self.front = len(self.b.encode("\n"))
        whole = [self.b_bytes[i].decode() for i in range(n) if not self.b.is_byte(i) and not self.b.is_control(i) and not self.b.is_unknown(i)]
        if any(CUT.search(p) or "\n" in p for p in whole):
            raise ValueError("the SentencePiece model has pieces that cross the start of a word")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.flat_pairs, self.flat_times, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 6), np.int64)

    def learn(self, new: list[str]) -> None:
        """Aligns parts of texts, one behind a line break each, which no piece holds."""
        a = self.a.encode_batch(new, add_special_tokens=False)
        b = [x.pieces[self.front:] for x in self.b.encode([f"\n{part}" for part in new], return_type="proto", num_threads=1)]
        a_ids, b_ids = [x.ids for x in a], [[p.id for p in x] for x in b]
        spelled = [self._spell(x, self.a_bytes) == part == self._spell(y, self.b_bytes) for part, x, y in zip(map(str.encode, new), a_ids, b_ids)]
        if not all(spelled):
            self._remember([part for part, fits in zip(new, spelled) if not fits], [""] * spelled.count(False), np.array([[0, 0, 0, 0, 0, 1]] * spelled.count(False)))
            new, a, b, a_ids, b_ids = (list(compress(x, spelled)) for x in (new, a, b, a_ids, b_ids))
        if new:
            self._align(new, [x.offsets for x in a], a_ids, [[p.end for p in x] for x in b], b_ids)

    @staticmethod
    def _spell(ids: list[int], table: list[bytes]) -> bytes:
        return b"".join([table[i] for i in ids])

    def _remember(self, parts: list[str], groups: list[str], sizes: np.ndarray, pairs=(), times=()) -> None:
        self.known.update(zip(parts, range(len(self.groups), len(self.groups) + len(parts))))
        self.groups += groups
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat_pairs, self.flat_times = np.append(self.flat_pairs, pairs).astype(np.int64), np.append(self.flat_times, times).astype(np.int64)

    def _align(self, new: list[str], a_spans: list, a_ids: list, b_stops: list, b_ids: list) -> None:
        """Aligns all parts at once, as if they were one text; every part ends a group."""
        flat = lambda lists, width=1: np.array(list(chain.from_iterable(lists)), np.int64).reshape(-1, width).T
        numbers, n = np.arange(len(new)), len(new)
        raw = np.frombuffer("".join(new).encode(), np.uint8)
        characters = np.append(np.flatnonzero(raw & 0xC0 != 0x80), len(raw))
        last_character = np.cumsum([len(part) for part in new])
        part_end = characters[last_character]
        part_start, first_character = np.append(0, part_end[:-1]), np.append(0, last_character[:-1])
        n_a, n_b = np.array([len(x) for x in a_ids]), np.array([len(x) for x in b_ids])

        # one side counts in characters; the other in bytes behind a line break, and each of its spans starts where the last ended
        (start, stop), (a,) = flat(a_spans, 2) + np.repeat(first_character, n_a), flat(a_ids)
        a_end = token_ends(characters[start], characters[stop], self.a_length[a])
        (stop,), (b,) = flat(b_stops) + np.repeat(part_start, n_b) - 1, flat(b_ids)
        b_end = token_ends(np.append(0, stop[:-1]), stop, self.b_length[b])

        ends = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group, part = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end), np.searchsorted(part_end, ends)
        # distinct ids of a group meet each other once, however often they stand in it
        a_key, a_times = np.unique(a_group * len(self.a_length) + a, return_counts=True)
        b_key, b_times = np.unique(b_group * len(self.b_length) + b, return_counts=True)
        group, own_b = a_key // len(self.a_length), np.bincount(b_key // len(self.b_length), minlength=len(ends))
        partner = ranges((np.cumsum(own_b) - own_b)[group], own_b[group])
        pair = np.repeat(a_key % len(self.a_length), own_b[group]) * len(self.b_length) + b_key[partner] % len(self.b_length)
        span = len(self.a_length) * len(self.b_length)
        key, which = np.unique(np.repeat(part[group], own_b[group]) * span + pair, return_inverse=True)
        times = np.bincount(which, np.repeat(a_times, own_b[group]) * b_times[partner]).astype(np.int64)

        count = lambda parts, weights=None: np.bincount(parts, weights, minlength=n).astype(np.int64)
        sizes = np.stack([count(key // span), n_a, n_b, count(part), count(key // span, times), np.zeros(n, np.int64)], axis=1)
        self._remember(new, self._texts(a, b, a_group, b_group, np.cumsum(n_a + n_b)), sizes, key % span, times)

    def _texts(self, a, b, a_group, b_group, last) -> list[str]:
        """The groups of each part as text; ``last`` counts the tokens of both sides up to the end of each part."""
        side = np.append(2 * a_group, 2 * b_group + 1)
        order = np.argsort(side, kind="stable")
        side = side[order]
        first = np.append(True, side[1:] != side[:-1])
        mark = np.where(first, np.where(side % 2, "|", ";"), ",").tolist()
        ids = list(map(str, np.append(a, b)[order].tolist()))
        written = list(map(add, mark, ids))
        return ["".join(written[i:j])[1:] for i, j in zip([0, *last], last)]

    def align(self, texts: list[str]) -> Iterator[tuple]:
        """Tokens of either side, groups, links, the groups' text, distinct linked pairs and how often each occurs, text by text."""
        if len(self.known) > REMEMBERED:
            self._forget()
        cut = [CUT.split(" " + t) if t else [] for t in texts]
        new = list(set().union(*cut).difference(self.known))
        if new:
            self.learn(new)
        first = np.cumsum(self.sizes[:, 0]) - self.sizes[:, 0]
        for own in cut:
            numbers = np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))
            size = self.sizes[numbers]
            total = size.sum(axis=0)
            if not own or total[5]:
                yield 0, 0, 0, 0, "", [], []
                continue
            at = ranges(first[numbers], size[:, 0])
            pairs, which = np.unique(self.flat_pairs[at], return_inverse=True)
            yield *total[1:5].tolist(), ";".join([self.groups[i] for i in numbers]), pairs, np.bincount(which, self.flat_times[at]).astype(np.int64)
        for part in new:
            if len(part) > LONGEST:
                self.groups[self.known.pop(part)] = ""


@lru_cache(maxsize=1)
def aligner(byte_model: str, piece_model: bytes) -> Aligner:
    """One for each Python worker, with what it has met."""
    return Aligner(byte_model, piece_model)


def align_tokens(docs: DataFrame, byte_model: str, piece_model: bytes, text: str = "text") -> DataFrame:
    """``docs`` with the alignment of both tokenizers' tokens of each text.

    Tokens are those of a space and the text, without special tokens; byte
    offsets where tokens of both sides end cut them into groups.  New columns:

    * ``n_a``, ``n_b``, ``n_groups``: tokens of either side, and groups;
    * ``n_links``: pairs of tokens that share a group;
    * ``groups``: ids by group, as ``a1,a2|b1;a3|b2,b3``;
    * ``pairs``, ``times``: distinct linked ids, as ``a * vocabulary of b + b``, and how often each is linked.

    NULL and empty texts, and those that either side's tokens don't spell
    byte for byte (U+2581 becomes a space), have no tokens.  Other columns and
    repeated rows stay; earlier columns with the new names are replaced.
    """
    new = T.StructType.fromDDL("n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>")
    kinds = [pa.int64()] * 4 + [pa.string()] + [pa.list_(pa.int64())] * 2
    kept = docs.drop(*new.names)

    def with_alignment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(byte_model, piece_model)
        for part in parts(batches):
            rows = zip(*known.align([t or "" for t in part[text].to_pylist()]))
            yield pa.RecordBatch.from_arrays(part.columns + [pa.array(c, k) for c, k in zip(rows, kinds)], part.schema.names + new.names)

    return kept.mapInArrow(with_alignment, T.StructType([*kept.schema.fields, *new]))


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """(pair, n_docs, best): in how many rows of ``aligned`` each pair is linked, and whether that is the most for its first id."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs")))
    first = F.floor(F.col("pair") / b_size)
    most = counts.groupBy(first.alias("a")).agg(F.max("n_docs").alias("most"))
    # one row for each id of the vocabulary at most
    return counts.join(F.broadcast(most), first == F.col("a")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def token_links(docs: DataFrame, byte_model: str, piece_model: bytes) -> DataFrame:
    """How well the ids linked in each document agree with the whole corpus, a row for each row of ``docs`` (doc_id, text, ...).

    (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256).
    A pair's count is the number of documents that link it; repeated rows are
    documents of their own.  ``n_best`` are the links whose count is the
    highest of their first id, ties included; ``count_sum`` adds up the counts
    of all links.  The digest is '' where a text has no tokens.

    A pair that makes up over 1/200,000 of all links is looked up in a
    broadcast table, which so has fewer than 200,000 rows.  The others are
    joined by a shuffle, where none of them can be frequent.
    """
    aligned = align_tokens(docs.select("doc_id", "text"), byte_model, piece_model)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    texts = stored(aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links", digest.alias("groups_sha256"), "pairs", "times"))
    counts = stored(pair_counts(texts, aligner(byte_model, piece_model).b.vocab_size()))
    total = counts.agg(F.sum("n_docs")).first()[0] or 0
    frequent = F.col("n_docs") * FREQUENT_PAIRS > total

    links = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    looked_up = links.join(F.broadcast(counts.where(frequent)), "pair", "left")
    others = looked_up.where("n_docs IS NULL").select("pair", "row", "times").join(counts.where(~frequent), "pair")
    sums = looked_up.where("n_docs IS NOT NULL").unionByName(others).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    none = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return texts.drop("pairs", "times").join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", none("n_best"), none("count_sum"), "groups_sha256")


def token_links_job(spark: SparkSession, folder: str) -> DataFrame:
    """Links between the two public tokenizers' ids in every document; their files are in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return token_links(read_table(spark, folder, "documents"), f.read(), read_model())
