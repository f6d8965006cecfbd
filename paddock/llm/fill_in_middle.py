"""Fill-in-the-middle training texts, arranged and restored on piece tables.

A document stays where it is: its text and the sentinels are buffers that
never change, and a piece is a descriptor ``(buffer, start, end)``.  Cutting
splits a descriptor, arranging permutes descriptors, restoring applies the
inverse permutation, and digests read the pieces one after another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.common import read_table
from paddock.llm.sentencepiece_bpe import parts

Piece = tuple[bytes, int, int]

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
PLAIN = "plain"
#: Where the pieces [<P>, prefix, <M>, middle, <S>, suffix] go in each form.
ORDERS = {"psm": (0, 1, 4, 5, 2, 3), "spm": (4, 5, 0, 1, 2, 3)}


def cut(piece: Piece, offsets: Sequence[int]) -> list[Piece]:
    """The piece split at ascending ``offsets`` of its buffer; parts may be empty."""
    buffer, start, end = piece
    bounds = [start, *offsets, end]
    return [(buffer, a, b) for a, b in zip(bounds, bounds[1:])]


def permuted(pieces: list[Piece], order: Sequence[int]) -> list[Piece]:
    return [pieces[i] for i in order]


def inverse(order: Sequence[int]) -> list[int]:
    return sorted(range(len(order)), key=order.__getitem__)


def joined(pieces: list[Piece]) -> bytes:
    return b"".join(memoryview(buffer)[a:b] for buffer, a, b in pieces)


def digest(pieces: list[Piece]) -> str:
    """Hex SHA-256 of the text that the pieces make, without putting it together."""
    total = hashlib.sha256()
    for buffer, a, b in pieces:
        total.update(memoryview(buffer)[a:b])
    return total.hexdigest()


def character_starts(text: bytes) -> np.ndarray:
    """Byte offset of every code point of UTF-8 text, and its length last."""
    return np.append(np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 != 0x80), len(text))


def arrange(text: bytes, key: str, plain_percent: int = 10, spm_percent: int = 20) -> tuple[str, int, int | None, int | None, list[Piece]]:
    """Form, code points, those of prefix and middle (None if plain), and the arranged pieces of one text.

    The SHA-256 of ``key`` draws the two cuts and the form, so a text is cut
    the same way in every run and task.
    """
    draws = [int.from_bytes(hashlib.sha256(key.encode()).digest()[i:i + 4], "big") for i in range(0, 16, 4)]
    starts = character_starts(text)
    n = len(starts) - 1
    if not text or draws[2] % 100 >= 100 - plain_percent or any(s in text for s in SENTINELS):
        return PLAIN, n, None, None, [(text, 0, len(text))]
    first, second = sorted((draws[0] % (n + 1), draws[1] % (n + 1)))
    form = "spm" if draws[3] % 100 < spm_percent else "psm"
    prefix, middle, suffix = cut((text, 0, len(text)), [int(starts[first]), int(starts[second])])
    marks = {s: (s, 0, len(s)) for s in SENTINELS}
    pieces = [marks[PREFIX], prefix, marks[MIDDLE], middle, marks[SUFFIX], suffix]
    return form, n, first, second - first, permuted(pieces, ORDERS[form])


def restore(output: bytes, form: str) -> list[Piece]:
    """Pieces of ``output`` that make the document it was arranged from.

    Raises ValueError if the sentinels aren't those of the form.
    """
    whole = (output, 0, len(output))
    if form == PLAIN:
        return [whole]
    marks = sorted((output.index(s), len(s)) for s in SENTINELS)
    pieces = cut(whole, [x for at, size in marks for x in (at, at + size)])[1:]
    pieces = permuted(pieces, inverse(ORDERS[form]))
    if marks[0][0] or tuple(joined([p]) for p in pieces[::2]) != (PREFIX, MIDDLE, SUFFIX):
        raise ValueError(f"the sentinels don't stand in the order of form {form}")
    return pieces[1::2]


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with its training text in ``output``, and ``n``, ``form``, ``prefix_chars``, ``middle_chars``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix,
    middle) or ``plain``; lengths are in code points and NULL for plain texts.
    Of all texts ``plain_percent`` stay plain, of the others ``spm_percent``
    become spm.  Empty texts and those that hold a sentinel stay plain too,
    and a NULL text counts as empty.  ``seed`` and the id draw cuts and form:
    rows with equal ids and texts get equal outputs, and a NULL id counts as an
    id of no digits.  Other columns stay; earlier columns with the new names
    are replaced.
    """
    new = T.StructType.fromDDL("n long, form string, prefix_chars long, middle_chars long, output string")
    kept = docs.drop(*new.names)

    def with_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            made = [arrange(*x, plain_percent, spm_percent) for x in texts_and_keys(part, text, doc_id, seed)]
            columns = [[m[i] for m in made] for i in (1, 0, 2, 3)] + [[joined(m[4]).decode() for m in made]]
            yield pa.RecordBatch.from_arrays(part.columns + typed(columns, new), part.schema.names + new.names)

    return kept.mapInArrow(with_output, T.StructType([*kept.schema.fields, *new]))


def texts_and_keys(part: pa.RecordBatch, text: str, doc_id: str, seed: int) -> list[tuple[bytes, str]]:
    return [((t or "").encode(), f"{seed}:{'' if i is None else i}") for t, i in zip(part[text].to_pylist(), part[doc_id].to_pylist())]


def typed(columns: list[list], schema: T.StructType) -> list[pa.Array]:
    kinds = {"bigint": pa.int64(), "string": pa.string()}
    return [pa.array(c, kinds[f.dataType.simpleString()]) for c, f in zip(columns, schema)]


def restored(docs: DataFrame, output: str = "output", form: str = "form", text: str = "restored") -> DataFrame:
    """``docs`` with the document behind each arranged text in the new column ``text``; NULL where output or form is."""

    @F.pandas_udf("string")
    def original(outputs, forms):
        return outputs.combine(forms, lambda o, f: None if o is None or f is None else joined(restore(o.encode(), f)).decode())

    return docs.withColumn(text, original(F.col(output), F.col(form)))


def round_trip(docs: DataFrame, seed: int = 1) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output_sha256, restored_sha256) for each row of ``docs`` (doc_id, text, ...).

    Arranges as :func:`fill_in_middle` does, with its treatment of NULL, empty
    and repeated rows, and rebuilds each document from the finished output.
    Both happen in the task that read the text, so no text is shuffled.
    """
    added = T.StructType.fromDDL("n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")

    def there_and_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            rows = []
            for text, key in texts_and_keys(part, "text", "doc_id", seed):
                form, n, prefix, middle, pieces = arrange(text, key)
                rows.append((n, form, prefix, middle, digest(pieces), digest(restore(joined(pieces), form))))
            yield pa.RecordBatch.from_arrays([part["doc_id"], *typed(list(zip(*rows)), added)], ["doc_id", *added.names])

    return docs.select("doc_id", "text").mapInArrow(there_and_back, T.StructType([docs.schema["doc_id"], *added]))


def fill_in_middle_job(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle text, with that of the text restored from it."""
    return round_trip(read_table(spark, folder, "documents"))
