"""Language identification with hyperdimensional letter profiles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table

DIMENSIONS = 1024
#: Characters whose n-grams are counted together; a longer text is taken alone.
CHUNK_CHARS = 500_000
#: Prototypes travel with every task, so their number is checked.
MAX_LANGUAGES = 1000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(maxsize=20_000)
def letter_vector(code_point: int) -> np.ndarray:
    """The random vector of -1 and 1 that stands for a letter, the same in every task."""
    return np.random.default_rng(code_point).choice(np.array([-1, 1], np.float32), DIMENSIONS)


def profiles(texts: list[str]) -> np.ndarray:
    """One row for each text: the sum of its letter trigrams' vectors; zeros if it has no letter.

    A trigram binds its letters' vectors, each rotated by its place, through
    multiplication.  Everything between two words counts as one space.
    """
    points = np.frombuffer("".join(f" {t.lower()} " for t in texts).encode("utf-32-le", "replace"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t.lower()) + 2 for t in texts])
    letter = is_letter()[points]
    keep = letter | np.r_[True, letter[:-1] | (text[1:] != text[:-1])]
    points, text = np.where(letter, points, 32)[keep].astype(np.int64), text[keep]
    whole = text[2:] == text[:-2]
    gram = (points[:-2] << 42 | points[1:-1] << 21 | points[2:])[whole]
    if not len(gram):
        return np.zeros((len(texts), DIMENSIONS), np.float32)
    grams, number = np.unique(gram, return_inverse=True)
    counts = np.bincount(text[2:][whole] * len(grams) + number, minlength=len(texts) * len(grams))
    letters, at = np.unique(np.stack([grams >> 42, grams >> 21 & 0x1FFFFF, grams & 0x1FFFFF]), return_inverse=True)
    vectors = np.stack([letter_vector(int(c)) for c in letters])
    first, second, third = at.reshape(3, -1)
    bound = np.roll(vectors, 2, axis=1)[first] * np.roll(vectors, 1, axis=1)[second] * vectors[third]
    return counts.reshape(len(texts), -1).astype(np.float32) @ bound


def chunks(texts: list[str]) -> Iterator[slice]:
    """Slices of ``texts`` of about ``CHUNK_CHARS`` characters and 200 texts at most."""
    at = size = 0
    for i, t in enumerate(texts):
        if i > at and (size + len(t) > CHUNK_CHARS or i - at == 200):
            yield slice(at, i)
            at, size = i, 0
        size += len(t)
    if at < len(texts):
        yield slice(at, len(texts))


def learn_prototypes(docs: DataFrame, label: str = "lang") -> dict[str, np.ndarray]:
    """The bundled profile of each language, from every row with a text and a label.

    Tasks add up their rows' profiles, so what reaches the driver is one
    vector for each language.  More than ``MAX_LANGUAGES`` labels are an error;
    no labelled row gives no prototype.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, labels = batch["text"].tolist(), batch["label"].to_numpy()
            for part in chunks(texts):
                rows = profiles(texts[part])
                for name in pd.unique(labels[part]):
                    total[name] = total.get(name, 0) + rows[labels[part] == name].sum(axis=0, dtype=np.float64)
        if total:
            yield pd.DataFrame({"label": list(total), "profile": list(total.values())})

    labelled = docs.select("text", F.col(label).alias("label")).where("text is not null and label is not null")
    summed = (
        labelled.mapInPandas(add_up, "label string, profile array<double>")
        .select("label", F.posexplode("profile").alias("i", "x"))
        .groupBy("label", "i").agg(F.sum("x").alias("x"))
        .groupBy("label").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).x.alias("profile"))
    )
    found = summed.limit(MAX_LANGUAGES + 1).collect()
    if len(found) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different labels in column {label}")
    return {r.label: np.array(r.profile) for r in sorted(found, key=lambda r: r.label) if np.any(r.profile)}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with lang_pred, the language of highest cosine with the text's profile, and that cosine as score.

    ``und`` and 0 where the text is NULL or has no letter, or where there is no
    prototype.  Negative cosines score 0; of equal ones the first name wins.
    Other columns and repeated rows stay.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    matrix = np.array([p / np.linalg.norm(p) for p in prototypes.values()], np.float32).reshape(-1, DIMENSIONS)

    @F.pandas_udf("lang_pred string, score double")
    def predict(column: pd.Series) -> pd.DataFrame:
        texts = ["" if t is None else t for t in column]
        best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
        for part in chunks(texts):
            rows = profiles(texts[part])
            norm = np.linalg.norm(rows, axis=1)
            if not len(matrix):
                continue
            cosine = rows @ matrix.T / np.maximum(norm, 1e-9)[:, None]
            best[part] = np.where(norm > 0, cosine.argmax(axis=1), len(names) - 1)
            score[part] = np.where(norm > 0, np.clip(cosine.max(axis=1), 0, 1), 0)
        return pd.DataFrame({"lang_pred": names[best], "score": score})

    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.withColumn("_found", predict("text")).select(*kept, "_found.lang_pred", "_found.score")


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    return held_out_languages(read_table(spark, folder, "documents"))


def held_out_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score); learns from ``lang`` of the rows that aren't held out.

    Held out are ids whose CRC-32 leaves 2 when divided by 4; a NULL id isn't.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    prototypes = learn_prototypes(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), prototypes).drop("text")
