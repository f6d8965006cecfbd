import os

import numpy as np
import pytest

from paddock.llm.common import read_table
from paddock.llm.language_id import held_out_languages, identify, learn_prototypes, letter_vector, profiles


def test_profile_binds_rotated_letters():
    space, a, b = (letter_vector(ord(c)) for c in " ab")
    expected = np.roll(space, 2) * np.roll(a, 1) * b + np.roll(a, 2) * np.roll(b, 1) * space
    got = profiles(["", "Ab", "..ab--", "12", "ab ab"])
    assert (got[1] == expected).all() and (got[2] == expected).all() and not got[0].any() and not got[3].any()
    crossing = np.roll(b, 2) * np.roll(space, 1) * a
    assert (got[4] == 2 * expected + crossing).all()


def test_held_out_accuracy(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    found = held_out_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and length(lang) > 0").toPandas()
    assert len(found) > 100 and (found.lang == found.lang_pred).mean() > 0.95 and found.score.between(0, 1).all()


@pytest.mark.parametrize("labels", [True, False])
def test_odd_rows(spark, labels):
    rows = [(1, "the old house on the hill", "en", "x"), (2, "das alte Haus auf dem Berg", "de", "x"), (2, "das alte Haus auf dem Berg", "de", "x"),
            (3, None, "de", "x"), (4, "", None, "x"), (5, "12 !!", "en", None), (None, "q", None, None), (6, "the hill " * 100_000, None, "x")]
    docs = spark.createDataFrame([(*r[:2], r[2] if labels else None, r[3]) for r in rows], "doc_id long, text string, lang string, lang_pred string")
    found = identify(docs, learn_prototypes(docs)).collect()
    by_id = {r.doc_id: r.lang_pred for r in found}
    assert len(found) == len(rows) and by_id[3] == by_id[4] == by_id[5] == "und"
    assert (by_id[1], by_id[2], by_id[6]) == (("en", "de", "en") if labels else ("und",) * 3)


def test_no_rows(spark):
    assert held_out_languages(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
