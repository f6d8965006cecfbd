import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from paddock.llm import token_alignment
from paddock.llm.sentencepiece_bpe import read_model
from paddock.llm.token_alignment import Aligner, byte_alphabet, token_links

ODD = ["", " ", "a", "a ", " a", "  two  spaces ", "a \n b\n c\t d \x1f e   f", "▁mark a▁b", "x▁", "<0x0A><s></s><|endoftext|>", "\x00\t\n",
       "漢字 😀 é é 龘龘 ​", "a" * 3000, "漢" * 500, " " * 2001, "it's the end of the line's " * 5000]


@pytest.fixture(scope="module")
def models():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read(), read_model()


@pytest.fixture(scope="module")
def whole(models):
    """Groups of a text, from the bytes of all its tokens."""
    a, b, byte = Tokenizer.from_str(models[0]), SentencePieceProcessor(model_proto=models[1]), byte_alphabet()
    a.encode_special_tokens = True

    def groups(text):
        if not text:
            return []
        sides, ends = [], []
        piece = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        for ids, raw in ((a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(byte[c] for c in a.id_to_token(i))), (b.encode(text), piece)):
            at, own = 0, {}
            for i in ids:
                at += len(raw(i))
                own[at] = i
            if b"".join(map(raw, ids)) != (" " + text).encode():
                return []
            sides.append(own)
            ends.append(set(own))
        out, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            out.append([[own[at] for at in range(start + 1, end + 1) if at in own] for own in sides])
            start = end
        return out

    return groups


def as_text(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)


def test_parts_align_as_whole_texts(models, whole, monkeypatch):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices("ab  \n\t\r▁aéü漢字😀x1<>0A's\x00　the" if i % 2 else "ab  \n\té漢😀1's,. the", k=rng.randrange(60))) for i in range(4000)]
    monkeypatch.setattr(token_alignment, "REMEMBERED", 2000)
    known = Aligner(*models)
    for at in range(0, len(texts), 100):
        for text, (n_a, n_b, n_groups, n_links, groups, pairs, times) in zip(texts[at:at + 100], known.align(texts[at:at + 100])):
            expected = whole(text)
            assert groups == as_text(expected), text
            assert (n_a, n_b, n_groups) == (sum(len(a) for a, _ in expected), sum(len(b) for _, b in expected), len(expected))
            assert n_links == sum(times) == sum(len(a) * len(b) for a, b in expected) and len(set(pairs)) == len(pairs)


@pytest.mark.parametrize("frequent", [1, 20, 200_000])
def test_counts_over_the_corpus(spark, models, whole, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    rows = [(i, t, 9) for i, t in enumerate([*ODD, None, "the lines end", "It ends", "the end"] + ["the end of it"] * 30)] + [(None, "no id", 9), (2, "a", 9)]
    links = [Counter((a, b) for x, y in whole(t) for a in x for b in y) for _, t, _ in rows]
    docs = Counter(pair for own in links for pair in own)
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    expected = []
    for (doc_id, text, _), own in zip(rows, links):
        groups = whole(text)
        expected.append((doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(own.values()),
                         sum(n for p, n in own.items() if docs[p] == most[p[0]]), sum(n * docs[p] for p, n in own.items()),
                         hashlib.sha256(as_text(groups).encode()).hexdigest() if groups else ""))
    found = token_links(spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3), *models).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_no_rows(spark, models):
    assert token_links(spark.createDataFrame([], "doc_id long, text string"), *models).collect() == []
