import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from keyward.llm import pieces

TEXTS = ["Hello world", "  two  spaces\n\n\ttab ç ▁ 梦 𝔘\u0000", "", None, " ", "a" * 3000, "Hello world"]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_vocabulary(pieces.default_model_path())


def test_decoding_gives_every_text_back(spark, vocabulary):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)] + [(None, "no key", "x")],
                                 "doc_id bigint, text string, lossless string")
    found = pieces.with_pieces(docs, vocabulary)
    assert found.columns == ["doc_id", "text", "tokens", "lossless"]
    rows = found.collect()
    assert all(r.lossless for r in rows) and len(rows) == len(TEXTS) + 1
    assert {r.doc_id: r.tokens for r in rows} == {r.doc_id: r.tokens for r in found.repartition(3).collect()}
    standard = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_path())
    assert [standard.decode(r.tokens) for r in rows if r.doc_id in (0, 4)] == ["Hello world", " "]
    assert found.limit(0).count() == 0


def test_segmentations_are_drawn_in_proportion_to_their_weight():
    words = [b"", b" ", b"a", b"b", b" a", b"ab", b" ab"]
    weight = np.log([1, 2, 3, 4, 5, 6, 7] + [1] * 256)
    small = pieces.Vocabulary(words + [bytes([b]) for b in range(256)], 7, weight)
    ways = {(1, 2, 3): 2 * 3 * 4, (4, 3): 5 * 4, (1, 5): 2 * 6, (6,): 7}
    size = 20_000
    drawn = Counter(map(tuple, pieces.encode(small, pa.array(["ab"] * size), np.arange(size), seed=1).to_pylist()))
    assert set(drawn) == set(ways)
    for way, mass in ways.items():
        share = mass / sum(ways.values())
        assert abs(drawn[way] / size - share) < 5 * math.sqrt(share * (1 - share) / size)
