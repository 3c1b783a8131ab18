import math
import random
from collections import Counter

import numpy as np

from keyward.llm import language


def test_code_lengths_equal_a_walk_through_the_contexts():
    rng = random.Random(6)
    texts = {0: "".join(rng.choice("abab c") for _ in range(400)), 1: "".join(rng.choice("abcdc ") for _ in range(400))}
    width = language.ORDER + 1
    rows = [(name, int.from_bytes((" " * width + text)[at:at + width].encode(), "big"))
            for name, text in texts.items() for at in range(1, len(text) + 1)]
    counted = Counter(rows)
    trees = language.context_trees(["x", "y"], *(np.array(part) for part in zip(*(
        (name, run, n) for (name, run), n in counted.items()))))
    share = {name: Counter() for name in texts}
    for (name, run), n in counted.items():
        tail = run.to_bytes(width, "big")
        for order in range(width):
            share[name][tail[language.ORDER - order:]] += n / len(texts[name])

    def bits(name, tail):
        """Code the last byte in the longest context, and escape to shorter ones."""
        if not tail:
            return trees.unseen
        seen = {}
        for byte in range(256):
            key = tail[:-1] + bytes([byte])
            most = max(share[0][key], share[1][key])
            if share[name][key] and share[name][key] >= language.LEAST_SHARE * most:
                seen[byte] = share[name][key] * len(texts[name])
        total = sum(seen.values()) + len(seen)
        if tail[-1] in seen:
            return math.log2(total / seen[tail[-1]])
        return (math.log2(total / len(seen)) if seen else 0) + bits(name, tail[1:])

    tails = [("".join(rng.choice("abcd z") for _ in range(width))).encode() for _ in range(300)]
    got = trees.place_bits(np.array([int.from_bytes(tail, "big") for tail in tails]))
    want = [[bits(name, tail) for name in texts] for tail in tails]
    assert np.allclose(got, want, atol=1e-3)


def test_learns_languages_in_spite_of_wrong_labels(spark):
    rng = random.Random(9)
    words = {"en": "the of and thing where under light".split(), "de": "der und über nicht schön auf licht".split()}
    def text(name):
        return " ".join(rng.choices(words[name], k=40))

    rows = [(n, text("en" if n % 2 else "de"), "en" if (n % 2) ^ (n % 40 == 0) else "de") for n in range(400)]
    docs = spark.createDataFrame(rows + [(None, "null id", "en"), (900, "no language", None)],
                                 "doc_id bigint, text string, lang string")
    trees = language.fit(docs)
    odd = [(1, text("en"), 1), (2, text("de").upper(), 1), (3, None, 1), (4, "", 1), (5, "12 34!", 1), (6, "Ж", 1)]
    found = language.with_language(spark.createDataFrame(odd, "doc_id bigint, text string, score int"), trees)
    assert found.columns == ["doc_id", "text", "lang_pred", "score"]
    said = {r.doc_id: (r.lang_pred, r.score) for r in found.collect()}
    assert said[1][0] == "en" and said[2][0] == "de" and said[6][0] in ("en", "de")
    assert said[3] == said[4] == said[5] == ("und", 0.0)
    nothing = language.with_language(found.select("doc_id", "text"), language.fit(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}
