import itertools
import math
import random

import numpy as np

from keyward.llm import quality


def test_chances_equal_a_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    field = quality.LineField(rng.normal(size=quality.WEIGHTS), rng.normal(size=(2, 2)), 0.5)
    row = np.repeat([0, 2, 3], [1, 7, 4])
    code = rng.integers(0, 1 << 21, len(row))
    good = field.weight[quality._active(row, code)].sum(1)
    got = field.good(row, code)
    for text in (0, 2, 3):
        at = np.flatnonzero(row == text)
        total, chance = 0.0, np.zeros(len(at))
        for labels in itertools.product((0, 1), repeat=len(at)):
            weight = math.exp(sum((1 if y else -1) * g / 2 for y, g in zip(labels, good[at]))
                              + sum(field.link[a, b] for a, b in zip(labels, labels[1:])))
            total += weight
            chance += weight * np.array(labels)
        assert np.allclose(got[at], chance / total)


def test_learns_noisy_lines(spark):
    rng = random.Random(1)
    words = ["river", "stone", "light", "morning", "walked", "under", "a", "of", "house"]
    def line(good):
        text = " ".join(rng.choices(words, k=rng.randrange(5, 12)))
        return text + "." if good else text.upper().replace(" ", "!! ") + "!!"

    def document(good):
        return "\n".join(line(good) for _ in range(rng.randrange(1, 9)))

    sample = spark.createDataFrame([(document(n % 4 > 0), int(n % 4 > 0)) for n in range(300)], "text string, label int")
    field = quality.fit(sample, steps=60)
    docs = [(0, document(True), 1), (1, document(False), 1), (2, None, 1), (3, "", 1), (4, "\n \n", 1),
            (5, "\n".join([line(True)] * 3000), 1)]
    found = quality.quality_scores(spark.createDataFrame(docs, "doc_id int, text string, score int"), field)
    assert found.columns == ["doc_id", "text", "score"]
    score = {r.doc_id: r.score for r in found.collect()}
    assert score[0] > 0.8 and score[1] < 0.2 and score[5] > 0.8 and score[2] == score[3] == score[4] == 0.75
    assert quality.quality_scores(found.limit(0), quality.fit(sample.limit(0))).count() == 0
