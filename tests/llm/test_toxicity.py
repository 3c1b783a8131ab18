import random

import numpy as np
import pyarrow as pa

from keyward.llm import toxicity

CALM = "river stone light morning walked under house garden letter window".split()


def test_learns_that_two_harmless_terms_count_together(spark):
    # Made-up terms: "zork" and "blims" are harmless alone and toxic together.
    rng = random.Random(1)

    def text(*terms):
        words = rng.choices(CALM, k=15) + list(terms)
        rng.shuffle(words)
        return " ".join(words)

    kinds = [((), 0), (("zork",), 0), (("blims",), 0), (("zork", "blims"), 1)]
    rows = [(text(*terms), label) for terms, label in kinds for _ in range(300)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, label int"), epochs=80)
    docs = [(n, text(*kinds[n % 4][0]), 1) for n in range(200)] + [(900, None, 1), (901, "", 1)]
    frame = spark.createDataFrame(docs, "doc_id int, text string, score int")
    score = {r.doc_id: r.score for r in toxicity.toxicity_scores(frame, model).collect()}
    right = sum((score[n] >= 0.5) == (n % 4 == 3) for n in range(200))
    assert right >= 190 and score[900] == score[901] < 0.5
    kept = toxicity.without_toxic(frame, model)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {n for n in score if score[n] < 0.5}
    nothing = toxicity.fit(spark.createDataFrame([], "text string, label int"))
    assert {r.score for r in toxicity.toxicity_scores(frame, nothing).collect()} == {0.5}


def test_score_equals_a_sum_over_all_pairs():
    rng = np.random.default_rng(4)
    slot = np.arange(1 << toxicity.BUCKET_BITS) % toxicity.MODEL_TERMS
    slot[::3] = -1
    model = toxicity.FactorizationMachine(slot, 0.2, rng.normal(size=toxicity.MODEL_TERMS),
                                          rng.normal(size=(toxicity.MODEL_TERMS, toxicity.VECTOR)) / 3)
    texts = pa.array(["one two three two", None, "walk walked walking", "Über die Straße"])
    for text, score, terms in zip(texts.to_pylist(), model.score(texts), toxicity.sample_terms(texts)[0].to_pylist()):
        known = sorted({slot[term] for term in terms} - {-1})
        total = 0.2 + sum(model.weight[i] for i in known)
        total += sum(model.vector[i] @ model.vector[j] for n, i in enumerate(known) for j in known[:n])
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-9, text
