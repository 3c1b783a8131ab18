import random
import tempfile

import corpus_pipeline
from keyward.llm import pieces


def test_every_stage_takes_effect(spark):
    rng = random.Random(4)
    words = [f"word{n}" for n in range(300)]

    def prose(size):
        return " ".join(rng.choices(words, k=size))

    # Made-up texts; "zork" stands for an insult.
    passage, item = prose(60), prose(30)
    docs = [(n, prose(80) + (" zork zork" if n % 4 == 0 else "")) for n in range(400)]
    labels = [(n, 1, int(n % 4 == 0)) for n in range(400)]
    copied = prose(200)
    before, behind = prose(90), prose(90)
    docs += [(1000, copied), (1001, copied + " more"), (1002, passage), (1003, f"{before}. {passage}. {behind}"),
             (1004, prose(20) + " " + item), (1005, None)]
    base = tempfile.mkdtemp(prefix="keyward-corpus-")
    rows = [(*doc, "en", "s", len(doc[1] or "")) for doc in docs]
    tables = {"documents": (rows, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
              "labels": (labels, "doc_id bigint, quality int, toxic int"),
              "benchmark": ([(1, item)], "item_id bigint, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{base}/{name}.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, base).collect()}
    assert not any(n % 4 == 0 for n in found if n < 400) and sum(n < 400 for n in found) == 300
    assert 1000 in found and 1001 not in found and 1004 not in found and 1005 in found
    assert all(r.lossless for r in found.values())
    vocabulary = pieces.load_vocabulary(pieces.default_model_path())
    text = {n: b"".join(vocabulary.pieces[i] for i in found[n].tokens).decode()[1:] for n in (1000, 1002, 1003)}
    assert text[1000] == copied and text[1002] == passage
    assert text[1003] == f"{before}. . {behind}"
