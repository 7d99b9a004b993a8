"""Every pipeline stage on documents with copies, secrets and odd rows. The secret is made up for the test."""

import corpus_pipeline
from netspend.llm.common import load, stored

SECRET = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"


def test_stages_keep_clean_documents(spark, sf001):
    table = load(spark, sf001, "documents")
    clean = (load(spark, sf001, "labels").where("toxic = 0").join(table, "doc_id").where("lang = 'en' and n_chars between 900 and 3000")
             .orderBy("doc_id").select("text").limit(3).collect())
    one, two, three = (r.text for r in clean)
    texts = [one, one.replace(" ", "  "), f"{one} added", two, f"{three}\napi_key = \"{SECRET}\"", None, "", None]
    docs = spark.createDataFrame([(i, t, None if i % 2 else "en", "s", None) for i, t in enumerate(texts)], table.schema)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf001), name)
        kept[name] = sorted({r.doc_id for r in docs.select("doc_id").collect()})
        assert name == "packing" or docs.columns == table.columns
        if name == "secret_values":
            found = {r.doc_id: r.text for r in docs.collect()}
            assert found[0] == one and found[3] == two and SECRET not in found[4] and found[4].startswith(three[:500])
    assert kept == {"toxic": [*range(8)], "exact_copies": [0, 2, 3, 4, 5], "near_copies": [0, 3, 4, 5],
                    "secret_values": [0, 3, 4, 5], "packing": [0, 3, 4, 5]}


def test_stages_of_nothing(spark, sf001):
    nothing = load(spark, sf001, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, nothing, sf001).count() == 0, name
