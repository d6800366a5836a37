"""The filtering steps of a corpus pipeline, alone and in a row, on small made-up documents."""

import random

from lakeworks.llm import phrase_index, shingle_join

SCHEMA = "doc_id long, text string, source string, near string, private string"


def text(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(5)) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, f"host{i % 2}", "n", None) for i, t in texts], SCHEMA)


def test_one_document_of_each_class_stays(spark):
    near = text(1) + " end"
    docs = frame(spark, [(5, text(1)), (3, near), (9, near), (4, text(2)), (6, None), (7, ""), (8, None)])
    kept = shingle_join.keep_first(docs, 80, 5)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 6, 7, 8]


def test_documents_with_benchmark_passages_go(spark):
    passage = text(3, 12)
    docs = frame(spark, [(1, f"{text(4)} {passage} {text(5)}"), (2, text(6)), (3, None), (4, ""), (2, text(6))])
    items = spark.createDataFrame([("a", passage), ("b", None), ("c", "")], "item_id string, text string")
    kept = phrase_index.keep_clean(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 2, 3, 4]
