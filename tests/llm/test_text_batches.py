"""How much text a Python worker gets at once."""

import pyarrow as pa
from pyspark.sql import functions as F

from lakeworks.llm import phrase_index, shingle_join, tables


def test_long_texts_go_to_python_a_few_at_a_time(spark, monkeypatch):
    docs = spark.range(0, 12, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', 200000)").alias("text"))
    before = spark.conf.get(tables.BATCH_SETTING)

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    sizes = [r["size"] for r in tables.stored_by_batches(docs.mapInArrow(measure, "size long"), "sizes").collect()]
    assert sum(sizes) > 12_000_000 and max(sizes) < tables.BATCH_BYTES + 1_100_000  # a text is never cut

    limits, write = {}, tables.stored

    def note(df, name):
        limits[name] = int(spark.conf.get(tables.BATCH_SETTING))
        return write(df, name)

    monkeypatch.setattr(tables, "stored", note)
    few = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, None)], "doc_id long, text string")
    assert {r.doc_id for i in phrase_index.build_index(few).collect() for r in few.collect() if r.doc_id in i.doc_ids} == {1, 2, 3}
    assert {r.doc_id: r.component_id for r in shingle_join.similar_classes(few).collect()} == {1: 1, 2: 1, 3: 3}
    assert limits == dict.fromkeys(["phrase-index", "shingle-sets"], tables.BATCH_BYTES)
    assert spark.conf.get(tables.BATCH_SETTING) == before
