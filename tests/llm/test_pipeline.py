import corpus_pipeline
from flowyard.llm.common import staged
from tests.llm.rows import invented_texts


def test_stages_take_effect_and_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = staged(stage(spark, docs, sf001), f"test-{name}")
        if name == "packing":
            assert {r.doc_id for r in out.collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
            break
        assert out.columns == docs.columns
        before, after = ({r.doc_id for r in x.select("doc_id").collect()} for x in (docs, out))
        assert after < before and out.count() == len(after)
        if name.startswith("quality"):
            clean = {d for d in before if labels.get(d) == 1}
            assert len(clean & after) > 0.95 * len(clean)
        sizes.append(len(after))
        docs = out
    assert sizes[-1] > 0.6 * sizes[0]


def test_null_and_repeated_ids_neither_lose_nor_keep_rows(spark, sf001):
    a, b, c, d = invented_texts(4)
    leak = next(r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect())
    rows = [(5, a), (5, a), (None, b), (3, b), (None, c), (5, d), (5, f"{c} {leak} {d}"), (None, f"{d} {leak} {a}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one = corpus_pipeline.one_of_each(spark, docs, sf001)
    clean = corpus_pipeline.without_benchmark(spark, one, sf001)
    assert one.columns == clean.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in clean.collect()) == sorted([(a, 5), (b, 3), (c, None), (d, 5)])


def test_empty_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    assert [stage(spark, docs, sf001).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
