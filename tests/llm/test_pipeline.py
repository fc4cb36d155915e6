import corpus_pipeline
from tests.llm.rows import PASSAGE, as_tables, documents


def test_stages_keep_all_columns_and_survive_odd_rows(spark, tmp_path):
    items = spark.createDataFrame([(1, PASSAGE)], "item_id int, text string")
    df = documents(spark)
    folder = as_tables(df, tmp_path, benchmark=items)
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        out = stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
        assert out.columns == df.columns and 0 < out.count() < 17
        empty = as_tables(df.limit(0), tmp_path / str(k), benchmark=items)
        assert stage(spark, spark.read.parquet(f"{empty}/documents.parquet"), folder).count() == 0


def test_whole_run_drops_what_it_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    pieces = corpus_pipeline.run(spark, sf001)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert 0.5 * docs.count() < len(kept) < docs.count()
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 0").collect()
    assert sum(r.doc_id in kept for r in labels) < 0.3 * len(labels)
