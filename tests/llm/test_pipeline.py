import corpus_pipeline


def test_every_stage_keeps_the_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).toPandas(), docs.schema)
        assert docs.columns == columns
        assert 0.5 * kept < docs.count() <= kept
        kept = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == kept
    assert corpus_pipeline.run(spark, folder).count() == packed.count()


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    # Made-up texts, loaded several times.
    first, second, third = ("one text about the price of rice", "quite another one on boats", "a third on hills and snow")
    rows = [(7, first)] * 3 + [(3, first), (None, first)] + [(None, second)] * 3 + [(3, third)] * 2
    # A column of the input may have any name.
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, row_key string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(3, third, "own"), (3, first, "own"), (None, second, "own")]


def test_stages_on_an_empty_table_without_lengths(spark, data_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, row string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{data_dir}/sf0.001").columns == docs.columns
        assert stage(spark, docs, f"{data_dir}/sf0.001").count() == 0
    assert corpus_pipeline.pack(spark, docs, "").count() == 0
