from pathlib import Path

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    start = spark.read.parquet(f"{folder}/documents.parquet")
    docs, counts = start, [start.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == start.columns, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > start.count() / 2
    out = corpus_pipeline.run(spark, folder)
    assert out.count() == counts[-1] and {"token_ids", "n_tokens"} <= {*out.columns}


def test_empty_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0


def test_nothing_else_imports_the_corpus_operators():
    root = Path(corpus_pipeline.__file__).parent
    files = [p for p in root.glob("zonal/**/*.py") if "llm" not in p.parts]
    assert files and not any("zonal.llm" in p.read_text() for p in files)
