import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from ridgeline.llm.documents import keep_documents, text_digest


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_stage_keeps_the_columns_and_adds_no_rows(spark, data_dir, scratch, folder):
    tables = f"{data_dir}/{folder}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, n = docs.columns, docs.count()
    for k, (_, step) in enumerate(corpus_pipeline.STAGES):
        step(spark, docs, tables).write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        if k < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            assert 0 < docs.count() <= n
            n = docs.count()
    assert docs.select("doc_id").distinct().count() <= n
    assert docs.filter("piece = 0").count() == n


def test_stages_keep_columns_that_clash_with_their_own(spark, data_dir, make_docs):
    docs = make_docs([(1, "write to ann@example.org"), (1, "write to ann@example.org"), (2, None), (3, "")])  # made up
    for name in ("document", "_document", "quality_score", "personal_data", "digest", "a.b"):
        docs = docs.withColumn(name, F.lit(f"own {name}"))
    columns = docs.columns
    for _, step in corpus_pipeline.STAGES[1:4]:
        docs = step(spark, docs, data_dir)
        assert docs.columns == columns
    rows = {r["doc_id"]: r for r in docs.collect()}
    assert sorted(rows) == [1, 3] and rows[1]["text"] == "write to [EMAIL]"
    assert all(r[name] == f"own {name}" for r in rows.values() for name in columns[5:])


def test_equal_ids_and_texts_leave_the_same_row_in_any_order(make_docs):
    sites = F.array(*[F.lit(f"site {k}") for k in range(6)])
    docs = make_docs([(1, "one text")] * 2).withColumn("source", F.explode(sites))
    kept = docs.select("doc_id", text_digest().alias("digest")).distinct()
    left = [keep_documents(d, kept).collect() for d in (docs.coalesce(1), docs.orderBy("source"), docs.orderBy(F.desc("source")))]
    assert len(left[0]) == 1 and left[0] == left[1] == left[2]
