"""A store bucketed by source: appends read the buckets of their own reports only."""

from pyspark.sql import functions as F

from docsift.operators import store as store_ops

ROW = "doc_id string, source string, chunk_index long, chunk_text string"


def made(spark, sources, indexes):
    """Made-up store rows."""
    return spark.createDataFrame([(f"{s}_{i}", s, i, "text") for s in sources for i in indexes], ROW)


def with_vectors(rows):
    return rows.withColumn("embedding", F.array(F.lit(1.0), F.lit(2.0)))


def test_appends_add_each_key_once(spark, tmp_path):
    path = f"{tmp_path}/store"
    store_ops.create_bucketed(spark, path)
    assert store_ops.read_buckets(spark, path).count() == 0
    for sources, indexes in (("abcdef", range(3)), ("efgh", range(1, 5)), ("abcdef", range(3))):
        made(spark, sources, indexes).write.parquet(f"{tmp_path}/{sources}-{indexes.stop}", mode="overwrite")
        rows = spark.read.parquet(f"{tmp_path}/{sources}-{indexes.stop}")
        store_ops.append_to_buckets(with_vectors(store_ops.new_to_buckets(rows, path)), path)
        store_ops.create_bucketed(spark, path)  # leaves the rows alone
    got = sorted((r.source, r.chunk_index) for r in store_ops.read_buckets(spark, path).collect())
    assert got == sorted({(s, i) for s in "abcdef" for i in range(3)} | {(s, i) for s in "efgh" for i in range(1, 5)})


def test_new_rows_leave_other_buckets_and_the_store_in_place(spark, tmp_path):
    path = f"{tmp_path}/store"
    store_ops.append_to_buckets(with_vectors(made(spark, [f"s{i}" for i in range(200)], range(5))), path)
    made(spark, ["s7", "new"], range(6)).write.parquet(f"{tmp_path}/new")
    rows = store_ops.new_to_buckets(spark.read.parquet(f"{tmp_path}/new"), path)
    assert sorted(r.doc_id for r in rows.collect()) == [*[f"new_{i}" for i in range(6)], "s7_5"]
    near = store_ops.read_buckets(spark, path, rows)
    assert near.select(F.input_file_name().alias("f")).distinct().count() <= 2
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "bucket" in plan
    executed = rows._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in executed  # only new keys travel, to where the store's rows are
