"""Streams that stop in the middle of a write end equal to those that never did."""

from pyspark.sql import functions as F

from rowsmith import streaming as st


def test_cut_off_batches_and_compactions_are_written_again(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "out", "ckpt"))

    def run():
        stream = st.read_landing(spark, landing, spark.range(0).withColumn("k", F.lit("")).schema)
        counts = stream.groupBy("k").agg(F.count("*").alias("n"))
        st.start_keyed_updates(counts, out, ckpt).awaitTermination()

    rows = spark.range(100).withColumn("k", (F.col("id") % 3).cast("string"))
    rows.where("id < 50").write.mode("append").parquet(landing)
    # A writer that was killed leaves part of its rows behind and no mark.
    cut_off = spark.createDataFrame([("0", 1)], "k string, n long")
    cut_off.write.parquet(f"{out}/batch_id=0/attempt=a0")
    run()
    cut_off.write.parquet(f"{out}/_compacted/batch_id=0/attempt=a0")
    assert st.compact_keyed_snapshot(spark, out, ["k"]) == 0
    rows.where("id >= 50").write.mode("append").parquet(landing)
    cut_off.write.parquet(f"{out}/batch_id=1/attempt=a0")
    run()
    cut_off.write.parquet(f"{out}/_compacted/batch_id=1/attempt=a0")
    found = st.read_keyed_snapshot(spark, out, ["k"]).collect()
    assert sorted(map(tuple, found)) == [("0", 34), ("1", 33), ("2", 33)]


def test_a_feed_batch_that_was_cut_off_arrives_whole(spark, tmp_path):
    landing, good, bad, ckpt = (str(tmp_path / name) for name in ("landing", "good", "bad", "ckpt"))
    lines = spark.range(20).select(F.lit("f").alias("file_name"), F.col("id").alias("line_number"),
                                   F.lit("short,line").alias("value"))
    lines.write.parquet(landing)
    lines.limit(3).withColumn("reason", F.lit("x")).write.parquet(f"{bad}/batch_id=0/attempt=a0")
    stream = st.read_landing(spark, landing, lines.schema)
    st.start_feed_ingest(stream, good, bad, ckpt).awaitTermination()
    assert st.read_appended(spark, bad).count() == 20
    assert st.read_appended(spark, good).count() == 0
