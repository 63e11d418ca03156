import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from keyflow.operators.udf import aggregate_with_partials, flat_map, keyed_process, map_batches
from keyflow.plans.text import sliding_counts
from keyflow.sources.lines import text_line_stream
from keyflow.streaming.runner import run_until_caught_up


def test_map_batches_runs_setup_once_per_task(spark):
    df = spark.range(0, 1000, numPartitions=4).select(F.col("id"))

    def make():
        offset = 10
        return lambda pdf: pd.DataFrame({"id": pdf["id"], "y": pdf["id"] + offset})

    out = map_batches(df, make, "id long, y long")
    assert out.filter(F.col("y") != F.col("id") + 10).count() == 0 and out.count() == 1000


def test_flat_map_emits_zero_or_more_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (2, ""), (3, "c")], "k long, s string")
    out = flat_map(df, lambda r: [(r["k"], w) for w in r["s"].split()], "k long, w string")
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (1, "b"), (3, "c")]


def test_user_aggregate_from_partials_equals_direct(spark):
    rows = [(1 if i % 3 else 2, float(i)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v double").repartition(6)

    def partial(g):
        return pd.DataFrame({"k": [g["k"].iloc[0]], "s": [g["v"].sum()], "n": [len(g)]})

    def merge(g):
        return pd.DataFrame({"k": [g["k"].iloc[0]], "mean": [g["s"].sum() / g["n"].sum()]})

    out = {r.k: r.mean for r in aggregate_with_partials(df, ["k"], partial, merge, "k long, s double, n long", "k long, mean double").collect()}
    want = {r.k: r.m for r in df.groupBy("k").agg(F.avg("v").alias("m")).collect()}
    assert out.keys() == want.keys() and all(abs(out[k] - want[k]) < 1e-9 for k in out)


def test_keyed_process_sees_rows_in_order(spark):
    df = spark.createDataFrame([(1, 3, 30), (1, 1, 10), (1, 2, 20), (2, 1, 5)], "k long, seq long, v long")

    def fn(pdf):
        return pdf.assign(running=pdf["v"].cumsum())[["k", "seq", "running"]]

    got = sorted(tuple(r) for r in keyed_process(df, ["k"], ["seq"], fn, "k long, seq long, running long").collect())
    assert got == [(1, 1, 10), (1, 2, 30), (1, 3, 60), (2, 1, 5)]


def test_text_line_stream_reads_landing_files(spark):
    root = tempfile.mkdtemp(prefix="kf-lines-")
    landing = os.path.join(root, "in")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.txt"), "w") as f:
        f.write("a b a\n\nc\n")
    counts = sliding_counts(text_line_stream(spark, landing))
    run_until_caught_up(
        counts.writeStream.outputMode("complete").format("memory").queryName("kf_line_counts").option("checkpointLocation", os.path.join(root, "ck"))
    )
    total = spark.sql("SELECT sum(count) FROM kf_line_counts").collect()[0][0]
    assert total == 5 * 5


def test_stream_table_reads_a_stored_table_as_a_stream(spark, sf_dir):
    from keyflow.sources.tables import stream_table

    root = tempfile.mkdtemp(prefix="kf-stream-table-")
    stream = stream_table(spark, sf_dir, "products", max_files_per_trigger=1)
    run_until_caught_up(
        stream.writeStream.format("memory").queryName("kf_products").option("checkpointLocation", os.path.join(root, "ck"))
    )
    assert spark.sql("SELECT count(*) FROM kf_products").collect()[0][0] == spark.read.parquet(f"{sf_dir}/products.parquet").count()


def test_stream_table_reads_a_folder_of_part_files(spark, sf_dir, tmp_path):
    from keyflow.sources.tables import read_table, stream_table

    read_table(spark, sf_dir, "products").repartition(4).write.parquet(str(tmp_path / "products.parquet"))
    query = stream_table(spark, str(tmp_path), "products").writeStream.format("memory").queryName("parted").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("parted").count() == read_table(spark, sf_dir, "products").count()


def test_extreme_epochs_parse_without_an_error(spark):
    from keyflow.functions.parse import parse_key_epoch

    rows = spark.createDataFrame([(f"k,{n}",) for n in (-(2**63), 2**63 - 1, 2**63)], "line string").select(parse_key_epoch("line").alias("p"))
    assert [(r.p.ok, r.p.ts_ms, r.p.event_ts) for r in rows.collect()] == [(True, -(2**63), None), (True, 2**63 - 1, None), (False, None, None)]
