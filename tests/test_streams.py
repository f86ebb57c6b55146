"""Streaming jobs: results equal the batch models whatever the micro-batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadastra.plans.capital_history import capital_history
from cadastra.plans.registry import RunParams
from cadastra.plans.staging import stg_estabelecimentos
from cadastra.streaming import registry_streams as streams
from tests.compare import Counter, _norm
from tests.conftest import data_dir

AUDIT = ("atualizado_em", "execucao_id")


def _bag(df, drop=AUDIT):
    cols = [c for c in df.columns if c not in drop]
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


def _landing(spark, table, folder, pieces=5):
    """Split a raw table into several files, newest rows first, so that
    late rows arrive in later micro-batches."""
    raw = spark.read.parquet(f"{data_dir('odd')}/{table}.parquet")
    bucket = (F.abs(F.hash("carregado_em", *raw.columns[:2])) % pieces)
    (raw.withColumn("_piece", bucket).repartition(pieces, "_piece").drop("_piece")
     .write.mode("overwrite").parquet(f"{folder}/{table}"))
    return raw


def test_establishments_stream_matches_batch(spark, scratch_dir):
    raw = _landing(spark, "estabelecimentos", f"{scratch_dir}/land")
    p = RunParams()
    job = streams.EstablishmentsStream(spark, f"{scratch_dir}/out", p.run_at, p.run_id)
    stream = streams.raw_stream(spark, f"{scratch_dir}/land", "estabelecimentos",
                                max_files_per_trigger=1)
    job.run(stream, f"{scratch_dir}/cp")
    assert len(job.target.versions()) > 1
    expected = stg_estabelecimentos(raw, p.run_at, p.run_id)
    assert _bag(job.target.latest()) == _bag(expected)
    counts = expected.groupBy("uf").agg(
        F.count(F.lit(1)).alias("estabelecimentos"),
        F.count_if(F.col("cod_situacao_cadastral") == "02").alias("ativos"))
    assert _bag(job.counts.latest().select("uf", "estabelecimentos", "ativos")) == _bag(counts)
    # A restart with nothing new changes nothing.
    before = job.target.versions()
    job.run(streams.raw_stream(spark, f"{scratch_dir}/land", "estabelecimentos"), f"{scratch_dir}/cp")
    assert job.target.versions() == before


def test_capital_history_stream_matches_batch(spark, scratch_dir):
    raw = _landing(spark, "empresas", f"{scratch_dir}/land")
    job = streams.CapitalHistoryStream(spark, f"{scratch_dir}/out")
    job.run(streams.raw_stream(spark, f"{scratch_dir}/land", "empresas", max_files_per_trigger=1),
            f"{scratch_dir}/cp")
    assert len(job.history.versions()) > 1
    assert _bag(job.history.latest(), ()) == _bag(capital_history(raw), ())


def test_late_arrivals_flag_older_rows(spark, scratch_dir):
    import glob
    import time

    import pyarrow.parquet as pq

    land = f"{scratch_dir}/land"
    raw = spark.read.parquet(f"{data_dir('odd')}/empresas.parquet")
    newest = raw.agg(F.max("carregado_em")).first()[0]
    raw.where(F.col("carregado_em") == F.lit(newest)).coalesce(1).write.parquet(f"{land}/empresas/a")
    time.sleep(1.5)
    raw.where(F.col("carregado_em") < F.lit(newest)).coalesce(1).write.parquet(f"{land}/empresas/b")
    job = streams.LateArrivalsStream(spark, f"{scratch_dir}/out", "empresas")
    stream = (spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1)
              .option("recursiveFileLookup", "true").parquet(f"{land}/empresas"))
    job.run(job.with_arrival_order(stream), f"{scratch_dir}/cp")
    row = job.totals(spark).first()
    assert row["linhas"] == raw.count()
    seen, late = {}, 0
    for folder in ("a", "b"):
        for path in sorted(glob.glob(f"{land}/empresas/{folder}/*.parquet")):
            table = pq.read_table(path).to_pylist()
            for r in table:
                key = (r["cnpj_basico"] or "").strip(" \u00a0") if r["cnpj_basico"] is not None else None
                stamp = r["carregado_em"]
                if key in seen and stamp < seen[key]:
                    late += 1
                seen[key] = max(seen.get(key, stamp), stamp)
    assert row["atrasadas"] == late


def test_late_rows_within_one_file(spark, scratch_dir):
    # Made-up rows: a key re-sent at an older stamp after a newer one.
    import datetime as dt
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("001", "A", None, None, None, None, None, t2), ("001", "A", None, None, None, None, None, t1),
            ("002", "B", None, None, None, None, None, t1), ("002", "B", None, None, None, None, None, t2)]
    schema = spark.read.parquet(f"{data_dir('odd')}/empresas.parquet").schema
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch_dir}/land/empresas")
    job = streams.LateArrivalsStream(spark, f"{scratch_dir}/out", "empresas")
    job.run(job.with_arrival_order(streams.raw_stream(spark, f"{scratch_dir}/land", "empresas")),
            f"{scratch_dir}/cp")
    assert job.totals(spark).first()["atrasadas"] == 1
