"""Small literal rows with the values that each rule prescribes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadastra.functions.parse import parse_amount
from cadastra.functions.text import clean_text
from cadastra.plans.learning import activity_from_name
from cadastra.sources.enrichment import flatten_enrichment
from cadastra.sources.tables import raw_schema
from cadastra.streaming.registry_streams import raw_stream


def test_upper_casing_keeps_the_length(spark):
    row = spark.createDataFrame([("  straße  são ",)], "a string").select(clean_text("a")).first()
    assert row[0] == "STRAßE SÃO"


def test_amount_with_line_break_is_no_amount(spark):
    rows = spark.createDataFrame([("100\n",), ("100,5",)], "a string").select(parse_amount("a")).collect()
    assert rows[0][0] is None and float(rows[1][0]) == 100.5


def test_only_whole_json_objects_are_flattened(spark):
    at = dt.datetime(2024, 1, 1)
    bodies = ['{"porte":"ME"}', '{"porte":"ME"} x', '{"porte":"ME"},{}', "[1]", "{", None]
    rows = spark.createDataFrame([(str(i), b, at) for i, b in enumerate(bodies)],
                                 "cnpj_basico string, body string, carregado_em timestamp")
    assert [(r.cnpj_basico, r.porte) for r in flatten_enrichment(rows).collect()] == [("0", "ME")]


def test_stream_reads_tables_stored_as_folders(spark, scratch_dir):
    schema = raw_schema("cnaes")
    rows = spark.createDataFrame([("1", "a", dt.datetime(2024, 1, 1)), ("2", "b", dt.datetime(2024, 1, 2))], schema)
    rows.repartition(2).write.parquet(f"{scratch_dir}/cnaes.parquet")
    seen = []
    (raw_stream(spark, scratch_dir, "cnaes").writeStream.trigger(availableNow=True)
     .option("checkpointLocation", f"{scratch_dir}/checkpoint")
     .foreachBatch(lambda df, _: seen.append(df.count())).start().awaitTermination())
    assert sum(seen) == 2


def test_held_out_rows_of_an_unseen_section_are_scored(spark):
    from cadastra.plans.learning import held_out

    keys = spark.range(40).select(F.format_string("%08d", "id").alias("cnpj_basico"))
    rows = keys.select("cnpj_basico", F.col("cnpj_basico").alias("cnpj"), held_out().alias("test"))
    first = rows.where("test").first()["cnpj"]
    rows = rows.select("cnpj", "cnpj_basico", F.lit("Padaria Sol").alias("nome_fantasia"),
                       F.when(F.col("cnpj") == first, "Z").when(F.col("cnpj") % 2 == 0, "A")
                       .otherwise("B").alias("secao_real"))
    assert activity_from_name(rows).where("secao_real = 'Z'").count() == 1
