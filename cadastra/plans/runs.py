"""Whole registry runs that write their tables.

``run_registry`` writes the capital history first, then the seven staging
tables, the three dimensions and the fact, and the quality report last.
Each written table is read back and replaces the lazy model in the
``Registry``, so later models build on the stored tables: lineage stays
short, and a failing check never touches a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.quality import union_all
from cadastra.operators.sampling import coherent_sample
from cadastra.plans import quality
from cadastra.plans.registry import Registry, RunParams
from cadastra.sources.files import write_csv

BUILD_ORDER = [
    "capital_history_snapshot",
    "stg_empresas", "stg_estabelecimentos", "stg_socios", "stg_simples",
    "stg_cnaes", "stg_naturezas", "stg_enrichment",
    "dim_cnae", "dim_natureza_juridica", "dim_empresa",
    "active_companies_fact",
]


def _persist(reg: Registry, spark: SparkSession, name: str, df: DataFrame, out: str) -> DataFrame:
    path = f"{out}/{name}"
    df.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    reg.__dict__[name] = stored
    return stored


def run_registry(spark: SparkSession, raw: dict[str, DataFrame], out: str,
                 params: RunParams | None = None) -> DataFrame:
    """Build and write every model, then the quality report.

    Returns one row per written table with its row count, counted from
    the stored table. Rerunning with the same inputs and parameters
    rewrites the same rows.
    """
    reg = Registry(raw, params)
    stored = {}
    for name in BUILD_ORDER:
        stored[name] = _persist(reg, spark, name, getattr(reg, name), out)
    stored["quality_report"] = _persist(reg, spark, "quality_report",
                                        quality.quality_report(reg), out)
    return union_all([
        df.agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name, df in stored.items()])


SAMPLE_TABLES = ["empresas", "estabelecimentos", "socios", "simples", "cnaes", "naturezas"]


def write_sample(spark: SparkSession, raw: dict[str, DataFrame], out: str,
                 n: int | None = 10000) -> tuple[dict[str, DataFrame], DataFrame]:
    """Draw a coherent sample, write each table as CSV and as Parquet, and
    return the stored sample tables with a per-table report of kept and
    dropped rows. The Parquet copy pins the sample, so every later step
    sees the same rows."""
    sample = coherent_sample(raw, n)
    stored: dict[str, DataFrame] = {}
    report = []
    for name in SAMPLE_TABLES + (["respostas_api"] if "respostas_api" in sample else []):
        df = sample[name]
        df.write.mode("overwrite").parquet(f"{out}/parquet/{name}")
        stored[name] = spark.read.parquet(f"{out}/parquet/{name}")
        if name == "respostas_api":
            continue
        write_csv(stored[name], f"{out}/csv/{name}")
        dropped = sample.get(f"{name}__dropped")
        kept = stored[name].agg(F.count(F.lit(1)).alias("linhas"))
        if dropped is None:
            kept = kept.withColumn("descartadas", F.lit(0).cast("long"))
        else:
            kept = union_all([
                kept.withColumn("descartadas", F.lit(None).cast("long")),
                dropped.agg(F.lit(None).cast("long").alias("linhas"),
                            F.count(F.lit(1)).alias("descartadas")),
            ]).agg(F.max("linhas").alias("linhas"), F.max("descartadas").alias("descartadas"))
        report.append(kept.select(F.lit(name).alias("tabela"), "linhas", "descartadas"))
    return stored, union_all(report)


def run_sampled(spark: SparkSession, raw: dict[str, DataFrame], out: str,
                n: int | None = 10000, params: RunParams | None = None) -> DataFrame:
    """Sample first, then build and write every model on the sample alone.
    Returns the stored active-company fact of the sample."""
    stored, _ = write_sample(spark, raw, f"{out}/sample", n)
    run_registry(spark, stored, f"{out}/tables", params)
    return spark.read.parquet(f"{out}/tables/active_companies_fact")


EXTRACT_ENTITIES = ["empresas", "estabelecimentos", "socios", "simples", "cnaes", "naturezas"]


def land_extracts(spark: SparkSession, extract_root: str, raw_root: str, loaded_at) -> DataFrame:
    """Find each entity's extract files at any depth under ``extract_root``,
    read them by fixed layout, stamp them with ``loaded_at`` and replace the
    raw table ``raw_root/<entity>.parquet``. An entity with no file keeps
    its old table. Returns the rows landed per entity read."""
    from cadastra.sources.files import has_extract, land_raw, read_extract

    counts = []
    for entity in EXTRACT_ENTITIES:
        if not has_extract(spark, extract_root, entity):
            continue
        path = f"{raw_root.rstrip('/')}/{entity}.parquet"
        land_raw(read_extract(spark, extract_root, entity), loaded_at, path)
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("linhas"))
                      .select(F.lit(entity).alias("entidade"), "linhas"))
    if not counts:
        return spark.createDataFrame([], "entidade string, linhas long")
    return union_all(counts)
