"""Structured Streaming jobs over raw registry rows as they land.

Every job reads raw rows with ``readStream`` and applies each micro-batch
in ``foreachBatch``. Stream progress lives in the query's checkpoint
location; table state lives in versioned folders, one per micro-batch id,
committed by an atomic rename. A micro-batch that is re-executed after a
failure finds its version already committed and does nothing, so a
restart neither loses nor double-counts rows.

Results never depend on how rows are split into micro-batches or in what
order they arrive: each merge keeps, per key, the row a full build would
keep (greatest load stamp, ties broken on the remaining columns).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra import domains
from cadastra.functions.text import strip_spaces
from cadastra.operators.history import versions_from_loads
from cadastra.operators.relational import dedup_latest, stamp_audit
from cadastra.plans import staging
from cadastra.plans.capital_history import CHECKED, HISTORY_COLUMNS, capital_source
from cadastra.sources.tables import NATURAL_KEYS, raw_schema
from cadastra.sources.workspace import is_folder, list_dirs, path_exists, rename_path

TS = "carregado_em"


def raw_stream(spark: SparkSession, root: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw table ``name`` landing under ``root``: the files of the
    folder ``root/name`` or ``root/name.parquet``, or one file of that name."""
    reader = spark.readStream.schema(raw_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = f"{root.rstrip('/')}/{name}"
    for path in (f"{folder}.parquet", folder):
        if is_folder(spark, path):
            return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


class VersionedTable:
    """A table stored as one committed folder per micro-batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        return sorted(int(n.split("=", 1)[1]) for n in list_dirs(self.spark, self.path)
                      if n.startswith("v="))

    def latest(self, before: int | None = None) -> DataFrame | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return self.spark.read.parquet(f"{self.path}/v={vs[-1]:012d}") if vs else None

    def has(self, version: int) -> bool:
        return path_exists(self.spark, f"{self.path}/v={version:012d}")

    def commit(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as ``version`` unless that version is already committed."""
        if self.has(version):
            return
        pending = f"{self.path}/_pending/{uuid.uuid4().hex}"
        df.write.mode("overwrite").parquet(pending)
        rename_path(self.spark, pending, f"{self.path}/v={version:012d}")


def _run(stream: DataFrame, apply, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


class EstablishmentsStream:
    """Upserts standardized establishments by ``cnpj`` and keeps running
    per-state counts of establishments and active ones.

    A stored row is replaced only by a row that a full build would prefer
    (a strictly newer stamp, or an equal stamp that wins the tie-break), so
    a late row never overwrites a newer one. Counts move by the difference
    between each replaced row and its replacement.
    """

    def __init__(self, spark: SparkSession, path: str, run_at, run_id: str):
        self.spark = spark
        self.target = VersionedTable(spark, f"{path}/target")
        self.counts = VersionedTable(spark, f"{path}/counts_by_state")
        self.run_at, self.run_id = run_at, run_id

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.target.has(batch_id) and self.counts.has(batch_id):
            return
        incoming = dedup_latest(staging.standardize_establishments(batch), ["cnpj"])
        prev = self.target.latest(before=batch_id)
        if prev is None:
            merged = incoming
            deltas = self._contrib(incoming, 1)
        else:
            prev = prev.drop("atualizado_em", "execucao_id")
            keys = incoming.select(F.col("cnpj").alias("_k")).distinct()
            match = prev["cnpj"].eqNullSafe(keys["_k"])
            touched = prev.join(keys, match, "left_semi")
            both = dedup_latest(touched.unionByName(incoming), ["cnpj"])
            untouched = prev.join(keys, match, "left_anti")
            merged = untouched.unionByName(both)
            deltas = self._contrib(touched, -1).unionByName(self._contrib(both, 1))
        self.target.commit(stamp_audit(merged, self.run_at, self.run_id), batch_id)
        old = self.counts.latest(before=batch_id)
        counts = deltas if old is None else old.unionByName(deltas)
        counts = (counts.groupBy("uf").agg(F.sum("estabelecimentos").alias("estabelecimentos"),
                                           F.sum("ativos").alias("ativos"))
                  .where(F.col("estabelecimentos") != 0))
        self.counts.commit(counts, batch_id)

    @staticmethod
    def _contrib(rows: DataFrame, sign: int) -> DataFrame:
        active = F.col("cod_situacao_cadastral") == F.lit(domains.ACTIVE_STATUS)
        return rows.groupBy("uf").agg(
            (F.count(F.lit(1)) * sign).cast("long").alias("estabelecimentos"),
            (F.count_if(active) * sign).cast("long").alias("ativos"))

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        _run(stream, self.apply, checkpoint)


class CapitalHistoryStream:
    """Type 2 capital history from company rows arriving in any order.

    The job keeps the compacted source (one row per root and load stamp)
    and, for roots a micro-batch touches, rebuilds their versions from
    their compacted rows, so a late row can split, close or reopen
    versions. Other roots' versions are carried over unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.source = VersionedTable(spark, f"{path}/source")
        self.history = VersionedTable(spark, f"{path}/history")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.source.has(batch_id) and self.history.has(batch_id):
            return
        rows = dedup_latest(capital_source(batch), ["cnpj_basico", TS])
        prev_src = self.source.latest(before=batch_id)
        source = rows if prev_src is None else dedup_latest(prev_src.unionByName(rows),
                                                            ["cnpj_basico", TS])
        self.source.commit(source, batch_id)
        source = self.source.latest(before=batch_id + 1)
        roots = rows.select("cnpj_basico").distinct()
        rebuilt = versions_from_loads(source.join(roots, "cnpj_basico", "left_semi"),
                                      "cnpj_basico", CHECKED).select(*HISTORY_COLUMNS)
        prev = self.history.latest(before=batch_id)
        history = rebuilt if prev is None else (
            prev.join(roots, "cnpj_basico", "left_anti").unionByName(rebuilt))
        self.history.commit(history, batch_id)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        _run(stream, self.apply, checkpoint)


class LateArrivalsStream:
    """Flags raw rows that arrive after a newer load of the same key.

    Arrival order is the micro-batch, then the file path and the row's
    position in its file. A row is late when an earlier-arriving row of
    the same natural key carries a newer stamp: from the newest stamp kept
    per key for earlier micro-batches, or from the rows before it in the
    same micro-batch (a window per key, bounded by the key's rows in one
    batch). Writes per micro-batch the rows seen and the late ones.
    """

    def __init__(self, spark: SparkSession, path: str, table: str):
        self.table = table
        self.keys = NATURAL_KEYS[table]
        self.newest = VersionedTable(spark, f"{path}/{table}/newest")
        self.report = VersionedTable(spark, f"{path}/{table}/report")

    @staticmethod
    def with_arrival_order(stream: DataFrame) -> DataFrame:
        """Add the file path and row position of each streamed row."""
        return stream.select("*", F.col("_metadata.file_path").alias("_file"),
                             F.col("_metadata.row_index").alias("_row"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if self.newest.has(batch_id) and self.report.has(batch_id):
            return
        rows = batch.select(*[strip_spaces(k).alias(k) for k in self.keys], TS, "_file", "_row")
        before = (Window.partitionBy(*self.keys).orderBy("_file", "_row")
                  .rowsBetween(Window.unboundedPreceding, -1))
        rows = rows.withColumn("_seen", F.max(TS).over(before))
        prev = self.newest.latest(before=batch_id)
        if prev is not None:
            seen = prev.select(*[F.col(k).alias(f"_seen_{k}") for k in self.keys],
                               F.col(TS).alias("_newest"))
            match = None
            for k in self.keys:
                cond = F.col(k).eqNullSafe(F.col(f"_seen_{k}"))
                match = cond if match is None else match & cond
            rows = (rows.join(seen, match, "left")
                    .withColumn("_seen", F.greatest("_seen", "_newest")))
        flagged = rows.withColumn("late", F.coalesce(F.col(TS) < F.col("_seen"), F.lit(False)))
        batch_max = flagged.groupBy(*self.keys).agg(F.max(TS).alias(TS))
        newest = batch_max if prev is None else (
            prev.unionByName(batch_max).groupBy(*self.keys).agg(F.max(TS).alias(TS)))
        self.newest.commit(newest, batch_id)
        report = flagged.agg(F.count(F.lit(1)).alias("linhas"),
                             F.count_if("late").alias("atrasadas"))
        self.report.commit(report.select(F.lit(self.table).alias("tabela"),
                                         F.lit(batch_id).cast("long").alias("lote"),
                                         "linhas", "atrasadas"), batch_id)

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        _run(stream, self.apply, checkpoint)

    def totals(self, spark: SparkSession) -> DataFrame:
        reports = [spark.read.parquet(f"{self.report.path}/v={v:012d}")
                   for v in self.report.versions()]
        if not reports:
            return spark.createDataFrame([], "tabela string, linhas long, atrasadas long")
        out = reports[0]
        for r in reports[1:]:
            out = out.unionByName(r)
        return out.groupBy("tabela").agg(F.sum("linhas").alias("linhas"),
                                         F.sum("atrasadas").alias("atrasadas"))
