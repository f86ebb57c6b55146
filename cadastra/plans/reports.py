"""Analytical reports over the registry models and raw tables.

All reports are aggregations that Spark computes partially on each
partition before shuffling, so a municipality, state or company holding
a large share of rows does not end up whole on one reducer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra import domains
from cadastra.functions.codes import cnae_section
from cadastra.functions.parse import parse_amount, parse_ymd, utc_month
from cadastra.functions.text import blank_to_null, compose_key, is_blank, strip_spaces
from cadastra.operators.quality import union_all
from cadastra.sources.tables import NATURAL_KEYS

KEY = "cnpj_basico"


def company_profile(stg_companies: DataFrame, dim: DataFrame, per_estab: DataFrame,
                    per_partner: DataFrame, stg_regimes: DataFrame,
                    history: DataFrame) -> DataFrame:
    """One consolidated row per company: registry data, counts, regime flag,
    lookup status and number of capital versions."""
    versions = history.groupBy(KEY).agg(F.count(F.lit(1)).alias("versoes_capital"))
    base = stg_companies.select(KEY).join(
        dim.select(KEY, "razao_social", "porte", "capital_social", "situacao_receitaws"),
        on=KEY, how="left")
    out = (base
           .join(per_estab.select(KEY, "qtd_estabelecimentos", "qtd_estabelecimentos_ativos"),
                 on=KEY, how="left")
           .join(per_partner.select(KEY, "qtd_socios"), on=KEY, how="left")
           .join(stg_regimes.select(KEY, "optante_simples"), on=KEY, how="left")
           .join(versions, on=KEY, how="left"))
    return out.select(
        KEY, "razao_social", "porte", "capital_social", "situacao_receitaws",
        F.coalesce("qtd_estabelecimentos", F.lit(0).cast("long")).alias("qtd_estabelecimentos"),
        F.coalesce("qtd_estabelecimentos_ativos", F.lit(0).cast("long"))
        .alias("qtd_estabelecimentos_ativos"),
        F.coalesce("qtd_socios", F.lit(0).cast("long")).alias("qtd_socios"),
        F.coalesce("optante_simples", F.lit(False)).alias("optante_simples"),
        F.coalesce("versoes_capital", F.lit(0).cast("long")).alias("versoes_capital"),
    )


def capital_divergence(dim: DataFrame) -> DataFrame:
    """Companies whose registry capital differs from the lookup's capital."""
    a, b = F.col("capital_social"), F.col("capital_social_receitaws")
    return dim.where(a.isNotNull() & b.isNotNull() & (a != b)).select(
        KEY, "capital_social", "capital_social_receitaws",
        (b - a).cast("decimal(19,2)").alias("diferenca"))


def status_transitions(raw_estab: DataFrame) -> DataFrame:
    """Status changes of each establishment between its consecutive loads,
    counted per (from, to, UTC month of the later load).

    Rows are first reduced to one status per establishment and load, so
    the per-establishment window holds at most one row per load.
    """
    rows = raw_estab.where(~is_blank(KEY)).select(
        compose_key([(KEY, 8), ("cnpj_ordem", 4), ("cnpj_dv", 2)]).alias("cnpj"),
        blank_to_null("situacao_cadastral").alias("status"),
        "carregado_em",
    ).where(F.col("cnpj").isNotNull())
    per_load = rows.groupBy("cnpj", "carregado_em").agg(F.min("status").alias("status"))
    w = Window.partitionBy("cnpj").orderBy("carregado_em")
    seq = per_load.select(
        "carregado_em",
        F.lag("status").over(w).alias("de"),
        F.col("status").alias("para"),
        F.row_number().over(w).alias("_n"),
    )
    moved = seq.where((F.col("_n") > 1) & ~F.col("de").eqNullSafe(F.col("para")))
    return moved.groupBy("de", "para", utc_month("carregado_em").alias("mes")).agg(
        F.count(F.lit(1)).alias("transicoes"))


def openings_by_month_state(stg_estab: DataFrame) -> DataFrame:
    """Openings per month and state, with how many are active now."""
    return (stg_estab.where(F.col("data_inicio_atividade").isNotNull())
            .groupBy(F.trunc("data_inicio_atividade", "month").alias("mes"), "uf")
            .agg(F.count(F.lit(1)).alias("aberturas"),
                 F.count_if(F.col("cod_situacao_cadastral") == F.lit(domains.ACTIVE_STATUS)).alias("ativas")))


def closures_by_month_section(stg_estab: DataFrame) -> DataFrame:
    """Closed establishments per month of status change and activity section."""
    return (stg_estab.where(F.col("cod_situacao_cadastral") == F.lit(domains.CLOSED_STATUS))
            .groupBy(F.trunc("data_situacao_cadastral", "month").alias("mes"),
                     cnae_section("cod_cnae_principal").alias("cod_secao"))
            .agg(F.count(F.lit(1)).alias("baixas")))


def multi_company_partners(stg_partners: DataFrame) -> DataFrame:
    """Individuals (masked document plus name) in two or more companies."""
    people = stg_partners.where(
        (F.col("cod_tipo_socio") == F.lit(domains.INDIVIDUAL_PARTNER))
        & F.col("documento_socio").isNotNull() & F.col("nome_socio").isNotNull())
    return (people.groupBy("documento_socio", "nome_socio")
            .agg(F.count_distinct(KEY).alias("empresas"))
            .where(F.col("empresas") >= 2))


def regime_exits_by_month(stg_regimes: DataFrame) -> DataFrame:
    """Exits from the simplified regime and the micro-entrepreneur regime per month."""
    def exits(regime: str, col: str) -> DataFrame:
        return (stg_regimes.where(F.col(col).isNotNull())
                .groupBy(F.trunc(col, "month").alias("mes"))
                .agg(F.count(F.lit(1)).alias("saidas"))
                .select(F.lit(regime).alias("regime"), "mes", "saidas"))
    return exits("SIMPLES", "data_exclusao_simples").unionByName(
        exits("MEI", "data_exclusao_mei"))


def mei_share_by_state(fact: DataFrame) -> DataFrame:
    """Share of active companies under the micro-entrepreneur regime, per state."""
    out = fact.groupBy("uf").agg(F.count(F.lit(1)).alias("empresas"),
                                 F.count_if(F.col("optante_mei")).alias("mei"))
    return out.withColumn("participacao", F.col("mei") / F.col("empresas"))


def municipality_density(stg_estab: DataFrame) -> DataFrame:
    """Establishments and active ones per municipality, with each one's share
    of all active establishments.

    The share divides by a total taken over the aggregated rows, whose
    number is bounded by the number of municipality codes.
    """
    per = stg_estab.groupBy("cod_municipio").agg(
        F.count(F.lit(1)).alias("estabelecimentos"),
        F.count_if(F.col("cod_situacao_cadastral") == F.lit(domains.ACTIVE_STATUS)).alias("ativos"))
    total = F.sum("ativos").over(Window.partitionBy())
    return per.withColumn(
        "participacao",
        F.when(total > 0, F.col("ativos") / total).otherwise(F.lit(0.0)))


def status_agreement(dim: DataFrame, per_estab: DataFrame) -> DataFrame:
    """Registry activity against the lookup's reported status."""
    looked_up = dim.where(F.col("situacao_receitaws").isNotNull()).select(
        KEY, "situacao_receitaws")
    joined = looked_up.join(per_estab.select(KEY, "qtd_estabelecimentos_ativos"),
                            on=KEY, how="left")
    active = F.coalesce(F.col("qtd_estabelecimentos_ativos") > 0, F.lit(False))
    return (joined.groupBy(active.alias("ativa_registro"), "situacao_receitaws")
            .agg(F.count(F.lit(1)).alias("empresas")))


# Raw columns that staging types, with the parser it uses.
TYPED_COLUMNS = {
    "empresas": [("capital_social", "amount")],
    "estabelecimentos": [("data_situacao_cadastral", "date"), ("data_inicio_atividade", "date")],
    "socios": [("data_entrada_sociedade", "date")],
    "simples": [("data_opcao_simples", "date"), ("data_exclusao_simples", "date"),
                ("data_opcao_mei", "date"), ("data_exclusao_mei", "date")],
}
SENTINELS = ("0", "00000000")


def raw_parse_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """Per typed raw column: non-blank, non-sentinel values that fail to
    parse, and the smallest such value. One pass per table."""
    parts = []
    for table, cols in TYPED_COLUMNS.items():
        aggs = []
        for col, kind in cols:
            t = strip_spaces(col)
            parsed = parse_amount(col) if kind == "amount" else parse_ymd(col)
            fails = (t.isNotNull() & (t != F.lit("")) & ~t.isin(*SENTINELS) & parsed.isNull())
            aggs += [F.count_if(fails).alias(f"{col}__n"), F.min(F.when(fails, t)).alias(f"{col}__ex")]
        row = raw[table].agg(*aggs)
        for col, _ in cols:
            parts.append(row.select(F.lit(table).alias("tabela"), F.lit(col).alias("coluna"),
                                    F.col(f"{col}__n").alias("falhas"),
                                    F.col(f"{col}__ex").alias("exemplo")))
    return union_all(parts)


def duplicate_rows_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, exact repeats, and same-key same-load conflicts.

    One ``groupBy`` over all columns gives each distinct row with its
    multiplicity; both measures come from that single shuffle.
    """
    parts = []
    for table, keys in NATURAL_KEYS.items():
        df = raw[table]
        first = df.columns[0]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        stats = per_row.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("linhas"),
            F.count(F.lit(1)).alias("distintas"),
            F.lit(None).cast("long").alias("conflitos"))
        conflicts = (per_row.where(~is_blank(first))
                     .groupBy(*[strip_spaces(k).alias(k) for k in keys], "carregado_em")
                     .count().where(F.col("count") > 1)
                     .agg(F.lit(None).cast("long").alias("linhas"),
                          F.lit(None).cast("long").alias("distintas"),
                          F.count(F.lit(1)).alias("conflitos")))
        both = stats.unionByName(conflicts).agg(
            F.max("linhas").alias("linhas"), F.max("distintas").alias("distintas"),
            F.max("conflitos").alias("conflitos"))
        parts.append(both.select(
            F.lit(table).alias("tabela"), "linhas",
            (F.col("linhas") - F.col("distintas")).alias("repetidas"), "conflitos"))
    return union_all(parts)


def segment(fact: DataFrame, since: dt.date | None, uf: str, cnae: str) -> DataFrame:
    """Active companies of one state and activity opened since a date.

    ``since`` is required: it bounds the scan the way a partition filter
    on the opening month would.
    """
    if since is None:
        raise ValueError("segment needs a 'since' date")
    return fact.where(
        (F.col("data_inicio_atividade") >= F.lit(since)) & (F.col("uf") == F.lit(uf))
        & (F.col("cod_cnae_principal") == F.lit(cnae))
    ).select(KEY, "razao_social", "uf", "cod_cnae_principal", "cod_porte",
             "data_inicio_atividade")


def summary_by_state_activity(fact: DataFrame) -> DataFrame:
    """Company count, capital and active establishments per state and activity."""
    return fact.groupBy("uf", "cod_cnae_principal").agg(
        F.count(F.lit(1)).alias("qtd_empresas"),
        F.sum("capital_social").cast("decimal(38,2)").alias("capital_total"),
        F.sum("qtd_estabelecimentos_ativos").alias("qtd_estabelecimentos_ativos"),
    )


def orphan_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose root, compared as stored, has no company row."""
    companies = (raw["empresas"].select(F.col(KEY).alias("_root"))
                 .where(F.col("_root").isNotNull()).distinct()
                 .withColumn("_known", F.lit(True)))
    parts = []
    for table in ("estabelecimentos", "socios", "simples"):
        df = raw[table].select(KEY).join(companies, F.col(KEY) == F.col("_root"), "left")
        orphan = F.col(KEY).isNotNull() & F.col("_known").isNull()
        parts.append(df.agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_if(orphan).alias("orfaos"),
            F.count_distinct(F.when(orphan, F.col(KEY))).alias("raizes_orfas"),
        ).select(F.lit(table).alias("tabela"), "linhas", "orfaos", "raizes_orfas"))
    return union_all(parts)


def load_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows and blank keys per raw table and load stamp."""
    parts = []
    for table, df in raw.items():
        first = df.columns[0]
        parts.append(df.groupBy("carregado_em").agg(
            F.count(F.lit(1)).alias("linhas"),
            F.count_if(is_blank(first)).alias("chaves_vazias"),
        ).select(F.lit(table).alias("tabela"), "carregado_em", "linhas", "chaves_vazias"))
    return union_all(parts)


SEGMENT_COLUMNS = [KEY, "razao_social", "uf", "cod_cnae_principal", "cod_porte",
                   "data_inicio_atividade"]


def write_fact_layout(fact: DataFrame, path: str) -> None:
    """Store the fact by opening month, rows ordered by state, activity and
    size inside each file, so segment questions prune months and skip row
    groups."""
    from cadastra.sources.files import write_monthly

    write_monthly(fact, path, "data_inicio_atividade", ["uf", "cod_cnae_principal", "cod_porte"])


def segment_from_layout(spark, path: str, since: dt.date | None, uf: str, cnae: str) -> DataFrame:
    """The segment question over a stored fact layout: the month filter
    prunes partitions before any file is opened, the state and activity
    filters are pushed into the Parquet scan, and only six columns are
    read."""
    if since is None:
        raise ValueError("segment needs a 'since' date")
    first_month = since.replace(day=1)
    stored = spark.read.parquet(path)
    return stored.where(
        (F.col("mes") >= F.lit(first_month)) & (F.col("data_inicio_atividade") >= F.lit(since))
        & (F.col("uf") == F.lit(uf)) & (F.col("cod_cnae_principal") == F.lit(cnae))
    ).select(*SEGMENT_COLUMNS)
