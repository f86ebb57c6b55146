"""Named jobs over a folder of raw registry tables.

Every job takes ``(spark, root)``, where ``root`` holds one Parquet file
per raw table (``empresas.parquet``, ``estabelecimentos.parquet``, ...),
and returns a DataFrame. Jobs use the default ``RunParams`` so that two
runs over the same tables give the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators import sampling, similarity
from cadastra.operators.quality import union_all
from cadastra.plans import (
    capital_history,
    daily,
    incremental,
    learning,
    load_step,
    marts,
    ownership,
    quality,
    reports,
    runs,
    sketches,
    trends,
)
from cadastra.plans.registry import Registry, RunParams
from cadastra.sources import files
from cadastra.sources.tables import LAYOUTS, read_all_raw, read_raw
from cadastra.sources.workspace import fresh_dir, store
from cadastra.streaming import registry_streams as streams


def _registry(spark: SparkSession, root: str) -> Registry:
    return Registry.from_path(spark, root)


def stg_empresas(spark: SparkSession, root: str) -> DataFrame:
    """Standardized companies, one latest row per root."""
    return _registry(spark, root).stg_empresas


def stg_estabelecimentos(spark: SparkSession, root: str) -> DataFrame:
    """Standardized establishments (full build), one latest row per cnpj."""
    return _registry(spark, root).stg_estabelecimentos


def stg_socios(spark: SparkSession, root: str) -> DataFrame:
    """Standardized partners, one latest row per root, document, qualification."""
    return _registry(spark, root).stg_socios


def stg_simples(spark: SparkSession, root: str) -> DataFrame:
    """Standardized tax-regime options, one latest row per root."""
    return _registry(spark, root).stg_simples


def stg_cnaes(spark: SparkSession, root: str) -> DataFrame:
    """Standardized activity codes."""
    return _registry(spark, root).stg_cnaes


def stg_naturezas(spark: SparkSession, root: str) -> DataFrame:
    """Standardized legal-form codes."""
    return _registry(spark, root).stg_naturezas


def enrichment_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landed lookup responses flattened to the raw enrichment table."""
    return _registry(spark, root).enrichment_landing


def stg_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Typed enrichment lookups, one latest row per root."""
    return _registry(spark, root).stg_enrichment


def establishments_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Establishment rollup per company root."""
    return _registry(spark, root).establishments_per_company


def partners_per_company(spark: SparkSession, root: str) -> DataFrame:
    """Partner rollup per company root."""
    return _registry(spark, root).partners_per_company


def dim_cnae(spark: SparkSession, root: str) -> DataFrame:
    """Activity-code dimension."""
    return _registry(spark, root).dim_cnae


def dim_natureza_juridica(spark: SparkSession, root: str) -> DataFrame:
    """Legal-form dimension."""
    return _registry(spark, root).dim_natureza_juridica


def dim_empresa(spark: SparkSession, root: str) -> DataFrame:
    """Company dimension with lookup status and capital."""
    return _registry(spark, root).dim_empresa


def active_companies_fact(spark: SparkSession, root: str) -> DataFrame:
    """The active-company fact, as a full build."""
    return _registry(spark, root).active_companies_fact


# Capital history and its views. Instants used by the registered views.
HISTORY_INSTANT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
HISTORY_WINDOW = (dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc),
                  dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc))


def capital_history_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of capital and size over all company loads."""
    return _registry(spark, root).capital_history_snapshot


def history_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Capital versions in force at the middle of 2024."""
    return capital_history.history_as_of(
        _registry(spark, root).capital_history_snapshot, HISTORY_INSTANT)


def history_between(spark: SparkSession, root: str) -> DataFrame:
    """Capital versions in force during the second quarter of 2024."""
    return capital_history.history_between(
        _registry(spark, root).capital_history_snapshot, *HISTORY_WINDOW)


def capital_changes_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Capital increases and reductions per month."""
    return capital_history.capital_changes_by_month(
        _registry(spark, root).capital_history_snapshot)


# Quality checks
def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness of the ten declared key columns."""
    return quality.check_unique(_registry(spark, root).pin(quality.models_to_pin(["check_unique"])))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Not-null checks on the thirteen declared columns."""
    return quality.check_not_null(_registry(spark, root).pin(quality.models_to_pin(["check_not_null"])))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Domain checks on five code columns."""
    return quality.check_accepted_values(_registry(spark, root).pin(quality.models_to_pin(["check_accepted_values"])))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Referential checks on four foreign keys."""
    return quality.check_relationships(_registry(spark, root).pin(quality.models_to_pin(["check_relationships"])))


def check_unique_combination(spark: SparkSession, root: str) -> DataFrame:
    """Establishments unique on root plus order number."""
    return quality.check_unique_combination(_registry(spark, root))


def check_expressions(spark: SparkSession, root: str) -> DataFrame:
    """Row predicates on capital and partner identification."""
    return quality.check_expressions(_registry(spark, root).pin(quality.models_to_pin(["check_expressions"])))


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Range checks on the fact's counts."""
    return quality.check_ranges(_registry(spark, root).pin(quality.models_to_pin(["check_ranges"])))


def partnerships_without_partners(spark: SparkSession, root: str) -> DataFrame:
    """Active companies whose legal form needs partners but that have none."""
    reg = _registry(spark, root)
    return quality.partnerships_without_partners(reg.active_companies_fact,
                                                 reg.dim_natureza_juridica)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 38 declared checks, graded pass / warn / error."""
    return quality.quality_report(_registry(spark, root).pin(
        quality.models_to_pin(list(quality.FAMILY_DECLARATIONS), quality.RULE_MODELS)))


# Reports
def company_profile(spark: SparkSession, root: str) -> DataFrame:
    """One consolidated profile per company."""
    reg = _registry(spark, root)
    return reports.company_profile(reg.stg_empresas, reg.dim_empresa,
                                   reg.establishments_per_company, reg.partners_per_company,
                                   reg.stg_simples, reg.capital_history_snapshot)


def capital_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Companies whose registry capital differs from the lookup's."""
    return reports.capital_divergence(_registry(spark, root).dim_empresa)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Status transitions between consecutive loads, per month."""
    return reports.status_transitions(read_raw(spark, root, "estabelecimentos"))


def openings_by_month_state(spark: SparkSession, root: str) -> DataFrame:
    """Openings per month and state."""
    return reports.openings_by_month_state(_registry(spark, root).stg_estabelecimentos)


def closures_by_month_section(spark: SparkSession, root: str) -> DataFrame:
    """Closures per month and activity section."""
    return reports.closures_by_month_section(_registry(spark, root).stg_estabelecimentos)


def multi_company_partners(spark: SparkSession, root: str) -> DataFrame:
    """Individuals who are partners in two or more companies."""
    return reports.multi_company_partners(_registry(spark, root).stg_socios)


def regime_exits_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Regime exits per month."""
    return reports.regime_exits_by_month(_registry(spark, root).stg_simples)


def mei_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Micro-entrepreneur share of active companies per state."""
    return reports.mei_share_by_state(_registry(spark, root).active_companies_fact)


def municipality_density(spark: SparkSession, root: str) -> DataFrame:
    """Establishments and active share per municipality."""
    return reports.municipality_density(_registry(spark, root).stg_estabelecimentos)


def status_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Registry activity against the lookup's status."""
    reg = _registry(spark, root)
    return reports.status_agreement(reg.dim_empresa, reg.establishments_per_company)


def raw_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Typed raw columns whose values fail to parse."""
    return reports.raw_parse_failures(read_all_raw(spark, root))


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeats and same-load conflicts per raw table."""
    return reports.duplicate_rows_report(read_all_raw(spark, root))


# Segment parameters used by the registered run.
SEGMENT_SINCE = dt.date(2015, 1, 1)
SEGMENT_STATE = "SP"
SEGMENT_ACTIVITY = "4728525"


def segment_active_companies(spark: SparkSession, root: str) -> DataFrame:
    """Active companies in one state and activity opened since a date."""
    return reports.segment(_registry(spark, root).active_companies_fact,
                           SEGMENT_SINCE, SEGMENT_STATE, SEGMENT_ACTIVITY)


def summary_by_state_activity(spark: SparkSession, root: str) -> DataFrame:
    """Company count and capital per state and activity."""
    return reports.summary_by_state_activity(_registry(spark, root).active_companies_fact)


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose root has no company row."""
    return reports.orphan_report(read_all_raw(spark, root))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and blank keys per table and load stamp."""
    return reports.load_report(read_all_raw(spark, root))


# Sketches
def approx_distinct_roots_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct company roots per state."""
    return sketches.approx_distinct_roots_by_state(_registry(spark, root).stg_estabelecimentos)


def approx_capital_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate capital quantiles per size code."""
    return sketches.approx_capital_quantiles(_registry(spark, root).stg_empresas)


def approx_top_municipalities(spark: SparkSession, root: str) -> DataFrame:
    """Municipalities holding at least 1% of establishment rows."""
    return sketches.top_municipalities(read_raw(spark, root, "estabelecimentos"))


# Sampling
SAMPLE_SIZE = 10000
CANDIDATES = 0


def head_sample(spark: SparkSession, root: str) -> DataFrame:
    """The first establishment rows under the fixed total order."""
    return sampling.head_sample(read_raw(spark, root, "estabelecimentos"), SAMPLE_SIZE)


def enrichment_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The smallest sampled roots, as lookup candidates."""
    anchor = sampling.head_sample(read_raw(spark, root, "estabelecimentos"), SAMPLE_SIZE)
    return sampling.first_keys(sampling.key_set(anchor), CANDIDATES)


def filter_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """Partner rows of roots that had an active establishment in any load."""
    estab = read_raw(spark, root, "estabelecimentos")
    keys = sampling.key_set(estab.where(F.col("situacao_cadastral") == F.lit("02")))
    return sampling.filter_by_keys(read_raw(spark, root, "socios"), keys)


def coherent_sample(spark: SparkSession, root: str) -> DataFrame:
    """Draw and write a coherent sample; report kept and dropped rows."""
    out = fresh_dir(spark, "coherent_sample")
    _, report = runs.write_sample(spark, read_all_raw(spark, root), out, SAMPLE_SIZE)
    return report


def registry_sampled_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole run on a coherent sample; returns the sample's fact."""
    out = fresh_dir(spark, "registry_sampled_run")
    return runs.run_sampled(spark, read_all_raw(spark, root), out, SAMPLE_SIZE)


def registry_full_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole run as a full refresh, written as tables."""
    out = fresh_dir(spark, "registry_full_run")
    return runs.run_registry(spark, read_all_raw(spark, root), out)


# Layouts and sinks
def csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Partner rows written as CSV with a header and read back as text."""
    out = fresh_dir(spark, "csv_roundtrip")
    cols = LAYOUTS["socios"]
    files.write_csv(read_raw(spark, root, "socios").select(*cols), out)
    return files.read_csv(spark, out, cols)


def land_partitioned_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Every raw table stored partitioned by load date; rows per date."""
    out = fresh_dir(spark, "land_partitioned_by_load")
    parts = []
    for name, df in read_all_raw(spark, root).items():
        files.land_partitioned(df, f"{out}/{name}")
        back = files.read_partitioned(spark, f"{out}/{name}")
        parts.append(back.groupBy(F.col("dt").cast("date").alias("dt"))
                     .agg(F.count(F.lit(1)).alias("linhas"))
                     .select(F.lit(name).alias("tabela"), "dt", "linhas"))
    return union_all(parts)


def write_monthly_layout(spark: SparkSession, root: str) -> DataFrame:
    """Standardized establishments in monthly partitions; rows per month."""
    out = fresh_dir(spark, "write_monthly_layout")
    stg = _registry(spark, root).stg_estabelecimentos
    files.write_monthly(stg, out, "data_situacao_cadastral",
                        ["uf", "cod_situacao_cadastral", "cod_cnae_principal"])
    schema = stg.schema.add("mes", "date")
    back = files.read_partitioned(spark, out, schema)
    return back.groupBy("mes").agg(F.count(F.lit(1)).alias("linhas"))


WIDEN_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def widen_schema_append(spark: SparkSession, root: str) -> DataFrame:
    """Append 30-column rows to a 21-column table, widening it."""
    out = fresh_dir(spark, "widen_schema_append")
    raw = read_raw(spark, root, "estabelecimentos")
    cols = LAYOUTS["estabelecimentos"]
    cut = F.lit(WIDEN_CUTOFF).cast("timestamp")
    raw.where(F.col("carregado_em") < cut).select(*cols[:21], "carregado_em") \
        .write.mode("overwrite").parquet(out)
    files.append_widening(raw.where(F.col("carregado_em") >= cut).select(*cols, "carregado_em"),
                          out)
    return files.read_widened(spark, out).select(*cols, "carregado_em")


RETENTION_AS_OF = dt.date(2024, 12, 31)
RETENTION_DAYS = 90


def retain_recent_loads(spark: SparkSession, root: str) -> DataFrame:
    """Keep the last 90 days of loads of every raw table; rows kept and removed."""
    out = fresh_dir(spark, "retain_recent_loads")
    cutoff = RETENTION_AS_OF - dt.timedelta(days=RETENTION_DAYS - 1)
    parts = []
    for name, df in read_all_raw(spark, root).items():
        path = f"{out}/{name}"
        files.land_partitioned(df, path)
        files.drop_partitions_before(spark, path, "dt", cutoff.isoformat())
        kept = files.read_partitioned(spark, path, df.schema.add("dt", "date"))
        total = df.agg(F.count(F.lit(1)).alias("_total"))
        kept_n = union_all([
            kept.agg(F.count(F.lit(1)).alias("mantidas"),
                     F.lit(None).cast("long").alias("_total")),
            total.select(F.lit(None).cast("long").alias("mantidas"), "_total"),
        ]).agg(F.coalesce(F.max("mantidas"), F.lit(0)).alias("mantidas"),
               F.max("_total").alias("_total"))
        parts.append(kept_n.select(F.lit(name).alias("tabela"), "mantidas",
                                   (F.col("_total") - F.col("mantidas")).alias("removidas")))
    return union_all(parts)


# Incremental maintenance
def establishments_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The establishments target after every load has been applied."""
    p = RunParams()
    return incremental.establishments_target(read_raw(spark, root, "estabelecimentos"),
                                             p.run_at, p.run_id)


def active_companies_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The incremental fact after every load; inactive companies stay."""
    return incremental.Replay(read_all_raw(spark, root)).fact()


def active_companies_retracting(spark: SparkSession, root: str) -> DataFrame:
    """The incremental fact after every load, deleting companies that left."""
    return incremental.Replay(read_all_raw(spark, root)).fact(retract_inactive=True)


def daily_load_step(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact after the newest load of establishments, applied by
    itself to tables that hold all loads before it."""
    raw = read_all_raw(spark, root)
    load = raw["estabelecimentos"].agg(F.max("carregado_em")).first()[0]
    tables = load_step.RegistryStore(spark, fresh_dir(spark, "registry"))
    load_step.start_store(tables, raw, load)
    load_step.apply_load(tables, raw, load)
    return tables.fact()


def capital_history_apply(spark: SparkSession, root: str) -> DataFrame:
    """The capital history after merging the newest load of companies into it."""
    companies = read_raw(spark, root, "empresas")
    load = companies.agg(F.max("carregado_em")).first()[0]
    history = capital_history.capital_history(companies.where(F.col("carregado_em") < F.lit(load)))
    newest = companies.where(F.col("carregado_em") == F.lit(load))
    return store(capital_history.merge_company_load(history, newest, load), "capital-history")


# Loads applied one at a time with persisted state
RESTART_AFTER_LOADS = 100


def restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Apply loads one by one, stop during a load, restart, and finish."""
    state = fresh_dir(spark, "restart_after_stop")
    raw = read_all_raw(spark, root)
    intervals = daily.persist_intervals(spark, raw, state)
    try:
        daily.run_versioned(intervals, daily.VersionedFact(spark, f"{state}/fact"),
                            stop_after=RESTART_AFTER_LOADS, interrupt_next=True)
    except daily.StepInterrupted:
        pass
    resumed = daily.VersionedFact(spark, f"{state}/fact")
    done = daily.run_versioned(daily.persist_intervals(spark, raw, state), resumed)
    return resumed.read(done - 1)


def overwrite_touched_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The incremental fact kept in monthly partitions, rewriting only
    the months each load touches."""
    state = fresh_dir(spark, "overwrite_touched_partitions")
    intervals = daily.persist_intervals(spark, read_all_raw(spark, root), state)
    stored = daily.MonthlyFact(spark, f"{state}/fact")
    stored.apply(intervals)
    return stored.read()


# Streams
def stream_establishments_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Standardized establishments maintained from a stream of raw rows."""
    out = fresh_dir(spark, "stream_establishments_upsert")
    p = RunParams()
    job = streams.EstablishmentsStream(spark, out, p.run_at, p.run_id)
    job.run(streams.raw_stream(spark, root, "estabelecimentos"), f"{out}/_checkpoint")
    return job.target.latest()


def stream_active_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Running establishment and active counts per state from a stream."""
    out = fresh_dir(spark, "stream_active_by_state")
    p = RunParams()
    job = streams.EstablishmentsStream(spark, out, p.run_at, p.run_id)
    job.run(streams.raw_stream(spark, root, "estabelecimentos"), f"{out}/_checkpoint")
    return job.counts.latest().select("uf", "estabelecimentos", "ativos")


def stream_capital_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 capital history kept from a stream of company rows."""
    out = fresh_dir(spark, "stream_capital_history")
    job = streams.CapitalHistoryStream(spark, out)
    job.run(streams.raw_stream(spark, root, "empresas"), f"{out}/_checkpoint")
    return job.history.latest()


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows per raw table that arrived after a newer load of their key."""
    out = fresh_dir(spark, "stream_late_arrivals")
    parts = []
    for name in ("empresas", "estabelecimentos", "socios", "simples", "respostas_api"):
        job = streams.LateArrivalsStream(spark, out, name)
        stream = job.with_arrival_order(streams.raw_stream(spark, root, name))
        job.run(stream, f"{out}/_checkpoint_{name}")
        parts.append(job.totals(spark))
    return union_all(parts)


# Corporate links
def corporate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of companies connected by company partners."""
    return ownership.corporate_groups(_registry(spark, root).stg_socios)


def ownership_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every company above each company through ownership chains."""
    return ownership.ownership_closure(_registry(spark, root).stg_socios)


# Learned scores
def closure_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a held-out company has no active establishment."""
    reg = _registry(spark, root)
    feats = learning.closure_features(reg.stg_empresas, reg.establishments_per_company,
                                      reg.stg_simples, reg.params.as_of)
    return learning.closure_risk(feats)


def activity_from_trade_name(spark: SparkSession, root: str) -> DataFrame:
    """Activity section predicted from the trade name of held-out establishments."""
    rows = learning.trade_name_rows(_registry(spark, root).stg_estabelecimentos)
    return learning.activity_from_name(rows)


def similar_company_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of company roots whose standardized names are nearly identical."""
    pairs = similarity.similar_pairs(_registry(spark, root).stg_empresas,
                                     "cnpj_basico", "razao_social")
    return pairs.select(F.col("a").alias("cnpj_a"), F.col("b").alias("cnpj_b"), "similaridade")


def partner_network_hubs(spark: SparkSession, root: str) -> DataFrame:
    """Companies holding stakes in two or more other companies."""
    return ownership.partner_network_hubs(_registry(spark, root).stg_socios)


# Changes over time
CHANGES_BETWEEN = (dt.date(2024, 6, 30), dt.date(2024, 12, 31))
GROWTH_YEARS = (2015, 2024)
LAST_YEAR = 2024


def active_companies_changes(spark: SparkSession, root: str) -> DataFrame:
    """Companies that entered, left or changed in the fact between two load dates."""
    def fact(date: dt.date) -> DataFrame:
        end = dt.datetime.combine(date + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        known = {name: rows.where(F.col("carregado_em") < F.lit(end))
                 for name, rows in read_all_raw(spark, root).items()}
        return Registry(known).active_companies_fact

    return trends.fact_changes(*map(fact, CHANGES_BETWEEN))


def segment_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth of each state and activity, answered from the fact stored by month."""
    path = fresh_dir(spark, "fact-by-month")
    reports.write_fact_layout(active_companies_fact(spark, root), path)
    return trends.segment_growth(spark, path, *GROWTH_YEARS)


def cohort_survival(spark: SparkSession, root: str) -> DataFrame:
    """Open establishments per opening year, section and age."""
    return trends.cohort_survival(stg_estabelecimentos(spark, root), LAST_YEAR)


def related_activities(spark: SparkSession, root: str) -> DataFrame:
    """Activities that establishments carry on together."""
    return trends.related_activities(trends.establishment_activities(read_raw(spark, root, "estabelecimentos")))
