"""The declared quality checks of the registry models and their report.

Declarations are data: each names a model of ``Registry``, a column and
the rule. The check jobs summarize one family each; ``quality_report``
runs all 38 and grades them. The business rule (partnership companies
with no partner) warns from 1 to 100 failures and errors above that;
every other check errors on any failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra import domains
from cadastra.operators import quality as q
from cadastra.plans.registry import Registry

UNIQUE = [
    ("stg_empresas", "cnpj_basico"),
    ("stg_estabelecimentos", "cnpj"),
    ("stg_simples", "cnpj_basico"),
    ("stg_cnaes", "cod_cnae"),
    ("stg_naturezas", "cod_natureza_juridica"),
    ("stg_enrichment", "cnpj_basico"),
    ("dim_cnae", "cod_cnae"),
    ("dim_natureza_juridica", "cod_natureza_juridica"),
    ("dim_empresa", "cnpj_basico"),
    ("active_companies_fact", "cnpj_basico"),
]

NOT_NULL = [
    ("stg_empresas", "cnpj_basico"),
    ("stg_estabelecimentos", "cnpj"),
    ("stg_estabelecimentos", "cnpj_basico"),
    ("stg_socios", "cnpj_basico"),
    ("stg_simples", "cnpj_basico"),
    ("stg_cnaes", "cod_cnae"),
    ("stg_naturezas", "cod_natureza_juridica"),
    ("dim_cnae", "cod_cnae"),
    ("dim_cnae", "cod_secao"),
    ("dim_natureza_juridica", "cod_natureza_juridica"),
    ("dim_natureza_juridica", "exige_socios"),
    ("dim_empresa", "cnpj_basico"),
    ("active_companies_fact", "cnpj_basico"),
]

ACCEPTED_VALUES = [
    ("stg_empresas", "cod_porte", list(domains.SIZE_LABELS)),
    ("stg_estabelecimentos", "cod_matriz_filial", list(domains.HEAD_OFFICE_LABELS)),
    ("stg_estabelecimentos", "cod_situacao_cadastral", list(domains.STATUS_LABELS)),
    ("stg_socios", "cod_tipo_socio", list(domains.PARTNER_TYPE_LABELS)),
    ("active_companies_fact", "uf", list(domains.STATES)),
]

RELATIONSHIPS = [
    ("stg_estabelecimentos", "cnpj_basico", "stg_empresas", "cnpj_basico"),
    ("stg_socios", "cnpj_basico", "stg_empresas", "cnpj_basico"),
    ("active_companies_fact", "cod_cnae_principal", "dim_cnae", "cod_cnae"),
    ("active_companies_fact", "cod_natureza_juridica", "dim_natureza_juridica",
     "cod_natureza_juridica"),
]

UNIQUE_COMBINATIONS = [
    ("stg_estabelecimentos", ["cnpj_basico", "cnpj_ordem"]),
]

EXPRESSIONS = [
    ("stg_empresas", "capital_social >= 0", lambda: F.col("capital_social") >= F.lit(0)),
    ("stg_socios", "nome_socio is not null or documento_socio is not null",
     lambda: F.col("nome_socio").isNotNull() | F.col("documento_socio").isNotNull()),
]

RANGES = [
    ("active_companies_fact", "qtd_estabelecimentos_ativos", 1, None),
    ("active_companies_fact", "qtd_socios", 0, None),
]

# Business-rule severity: warn above this many failures, error above the next.
RULE_WARN_ABOVE = 0
RULE_ERROR_ABOVE = 100


def _model(reg: Registry, name: str) -> DataFrame:
    return getattr(reg, name)


def check_unique(reg: Registry, check_type: str | None = None) -> DataFrame:
    return q.union_all([q.summarize(q.unique_failures(_model(reg, m), c), m, c, check_type)
                        for m, c in UNIQUE])


def check_not_null(reg: Registry, check_type: str | None = None) -> DataFrame:
    return q.union_all([q.summarize(q.not_null_failures(_model(reg, m), c), m, c, check_type)
                        for m, c in NOT_NULL])


def check_accepted_values(reg: Registry, check_type: str | None = None) -> DataFrame:
    return q.union_all([
        q.summarize(q.accepted_values_failures(_model(reg, m), c, vals), m, c, check_type)
        for m, c, vals in ACCEPTED_VALUES])


def check_relationships(reg: Registry, check_type: str | None = None) -> DataFrame:
    return q.union_all([
        q.summarize(q.relationship_failures(_model(reg, m), c, _model(reg, p), f), m, c,
                    check_type)
        for m, c, p, f in RELATIONSHIPS])


def check_unique_combination(reg: Registry, check_type: str | None = None) -> DataFrame:
    return q.union_all([
        q.summarize(q.unique_combination_failures(_model(reg, m), cols), m, ",".join(cols),
                    check_type)
        for m, cols in UNIQUE_COMBINATIONS])


def check_expressions(reg: Registry, check_type: str | None = None) -> DataFrame:
    return q.union_all([q.summarize(q.expression_failures(_model(reg, m), pred()), m, text,
                                    check_type)
                        for m, text, pred in EXPRESSIONS])


def check_ranges(reg: Registry, check_type: str | None = None) -> DataFrame:
    return q.union_all([q.summarize(q.range_failures(_model(reg, m), c, lo, hi), m, c,
                                    check_type)
                        for m, c, lo, hi in RANGES])


def partnerships_without_partners(fact: DataFrame, dim_legal: DataFrame) -> DataFrame:
    """Active companies whose legal form requires partners but that have none.

    The legal-form dimension is a fixed-size code list, so the join is
    left to the optimizer, which broadcasts it at runtime when small.
    """
    needs = dim_legal.where(F.col("exige_socios")).select("cod_natureza_juridica")
    return (fact.where(F.col("qtd_socios") == 0)
            .join(needs, on="cod_natureza_juridica", how="left_semi")
            .select("cnpj_basico", "cod_natureza_juridica", "qtd_socios"))


FAMILIES = [
    ("check_unique", check_unique),
    ("check_not_null", check_not_null),
    ("check_accepted_values", check_accepted_values),
    ("check_relationships", check_relationships),
    ("check_unique_combination", check_unique_combination),
    ("check_expressions", check_expressions),
    ("check_ranges", check_ranges),
]


# Models the checks read, upstream first, so that pinning each one builds
# on the already pinned models it depends on.
CHECKED_MODELS = [
    "stg_empresas", "stg_estabelecimentos", "stg_socios", "stg_simples", "stg_cnaes",
    "stg_naturezas", "stg_enrichment", "dim_cnae", "dim_natureza_juridica", "dim_empresa",
    "active_companies_fact",
]


FAMILY_DECLARATIONS = {
    "check_unique": [m for m, _ in UNIQUE],
    "check_not_null": [m for m, _ in NOT_NULL],
    "check_accepted_values": [m for m, _, _ in ACCEPTED_VALUES],
    "check_relationships": [m for r in RELATIONSHIPS for m in (r[0], r[2])],
    "check_unique_combination": [m for m, _ in UNIQUE_COMBINATIONS],
    "check_expressions": [m for m, _, _ in EXPRESSIONS],
    "check_ranges": [m for m, *_ in RANGES],
}


# Models the business rule reads, besides the declarations.
RULE_MODELS = ["active_companies_fact", "dim_natureza_juridica"]


def models_to_pin(families: list[str], extra: list[str] = ()) -> list[str]:
    """Models read two or more times by the given check families (and any
    ``extra`` readers), upstream first: worth computing once and keeping."""
    refs = [m for f in families for m in FAMILY_DECLARATIONS[f]] + list(extra)
    return [m for m in CHECKED_MODELS if refs.count(m) >= 2]


def quality_report(reg: Registry) -> DataFrame:
    """All 38 checks with failures and pass / warn / error status."""
    parts = [fn(reg, name).withColumn("status", q.grade(F.col("failures")))
             for name, fn in FAMILIES]
    rule = q.summarize(
        partnerships_without_partners(reg.active_companies_fact, reg.dim_natureza_juridica),
        "active_companies_fact", "", "partnerships_without_partners",
    ).withColumn("status", q.grade(F.col("failures"), warn_above=RULE_WARN_ABOVE,
                                   error_above=RULE_ERROR_ABOVE))
    return q.union_all(parts + [rule])
