"""The registry run as one object: every model built lazily from raw tables.

``Registry`` holds the raw DataFrames and the run parameters and exposes
each model as a cached property. Nothing runs until an action or a write;
models that share inputs share one logical plan, so Catalyst reuses the
common exchanges.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cadastra.plans import marts, staging
from cadastra.sources.enrichment import flatten_enrichment
from cadastra.sources.tables import read_all_raw
from cadastra.sources.workspace import store

UTC = dt.timezone.utc


@dataclass(frozen=True)
class RunParams:
    """Time and identity of a run. Passing them in keeps results repeatable."""

    as_of: dt.date = dt.date(2025, 1, 1)
    run_at: dt.datetime = field(default_factory=lambda: dt.datetime(2025, 1, 1, tzinfo=UTC))
    run_id: str = "registry-2025-01-01"


class Registry:
    """Lazy models of one registry run over a set of raw tables."""

    def __init__(self, raw: dict[str, DataFrame], params: RunParams | None = None):
        self.raw = raw
        self.params = params or RunParams()

    @classmethod
    def from_path(cls, spark: SparkSession, root: str,
                  params: RunParams | None = None) -> "Registry":
        return cls(read_all_raw(spark, root), params)

    def pin(self, names: list[str]) -> "Registry":
        """Compute the named models once and keep them in the shared
        checkpoint folder, so that many checks or reports reading the same
        model do not recompute it and read only its columns that they use.
        Returns self."""
        for name in names:
            self.__dict__[name] = store(getattr(self, name), name)
        return self

    @property
    def _audit(self):
        return self.params.run_at, self.params.run_id

    # staging
    @cached_property
    def stg_empresas(self) -> DataFrame:
        return staging.stg_empresas(self.raw["empresas"], *self._audit)

    @cached_property
    def stg_estabelecimentos(self) -> DataFrame:
        return staging.stg_estabelecimentos(self.raw["estabelecimentos"], *self._audit)

    @cached_property
    def stg_socios(self) -> DataFrame:
        return staging.stg_socios(self.raw["socios"], *self._audit)

    @cached_property
    def stg_simples(self) -> DataFrame:
        return staging.stg_simples(self.raw["simples"], *self._audit)

    @cached_property
    def stg_cnaes(self) -> DataFrame:
        return staging.stg_cnaes(self.raw["cnaes"], *self._audit)

    @cached_property
    def stg_naturezas(self) -> DataFrame:
        return staging.stg_naturezas(self.raw["naturezas"], *self._audit)

    @cached_property
    def enrichment_landing(self) -> DataFrame:
        return flatten_enrichment(self.raw["respostas_api"])

    @cached_property
    def stg_enrichment(self) -> DataFrame:
        return staging.stg_enrichment(self.enrichment_landing, *self._audit)

    # intermediate
    @cached_property
    def establishments_per_company(self) -> DataFrame:
        return marts.establishments_per_company(self.stg_estabelecimentos)

    @cached_property
    def partners_per_company(self) -> DataFrame:
        return marts.partners_per_company(self.stg_socios)

    # marts
    @cached_property
    def dim_cnae(self) -> DataFrame:
        return marts.dim_cnae(self.stg_cnaes, *self._audit)

    @cached_property
    def dim_natureza_juridica(self) -> DataFrame:
        return marts.dim_natureza_juridica(self.stg_naturezas, *self._audit)

    @cached_property
    def dim_empresa(self) -> DataFrame:
        return marts.dim_empresa(self.stg_empresas, self.stg_enrichment, *self._audit)

    @cached_property
    def active_companies_fact(self) -> DataFrame:
        return marts.active_companies(
            self.dim_empresa, self.establishments_per_company, self.partners_per_company,
            self.stg_simples, self.params.as_of, *self._audit)

    # history
    @cached_property
    def capital_history_snapshot(self) -> DataFrame:
        from cadastra.plans.capital_history import capital_history
        return capital_history(self.raw["empresas"])
