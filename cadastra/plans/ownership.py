"""Corporate links between registry companies, from company partners.

A partner row of type company (``cod_tipo_socio`` 1) whose document is a
14-digit establishment key names another company: its first eight digits
are that company's root. The partner company owns a stake in the row's
company.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra import domains
from cadastra.operators.graph import connected_components, shortest_reach

KEY = "cnpj_basico"


def ownership_links(stg_partners: DataFrame) -> DataFrame:
    """Distinct (owned, owner) root pairs from company partners."""
    doc = F.col("documento_socio")
    return (stg_partners
            .where((F.col("cod_tipo_socio") == F.lit(domains.CORPORATE_PARTNER))
                   & doc.rlike(r"^[0-9]{14}$"))
            .select(F.col(KEY).alias("owned"), F.substring(doc, 1, 8).alias("owner"))
            .distinct())


def corporate_groups(stg_partners: DataFrame) -> DataFrame:
    """Connected components of companies linked by company partners: each
    root with its group (smallest root of the component) and group size."""
    links = ownership_links(stg_partners)
    labels = connected_components(links, "owned", "owner")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("tamanho"))
    return labels.join(sizes, on="label").select(
        F.col("vertex").alias(KEY), F.col("label").alias("grupo"), "tamanho")


def ownership_closure(stg_partners: DataFrame) -> DataFrame:
    """Every company above each company through chains of ownership, with
    the shortest chain length; companies on a cycle own themselves."""
    links = ownership_links(stg_partners)
    reach = shortest_reach(links, "owner", "owned")
    return reach.select(F.col("end").alias(KEY), F.col("start").alias("controladora"),
                        F.col("length").alias("nivel"))


def partner_network_hubs(stg_partners: DataFrame, min_companies: int = 2) -> DataFrame:
    """Companies that are company partners of at least ``min_companies``
    other companies, with how many: the hubs that skew joins on corporate
    links."""
    links = ownership_links(stg_partners).where(F.col("owned") != F.col("owner"))
    return (links.groupBy(F.col("owner").alias(KEY))
            .agg(F.count_distinct("owned").alias("empresas_participadas"))
            .where(F.col("empresas_participadas") >= min_companies))
