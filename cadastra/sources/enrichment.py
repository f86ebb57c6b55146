"""Landed enrichment lookups: flatten JSON responses into the raw table.

The lookups themselves are made elsewhere and landed as
``(cnpj_basico, body, carregado_em)`` rows. Flattening is a projection
over that table, so it runs on every partition in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ENRICHMENT_COLUMNS = [
    "cnpj_basico", "situacao", "porte", "abertura", "capital_social",
    "atividade_principal", "carregado_em",
]


def flatten_enrichment(responses: DataFrame) -> DataFrame:
    """Six-column raw enrichment table from landed JSON responses.

    Keeps rows whose body is a valid JSON object and whose ``status`` is
    not exactly ``ERROR`` (an absent status is a success). The activity
    is the ``code`` of the first ``atividade_principal`` element, NULL
    when the list is absent or empty. Values are not trimmed.
    """
    # Inside brackets, text after the object makes the whole invalid, or a longer list.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    values = F.try_variant_get(whole, "$", "array<variant>")
    parsed = responses.select("cnpj_basico", "carregado_em",
                              F.when(F.size(values) == 1, F.get(values, 0)).alias("_v"))
    is_object = F.schema_of_variant(F.col("_v")).startswith("OBJECT")

    def field(path: str):
        return F.try_variant_get(F.col("_v"), path, "string")

    status_ok = ~F.coalesce(field("$.status") == F.lit("ERROR"), F.lit(False))
    return (parsed
            .where(F.col("_v").isNotNull() & is_object & status_ok)
            .select(
                "cnpj_basico",
                field("$.situacao").alias("situacao"),
                field("$.porte").alias("porte"),
                field("$.abertura").alias("abertura"),
                field("$.capital_social").alias("capital_social"),
                field("$.atividade_principal[0].code").alias("atividade_principal"),
                "carregado_em",
            ))
