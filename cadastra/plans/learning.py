"""Learned scores over the registry with Spark MLlib.

Both models train and score as distributed MLlib pipelines; held-out
rows are chosen by the last digit of the company root, a split that is
stable from run to run and independent of row order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions.codes import cnae_section
from cadastra.sources.workspace import store

KEY = "cnpj_basico"
HELD_OUT_DIGITS = ("8", "9")
# Training keeps rows in memory many times as large as stored ones, so they are dealt evenly.
ROWS_PER_PARTITION = 100_000


def held_out(root: str = KEY):
    return F.substring(F.col(root), -1, 1).isin(*HELD_OUT_DIGITS)


def dealt_evenly(rows: DataFrame) -> DataFrame:
    """Rows in partitions of a bounded number of rows."""
    n = -(-rows.count() // ROWS_PER_PARTITION)
    return rows.repartition(n) if n > 1 else rows


def closure_features(stg_companies: DataFrame, per_estab: DataFrame,
                     stg_regimes: DataFrame, as_of) -> DataFrame:
    """One row per company with a company row and establishments: label
    ``fechada`` (no active establishment) and registry attributes. Nothing
    derived from a status or status date is used as a feature."""
    regimes = stg_regimes.select(KEY, "optante_simples", "optante_mei")
    rows = (stg_companies.select(KEY, "cod_natureza_juridica", "cod_porte", "capital_social")
            .join(per_estab.select(KEY, "qtd_estabelecimentos", "qtd_estabelecimentos_ativos",
                                   "uf_matriz", "cod_cnae_principal", "data_inicio_atividade"),
                  on=KEY, how="inner")
            .join(regimes, on=KEY, how="left"))
    age = F.datediff(F.lit(as_of).cast("date"), F.col("data_inicio_atividade")) / F.lit(365.25)
    return rows.select(
        KEY,
        (F.col("qtd_estabelecimentos_ativos") == 0).alias("fechada"),
        F.coalesce("cod_natureza_juridica", F.lit("?")).alias("natureza"),
        F.coalesce("cod_porte", F.lit("?")).alias("porte"),
        F.coalesce("uf_matriz", F.lit("?")).alias("uf"),
        F.coalesce(cnae_section("cod_cnae_principal"), F.lit("?")).alias("secao"),
        F.coalesce(F.substring("cod_cnae_principal", 1, 2), F.lit("?")).alias("divisao"),
        F.coalesce(F.log1p(F.greatest(F.col("capital_social").cast("double"), F.lit(0.0))),
                   F.lit(-1.0)).alias("log_capital"),
        F.col("capital_social").isNull().cast("double").alias("sem_capital"),
        F.coalesce(age, F.lit(-1.0)).alias("idade"),
        F.col("data_inicio_atividade").isNull().cast("double").alias("sem_inicio"),
        F.col("qtd_estabelecimentos").cast("double").alias("estabelecimentos"),
        F.coalesce(F.col("optante_simples").cast("double"), F.lit(-1.0)).alias("simples"),
        F.coalesce(F.col("optante_mei").cast("double"), F.lit(-1.0)).alias("mei"),
    )


CATEGORICAL = ["natureza", "porte", "uf", "secao", "divisao"]
NUMERIC = ["log_capital", "sem_capital", "idade", "sem_inicio", "estabelecimentos",
           "simples", "mei"]


def closure_risk(features: DataFrame, seed: int = 7) -> DataFrame:
    """Train on companies outside the held-out digits; score held-out ones
    with the probability of having no active establishment."""
    features = store(features, "closure-features")
    train = dealt_evenly(features.where(~held_out())).withColumn("label", F.col("fechada").cast("double"))
    test = features.where(held_out())
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep")
              for c in CATEGORICAL]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                                outputCols=[f"{c}_oh" for c in CATEGORICAL],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC,
                                  outputCol="features"))
    stages.append(GBTClassifier(labelCol="label", featuresCol="features", maxIter=40,
                                maxDepth=4, seed=seed))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(KEY, "fechada", prob.alias("score"))


def trade_name_rows(stg_estab: DataFrame) -> DataFrame:
    """Establishments with a trade name and a known activity section."""
    section = cnae_section("cod_cnae_principal")
    return (stg_estab.where(F.col("nome_fantasia").isNotNull() & section.isNotNull())
            .select("cnpj", KEY, "nome_fantasia", section.alias("secao_real")))


def activity_from_name(rows: DataFrame) -> DataFrame:
    """Predict the activity section from the trade name alone.

    The name is lower-cased and split on white space, so case and runs of
    spaces do not change the prediction. Words are hashed into binary
    features for a multinomial logistic regression, which learns weights
    for activity words and leaves one-off words near zero.
    """
    rows = store(rows, "trade-names")  # read by each step of the training
    train = rows.where(~held_out())
    test = rows.where(held_out())
    words = Pipeline(stages=[
        RegexTokenizer(inputCol="nome_fantasia", outputCol="words", pattern=r"\s+",
                       toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 16, binary=True),
    ]).fit(train)
    # Labels are indexed for training only: a section seen first in held-out rows
    # cannot be predicted, but its rows are scored like all others.
    index = StringIndexer(inputCol="secao_real", outputCol="label").fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                               regParam=0.02, maxIter=40).fit(index.transform(words.transform(train)))
    scored = model.transform(words.transform(test))
    to_section = IndexToString(inputCol="prediction", outputCol="secao_prevista", labels=index.labels)
    return to_section.transform(scored).select("cnpj", "secao_real", "secao_prevista")
