"""Document quality: a text classifier, corrected by what its site is like.

A logistic regression over words and signs, trained on labelled documents, gives each document
its own evidence. Sites and the paths below them get a posterior rate of good documents from the
evidence of all their documents, and small ones stay near the rate of the level above. Both are
combined as odds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from downpour.llm.shrinkage import shrunk_rates
from downpour.llm.storage import stored

# About how many labelled documents the classifier is fitted on; more are sampled by their id.
TRAINING_DOCUMENTS = 20_000
# Words and signs in the model: the most frequent that this share of the sample has.
TERMS = 4_000
TERM_SHARE = 0.002
# Documents below this posterior probability of being good are rejected.
LEAST_PROBABILITY = 0.5
_CERTAIN = 1e-6


def _described(docs: DataFrame) -> DataFrame:
    """Words, runs of signs, how varied they are, and the length."""
    terms = F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"(\p{L}+|[^\p{L}\s]+)"), F.lit(1))
    count = F.size("terms")
    return (
        docs.withColumn("terms", terms)
        .withColumn("varied", F.size(F.array_distinct("terms")) / F.greatest(count, F.lit(1)))
        .withColumn("length", F.log1p(count))
        .drop("text")
    )


def _odds(probability: Column) -> Column:
    bounded = F.greatest(F.least(probability, F.lit(1 - _CERTAIN)), F.lit(_CERTAIN))
    return F.log(bounded / (1 - bounded))


def classifier_evidence(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents without text, with ``evidence``: the classifier's probability of good.

    ``docs`` has columns id and text, ``labels`` id and good (boolean). Without labelled
    documents of both kinds the evidence is 0.5 for all.
    """
    labels = labels.where("id is not null and good is not null")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labels.count()))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = stored(labels.where(chosen).select("id", F.col("good").cast("double").alias("label")), "labels")
    training = stored(_described(docs.select("id", "text").join(sample, "id")), "training")
    if training.select("label").distinct().count() < 2:
        return docs.drop("text").withColumn("evidence", F.lit(0.5))
    model = Pipeline(stages=[
        CountVectorizer(inputCol="terms", outputCol="words", binary=True, vocabSize=TERMS, minDF=TERM_SHARE),
        VectorAssembler(inputCols=["words", "varied", "length"], outputCol="features"),
        LogisticRegression(regParam=0.002, maxIter=60),
    ]).fit(training)
    scored = model.transform(_described(docs))
    return scored.select(*(c for c in docs.columns if c != "text"), vector_to_array("probability")[1].alias("evidence"))


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    site_columns: Sequence[str] = ("source", "lang"),
    id_column: str = "doc_id",
    text_column: str = "text",
    least_probability: float = LEAST_PROBABILITY,
) -> DataFrame:
    """One row per document: id, evidence, site_rate, probability and kept.

    ``labels`` has the documents' ids and a boolean column good. ``site_columns`` name the site
    and the levels below it, from wide to narrow; nulls form a group of their own. Null and empty
    texts are judged as texts without words. Repeated rows stay; an empty table gives an empty
    result. Other columns are neither read nor returned.
    """
    levels = [f"site_{number}" for number in range(len(site_columns))]
    sites = [F.col(name).alias(level) for name, level in zip(site_columns, levels)]
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), *sites)
    labels = labels.select(F.col(id_column).alias("id"), "good")
    scored = stored(classifier_evidence(narrow, labels), "evidence")
    rates = shrunk_rates(scored, levels, "evidence")[-1].withColumnsRenamed({level: f"{level}_of_rate" for level in levels})
    overall = F.lit(scored.agg(F.avg("evidence")).first()[0])
    odds = _odds(F.col("evidence")) + _odds(F.col("rate")) - _odds(overall)
    probability = 1 / (1 + F.exp(-odds))
    return (
        scored.join(rates, [F.col(level).eqNullSafe(F.col(f"{level}_of_rate")) for level in levels], "left")
        .select(F.col("id").alias(id_column), "evidence", F.col("rate").alias("site_rate"), probability.alias("probability"))
        .withColumn("kept", F.col("probability") >= least_probability)
    )
