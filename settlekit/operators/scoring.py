"""Probability of write-off for open invoices, learned from the ledger's settled history.

A logistic regression from Spark ML is trained on invoices whose due date
lies at least 150 days before the snapshot (long enough for a default to have
been written off). Features are known at the invoice date only: amount,
credit terms (as a number and as a class), state, and the client's invoicing
history before that invoice. Payment
and write-off dates never enter a feature. Training is distributed (gradient
aggregation over partitions); scoring is a column expression.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WRITE_OFF_LAG_DAYS = 150
#: Probability given to every invoice of a ledger too young to have settled history.
WITHOUT_HISTORY = 0.05
SCORE_COLUMNS = ["invoice_id", "client_id", "aging_bucket", "invoice_amount", "p_default"]


def invoice_features(ar_invoices: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per invoice: features known at its invoice date.

    The client's prior invoice count and amount come from a window per client
    ordered by date; a client has one invoice per month and state, so each
    window partition stays small even for the largest client.
    """
    prior = Window.partitionBy("client_id").orderBy("invoice_date", "invoice_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    states = sellers.select(F.col("seller_id").alias("client_id"), F.col("seller_state").alias("_home_state"))
    withf = ar_invoices.join(states, "client_id", "left").select(
        "*",
        F.log1p(F.greatest(F.col("invoice_amount").cast("double"), F.lit(0.0))).alias("f_log_amount"),
        F.coalesce(F.col("credit_terms_days"), F.lit(0)).cast("double").alias("f_terms"),
        F.coalesce(F.col("credit_terms_days").cast("string"), F.lit("?")).alias("f_terms_class"),
        F.log1p(F.coalesce(F.sum(F.col("invoice_amount").cast("double")).over(prior), F.lit(0.0))).alias("f_log_prior"),
        F.log1p(F.count(F.lit(1)).over(prior).cast("double")).alias("f_log_prior_n"),
        F.coalesce(F.upper(F.trim(F.coalesce("client_state", "_home_state"))), F.lit("?")).alias("f_state"),
        F.col("due_date").isNull().cast("double").alias("f_no_due"),
    )
    return withf


def invoice_default_score(
    ar_invoices: DataFrame,
    sellers: DataFrame,
    aging: DataFrame,
    snapshot: DataFrame,
    seed: int = 17,
    holdout: float = 0.2,
) -> tuple[DataFrame, DataFrame]:
    """Score every open invoice of ``aging``; also return the scored training rows.

    Returns ``(scores, training)``. ``training`` holds every training row with
    ``label``, ``p_default`` and ``held_out``: a seeded random fifth is kept
    out of fitting, so the caller can measure the model on rows it never saw.
    """
    feats = invoice_features(ar_invoices, sellers).crossJoin(F.broadcast(snapshot.select("as_of_date")))
    as_of = F.col("as_of_date")
    train = feats.where(F.col("due_date") <= F.date_sub(as_of, WRITE_OFF_LAG_DAYS)).withColumn(
        "label",
        (F.col("writeoff_date").isNotNull() & (F.col("writeoff_date") <= as_of)).cast("double"),
    )
    held_flag = F.abs(F.xxhash64(F.lit(seed), F.col("invoice_id")) % 1000) < int(holdout * 1000)
    train = train.withColumn("held_out", held_flag)
    fit_rows = train.where(~F.col("held_out"))
    pipeline = Pipeline(
        stages=[
            StringIndexer(
                inputCols=["f_state", "f_terms_class"],
                outputCols=["f_state_idx", "f_terms_idx"],
                handleInvalid="keep",
            ),
            OneHotEncoder(
                inputCols=["f_state_idx", "f_terms_idx"],
                outputCols=["f_state_vec", "f_terms_vec"],
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=[
                    "f_log_amount", "f_terms", "f_log_prior", "f_log_prior_n", "f_no_due", "f_state_vec", "f_terms_vec",
                ],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0),
        ]
    )
    model = None if fit_rows.isEmpty() else pipeline.fit(fit_rows)

    def score(df: DataFrame) -> DataFrame:
        if model is None:
            return df.withColumn("p_default", F.lit(WITHOUT_HISTORY))
        return model.transform(df).withColumn("p_default", vector_to_array("probability")[1])

    open_feats = feats.join(aging.select("invoice_id", "aging_bucket"), "invoice_id")
    scores = score(open_feats).select(*SCORE_COLUMNS)
    training = score(train).select("invoice_id", "label", "p_default", "held_out")
    return scores, training
