"""Readmission risk: a model learned from past inpatient stays that scores every stay.

Each stay of the readmission analysis becomes one feature row: length of
stay, the patient's number of earlier stays and of earlier stays followed
by a readmission, age at admission, sex, the
diagnosis flags and the number of
recorded conditions.  The label is the 30-day readmission flag.

The split is by time.  A cutoff is drawn at a quantile of the admission
dates; the model learns only from stays whose 30-day outcome was already
known at the cutoff (discharged more than ``days`` days before it), and the
stays admitted on or after the cutoff are held out to measure it.  Every
stay is scored.

Training is Spark ML's logistic regression, which aggregates gradients
across partitions, so no stage gathers the stays in one place.  Classes are
weighted by their inverse frequency because readmissions are the minority.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import day_diff, norm_key
from carelake.operators.sequence import with_count_before
from carelake.operators.versions import current_patients
from carelake.plans.cohorts import RISK_TERMS
from carelake.session import work_dir

FEATURES = [
    "los_days", "open_stay", "prior_stays", "prior_readmissions", "age", "is_male",
    "Has_Diabetes", "Has_Hypertension", "Has_Asthma", "condition_rows",
]


def conditions_known(stays: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per patient and admission day: condition rows started by that day, and whether each risk term was among them.

    Conditions are summed per patient and day first, so that one patient's
    running total has a row a day at most.
    """
    text = F.lower("DESCRIPTION")
    terms = {name: F.count(F.when(text.contains(term), 1)) for name, term in RISK_TERMS.items()}
    daily = conditions.groupBy(norm_key("PATIENT").alias("PatientId"), F.col("START").alias("_day")).agg(
        F.count(F.lit(1)).alias("condition_rows"), *[n.alias(name) for name, n in terms.items()]
    )
    columns = ["condition_rows", *terms]
    days = stays.select("PatientId", F.to_date("AdmissionDate").alias("_day"), *[F.lit(0).alias(c) for c in columns]).distinct()
    total = daily.unionByName(days).groupBy("PatientId", "_day").agg(*[F.sum(c).alias(c) for c in columns])
    so_far = Window.partitionBy("PatientId").orderBy("_day")
    return total.select(
        "PatientId", "_day", F.sum("condition_rows").over(so_far).alias("condition_rows"),
        *[(F.sum(c).over(so_far) > 0).cast("int").alias(c) for c in terms],
    )


def stay_features(readmitted: DataFrame, patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """One row per stay with the model's features and its label ``readmitted`` (0 or 1)."""
    order = ["AdmissionDate", "CurrentEncounterId"]
    stays = with_count_before(readmitted, ["PatientId"], order, F.lit(True), F.to_date("AdmissionDate"), "prior_stays")
    # Earlier stays followed by a readmission; the latest of them is known by
    # this admission at the latest, so the count uses no future outcome.
    stays = with_count_before(
        stays, ["PatientId"], order, F.col("Is_30_Day_Readmission") == "yes", F.to_date("AdmissionDate"),
        "prior_readmissions",
    )
    per_patient = current_patients(patients, "BIRTHDATE", "GENDER").select(
        F.col("Id").alias("PatientId"), F.year("BIRTHDATE").alias("birth_year"),
        (F.upper(F.rtrim("GENDER")) == "M").cast("double").alias("is_male"),
    )
    known = conditions_known(stays, conditions)
    joined = stays.withColumn("_day", F.to_date("AdmissionDate")).join(per_patient, "PatientId", "left").join(
        known, ["PatientId", "_day"], "left"
    )
    los = day_diff("AdmissionDate", "DischargeDate")
    return joined.select(
        "CurrentEncounterId", "PatientId", "AdmissionDate", "DischargeDate",
        F.when(los >= 0, los).otherwise(0).cast("double").alias("los_days"),
        F.col("DischargeDate").isNull().cast("double").alias("open_stay"),
        F.col("prior_stays").cast("double").alias("prior_stays"),
        F.col("prior_readmissions").cast("double").alias("prior_readmissions"),
        F.coalesce(F.year("AdmissionDate") - F.col("birth_year"), F.lit(0)).cast("double").alias("age"),
        F.coalesce("is_male", F.lit(0.0)).alias("is_male"),
        *[F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("Has_Diabetes", "Has_Hypertension", "Has_Asthma")],
        F.coalesce("condition_rows", F.lit(0.0)).alias("condition_rows"),
        (F.col("Is_30_Day_Readmission") == "yes").cast("double").alias("readmitted"),
    )


def _cutoff(features: DataFrame, quantile: float):
    """The admission time at ``quantile`` of all stays (one value, computed by a distributed aggregate)."""
    seconds = F.unix_timestamp(F.col("AdmissionDate").cast("timestamp"))
    row = features.agg(F.percentile_approx(seconds, quantile).alias("q")).first()
    return row["q"] if row else None


def readmission_risk(
    readmitted: DataFrame,
    patients: DataFrame,
    conditions: DataFrame,
    holdout_quantile: float = 0.8,
    days: int = 30,
) -> tuple[DataFrame, PipelineModel | None, float | None]:
    """Score every stay; returns (scores, fitted model, held-out area under the ROC curve).

    ``scores`` has CurrentEncounterId, PatientId, AdmissionDate, readmitted
    (0/1), risk_score (probability of readmission) and split ('train',
    'holdout' or 'unused': too recent to label but before the cutoff).
    """
    spark = readmitted.sparkSession
    work_dir(spark)
    features = stay_features(readmitted, patients, conditions).checkpoint()
    cut = _cutoff(features, holdout_quantile)
    admitted = F.unix_timestamp(F.col("AdmissionDate").cast("timestamp"))
    discharged = F.unix_timestamp(F.col("DischargeDate").cast("timestamp"))
    if cut is None:
        split = F.lit("unused")
    else:
        split = (
            F.when(admitted >= F.lit(cut), F.lit("holdout"))
            .when(discharged < F.lit(cut) - F.lit(days * 86400), F.lit("train"))
            .otherwise(F.lit("unused"))
        )
    features = features.withColumn("split", split)
    train = features.where(F.col("split") == "train")
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.sum("readmitted").alias("pos")).first()
    n, pos = (stats["n"] or 0), (stats["pos"] or 0.0)
    if n == 0 or pos in (0, n):
        scored = features.withColumn("risk_score", F.lit(None).cast("double"))
        return _scores(scored), None, None
    weight = F.when(F.col("readmitted") == 1.0, F.lit(n / (2.0 * pos))).otherwise(F.lit(n / (2.0 * (n - pos))))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(labelCol="readmitted", weightCol="weight", maxIter=100, regParam=0.01),
    ])
    model = pipeline.fit(train.withColumn("weight", weight))
    scored = model.transform(features).withColumn("risk_score", vector_to_array("probability")[1])
    holdout = scored.where(F.col("split") == "holdout")
    auc = None
    if holdout.where(F.col("readmitted") == 1.0).limit(1).count() and holdout.where(
        F.col("readmitted") == 0.0
    ).limit(1).count():
        auc = BinaryClassificationEvaluator(labelCol="readmitted", rawPredictionCol="rawPrediction").evaluate(holdout)
    return _scores(scored), model, auc


def _scores(scored: DataFrame) -> DataFrame:
    return scored.select(
        "CurrentEncounterId", "PatientId", "AdmissionDate",
        F.col("readmitted").cast("int").alias("readmitted"), "risk_score", "split",
    )
