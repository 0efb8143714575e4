"""Guessing the staking service and category of deposits that arrive without them.

A service sends its deposits from a small set of its own addresses, so the strongest
evidence is the sender: an unlabelled deposit takes the service that the same
``tx_from`` is most often labelled with. Next comes the beneficiary's most frequent
service. Deposits that share neither address with a labelled one go to a naive Bayes
classifier over amount, month and how much the sender deposits, fitted on all labelled
deposits; its confidence is often low, and ``basis`` tells such guesses apart. A deposit
that names its service but no category takes the service's commonest category.

Service names are matched after trimming and case folding; the reported name is the most
frequent spelling of the matched service.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.operators.joins import bounded_broadcast
from stakelens.session import ensure_checkpoint_dir
from stakelens.sources.readers import clean_deposits

BY_SENDER = "sender"
BY_BENEFICIARY = "beneficiary"
BY_PATTERN = "pattern"
BY_SERVICE = "service"
TRAITS = ["_amount", "_month", "_volume"]
HASHED_TRAITS = 1024


def service_key(entity: str = "entity") -> F.Column:
    """Matching key of a service name: trimmed and case-folded."""
    return F.lower(F.trim(F.col(entity)))


def _top1(df: DataFrame, by: str, value: str, weight: str) -> DataFrame:
    order = Window.partitionBy(by).orderBy(F.col(weight).desc(), F.col(value).asc())
    return df.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")


def prepared(deposits: DataFrame) -> DataFrame:
    """Each deposit once, with the traits that the classifier reads: the whole ETH amount,
    the month and the size class of the sender's number of deposits."""
    ensure_checkpoint_dir(deposits.sparkSession)
    d = clean_deposits(deposits)
    sent = d.groupBy("tx_from").agg(F.floor(F.log2(F.count(F.lit(1)))).cast("string").alias("_volume"))
    amount = F.floor("amount_staked").cast("string")
    traits = d.withColumns({"_amount": amount, "_month": F.date_format("block_time", "yyyy-MM")}).join(sent, "tx_from", "left")
    # Read by every lookup table, the classifier and the guesses.
    return traits.checkpoint()


def fit_pattern(labelled: DataFrame):
    """Classifier from traits to service; None without labelled deposits. The model holds one
    number per service and hashed trait, whatever the number of deposits."""
    if labelled.isEmpty():
        return None
    index = StringIndexer(inputCol="service", outputCol="_index", handleInvalid="skip").fit(labelled)
    hashed = FeatureHasher(inputCols=TRAITS, outputCol="_features", numFeatures=HASHED_TRAITS)
    bayes = NaiveBayes(featuresCol="_features", labelCol="_index", predictionCol="_guess", probabilityCol="_chances")
    fitted = Pipeline(stages=[hashed, bayes]).fit(index.transform(labelled))
    named = IndexToString(inputCol="_guess", outputCol="_p_service", labels=index.labels)
    return lambda df: named.transform(fitted.transform(df)).withColumn("_p_conf", F.array_max(vector_to_array("_chances")))


def label_model(labelled: DataFrame) -> dict:
    """What labelled :func:`prepared` deposits teach: lookup tables by sender and beneficiary,
    names, and the classifier."""
    lab = labelled.where(F.col("entity").isNotNull()).withColumn("service", service_key())
    spelling = _top1(lab.groupBy("service", "entity").agg(F.count(F.lit(1)).alias("_n")), "service", "entity", "_n")
    category = _top1(
        lab.where(F.col("entity_category").isNotNull())
        .groupBy("service", "entity_category")
        .agg(F.count(F.lit(1)).alias("_n")),
        "service",
        "entity_category",
        "_n",
    )
    names = spelling.select("service", F.col("entity").alias("name")).join(
        category.select("service", F.col("entity_category").alias("category")), "service", "left"
    )

    def per(key: str) -> DataFrame:
        counts = lab.groupBy(key, "service").agg(F.count(F.lit(1)).alias("_n"))
        totals = counts.groupBy(key).agg(F.sum("_n").alias("_total"))
        best = _top1(counts, key, "service", "_n").join(totals, key)
        return best.select(key, "service", (F.col("_n") / F.col("_total")).alias("confidence"))

    return {"sender": per("tx_from"), "beneficiary": per("withdrawal_address"), "names": names, "pattern": fit_pattern(lab)}


def predict_labels(model: dict, unlabelled: DataFrame) -> DataFrame:
    """One row per :func:`prepared` deposit: guessed service, category, confidence, basis."""
    if model["pattern"] is None:
        nothing = {"_p_service": F.lit(None).cast("string"), "_p_conf": F.lit(None).cast("double")}
        u = unlabelled.withColumns(nothing)
    else:
        u = model["pattern"](unlabelled)
    u = u.select("deposit_index", "tx_from", "withdrawal_address", "_p_service", "_p_conf")
    s = model["sender"].select("tx_from", F.col("service").alias("_s_service"), F.col("confidence").alias("_s_conf"))
    b = model["beneficiary"].select(
        "withdrawal_address", F.col("service").alias("_b_service"), F.col("confidence").alias("_b_conf")
    )
    by = [(BY_SENDER, "_s"), (BY_BENEFICIARY, "_b"), (BY_PATTERN, "_p")]
    guessed = u.join(s, "tx_from", "left").join(b, "withdrawal_address", "left").select(
        "deposit_index",
        F.coalesce(*[F.col(f"{c}_service") for _, c in by]).alias("service"),
        F.coalesce(*[F.col(f"{c}_conf") for _, c in by]).alias("confidence"),
        F.coalesce(*[F.when(F.col(f"{c}_service").isNotNull(), name) for name, c in by]).alias("basis"),
    )
    return _named(guessed, model)


def _named(guessed: DataFrame, model: dict) -> DataFrame:
    return guessed.join(model["names"], "service", "left").select(
        "deposit_index", F.col("name").alias("entity"), "category", "confidence", "basis"
    )


def entity_label_inference(deposits: DataFrame) -> DataFrame:
    """Service and category for every deposit that lacks either.

    One row per deposit without an entity (guessed, see the module) or with an entity but no
    category (``basis`` is ``service``, ``confidence`` is 1). ``entity`` is NULL only if no
    deposit at all is labelled, ``category`` if no deposit of the service has one.
    """
    d = prepared(deposits)
    model = label_model(d)
    known = d.where(F.col("entity").isNotNull() & F.col("entity_category").isNull()).select(
        "deposit_index", service_key().alias("service"), F.lit(1.0).alias("confidence"), F.lit(BY_SERVICE).alias("basis")
    )
    return predict_labels(model, d.where(F.col("entity").isNull())).unionByName(_named(known, model))


def complete_deposit_labels(deposits: DataFrame) -> DataFrame:
    """Every deposit with one spelling of its service, and a category where its service has one.

    The commonest spelling and category win, ties go to the first in code point order.
    Categories that were given stay. Spellings and categories are counted together in one pass,
    which leaves a few rows for each service.
    """
    ensure_checkpoint_dir(deposits.sparkSession)
    d = clean_deposits(deposits).withColumn("service", service_key())
    kinds = d.where("service is not null").groupBy("service", F.trim("entity").alias("name"), F.col("entity_category").alias("category")).count()
    votes = lambda by: -F.sum("count").over(Window.partitionBy("service", by))
    counted = kinds.select("service", F.struct(votes("name"), "name").alias("n"), F.when(F.col("category").isNotNull(), F.struct(votes("category"), "category")).alias("c"))
    names = counted.groupBy("service").agg(F.min("n")["name"].alias("name"), F.min("c")["category"].alias("category"))
    named = d.join(bounded_broadcast(names.checkpoint()), "service", "left")
    given = F.col("entity_category")
    return named.select(
        *[c for c in deposits.columns if c not in ("entity", "entity_category")],
        F.col("name").alias("entity"),
        F.coalesce(given, "category").alias("entity_category"),
        (given.isNull() & F.col("category").isNotNull()).alias("category_filled"),
    )


def held_out_accuracy(deposits: DataFrame, hide_by: str = "deposit_index", share: float = 0.2, seed: int = 7) -> DataFrame:
    """Accuracy of the guesses on labelled deposits hidden from the model.

    Labelled deposits are split by a hash of ``hide_by``; with ``tx_from``, all deposits of a
    hidden sender are hidden. Columns: ``held_out``, ``guessed``, ``correct``, ``accuracy``
    and ``commonest``, the accuracy of always naming the service seen most often.
    """
    d = prepared(deposits).where(F.col("entity").isNotNull())
    hidden = F.pmod(F.xxhash64(hide_by, F.lit(seed)), F.lit(1000)) < int(share * 1000)
    seen, asked = d.where(~hidden), d.where(hidden)
    top = seen.groupBy(service_key().alias("_top")).count().orderBy(F.desc("count"), "_top").limit(1).select("_top")
    guesses = predict_labels(label_model(seen), asked)
    scored = guesses.join(asked.select("deposit_index", service_key().alias("_truth")), "deposit_index").join(
        F.broadcast(top), F.col("_truth") == F.col("_top"), "left"
    )
    return scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count("entity").alias("guessed"),
        F.count_if(service_key() == F.col("_truth")).alias("correct"),
        F.count("_top").alias("_common"),
    ).select(
        "held_out", "guessed", "correct",
        F.try_divide("correct", "held_out").alias("accuracy"), F.try_divide("_common", "held_out").alias("commonest"),
    )
