"""Learned jobs: a country for unlabelled customers, and a duplicate matcher.

Both train with Spark MLlib on features built by DataFrame joins and
aggregates, so training data, candidate pairs and scoring all stay
distributed; the only objects on the driver are the fitted models.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.dates import mixed_birth_date
from basketry.operators.countries import canonical_labels
from basketry.operators.matching import duplicate_candidate_pairs, duplicate_key_members
from basketry.session import written
from basketry.sources.raw import read_delivered, read_lookup

# ---------------------------------------------------------------------------
# infer_true_country


def calling_code(col: str = "mobile_phone_number"):
    """The digits after a leading '+' up to the first blank, else NULL."""
    return F.nullif(F.regexp_extract(F.col(col), r"^\+([0-9]+) ", 1), F.lit(""))


# Stands for a missing or empty feature value.
MISSING = "(none)"


# Names and their character pairs are hashed into this many features, so the
# model's size does not depend on how many names the customers have.
NAME_FEATURES = 1 << 16


def _country_features(customers: DataFrame) -> DataFrame:
    """Per record its calling code and the parts of its name: the given name,
    the surname, and the character pairs of both.  Names with typos and unseen
    names still share most pairs with the names of their locale."""
    def value(c):
        return F.coalesce(F.nullif(F.trim(c), F.lit("")), F.lit(MISSING))

    full = F.lower(F.concat_ws(" ", F.lit(""), "name", "surname", F.lit("")))
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.length(full) - 1, F.lit(1))),
                        lambda i: F.concat(F.lit("pair "), F.substring(full, i, F.lit(2))))
    return customers.select(
        "customer_id", value(calling_code()).alias("code"),
        F.concat(F.array(F.concat(F.lit("name "), value(F.col("name"))),
                         F.concat(F.lit("surname "), value(F.col("surname")))), pairs).alias("parts"))


def linked_country_votes(targets: DataFrame, labelled: DataFrame,
                         keys: tuple = (["email"], ["mobile_phone_number"])) -> DataFrame:
    """customer_id -> the canonical country most often given by labelled
    records that share one of the ``keys`` (ties to the smallest name).

    Labelled records are counted per key and country first, so a target row
    meets at most one row per country, however many records share its key.
    """
    parts = []
    for cols in keys:
        present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
        t = targets.where(present).select("customer_id", *cols)
        lab = (labelled.where(present).groupBy(*cols, "canonical_country")
               .agg(F.count(F.lit(1)).alias("votes")))
        parts.append(t.join(lab, cols).select("customer_id", "canonical_country", "votes"))
    votes = (reduce(DataFrame.unionByName, parts)
             .groupBy("customer_id", "canonical_country").agg(F.sum("votes").alias("votes")))
    best = Window.partitionBy("customer_id").orderBy(F.desc("votes"), F.asc("canonical_country"))
    return (votes.withColumn("r", F.row_number().over(best)).where("r = 1")
            .select("customer_id", F.col("canonical_country").alias("linked_country")))


def infer_true_country(customers: DataFrame, truth: DataFrame, profiles: DataFrame) -> DataFrame:
    """Predict the country of every customer id whose rows all lack a label.

    Training rows are labelled records (non-NULL country) with a known true
    country; the ids being predicted never contribute their own truth.  In
    order of preference a target takes:

    1. the country named by labelled records sharing its email or phone;
    2. the country of its phone's calling code, when only one country has it;
    3. the most common training country among records of the name locale
       predicted from its names (naive Bayes over names and their character
       pairs) and the same calling code, else of that locale alone.

    Full names are not used as links: within a locale's small name lexicon,
    namesakes from other countries of the locale are common.
    """
    locales = profiles.select(F.col("country").alias("label_country"), F.col("locale").alias("label_locale"))
    per_id = customers.groupBy("customer_id").agg(F.count("country").alias("labels"))
    target_ids = per_id.where("labels = 0").select("customer_id")
    targets = customers.join(target_ids, "customer_id", "left_semi")
    train = (customers.where(F.col("country").isNotNull())
             .join(truth.where(F.col("true_country").isNotNull())
                   .select("customer_id", F.col("true_country").alias("label_country")), "customer_id")
             .join(locales, "label_country"))
    stages = [HashingTF(inputCol="parts", outputCol="features", numFeatures=NAME_FEATURES),
              StringIndexer(inputCol="label_locale", outputCol="label"),
              NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5, modelType="multinomial")]
    train_rows = _country_features(train).join(
        train.select("customer_id", "label_locale", "label_country").distinct(), "customer_id")
    model = Pipeline(stages=stages).fit(train_rows)
    labels = model.stages[-2].labels
    scored = model.transform(_country_features(targets).withColumn("label_locale", F.lit(labels[0])))
    decoded = IndexToString(inputCol="prediction", outputCol="locale", labels=labels).transform(scored)
    # Per (locale, code) and per locale, the most common training country.
    counted = train_rows.groupBy("label_locale", "code", "label_country").agg(F.count(F.lit(1)).alias("n"))
    by_code = (counted.withColumn("r", F.row_number().over(
        Window.partitionBy("label_locale", "code").orderBy(F.desc("n"), F.asc("label_country"))))
        .where("r = 1").select(F.col("label_locale").alias("locale"), "code",
                               F.col("label_country").alias("code_country")))
    by_locale = (counted.groupBy("label_locale", "label_country").agg(F.sum("n").alias("n"))
                 .withColumn("r", F.row_number().over(
                     Window.partitionBy("label_locale").orderBy(F.desc("n"), F.asc("label_country"))))
                 .where("r = 1").select(F.col("label_locale").alias("locale"),
                                        F.col("label_country").alias("locale_country")))
    unique_code = (profiles.groupBy(F.col("calling_code").alias("code"))
                   .agg(F.count(F.lit(1)).alias("k"), F.min("country").alias("coded_country"))
                   .where("k = 1").drop("k"))
    best_row = Window.partitionBy("customer_id").orderBy(F.desc("confidence"), F.asc("locale"))
    per_target = (decoded.withColumn("confidence", F.array_max(vector_to_array("probability")))
                  .join(unique_code, "code", "left")
                  .join(by_code, ["locale", "code"], "left")
                  .join(by_locale, "locale", "left")
                  .withColumn("model_country", F.coalesce("coded_country", "code_country", "locale_country"))
                  .withColumn("r", F.row_number().over(best_row)).where("r = 1")
                  .select("customer_id", "model_country"))
    labelled = canonical_labels(customers.where(F.col("country").isNotNull()), profiles) \
        .where(F.col("canonical_country").isNotNull())
    contact_votes = linked_country_votes(targets, labelled)
    return (per_target.join(contact_votes, "customer_id", "left")
            .select("customer_id", F.coalesce("linked_country", "model_country").alias("predicted_country")))


def infer_true_country_job(spark: SparkSession, root: str) -> DataFrame:
    return infer_true_country(read_delivered(spark, root, "customers"),
                              read_delivered(spark, root, "customer_truth"),
                              read_lookup(spark, root, "country_profiles"))


# ---------------------------------------------------------------------------
# learn_duplicate_matcher


def surname_neighbour_pairs(customers: DataFrame) -> DataFrame:
    """Pairs of ids (id_a < id_b) with surnames within one edit and names
    starting with the same letter.

    Each surname is blocked under itself and every one-character deletion
    (the deletion neighbourhood): two strings within one insertion, deletion
    or substitution share a block key, and ``levenshtein`` confirms the pair.
    """
    people = (customers.where(F.col("surname").isNotNull() & (F.length("name") > 0))
              .select("customer_id", F.substring("name", 1, 1).alias("initial"), "surname").distinct())
    variants = people.select(
        "customer_id", "initial", "surname",
        F.explode(F.array_union(
            F.array(F.col("surname")),
            F.transform(F.sequence(F.lit(1), F.greatest(F.length("surname"), F.lit(1))),
                        lambda i: F.concat(F.substring("surname", 1, i - 1),
                                           F.substring("surname", i + 1, F.length("surname")))))).alias("block"))
    a, b = variants.alias("a"), variants.alias("b")
    return (a.join(b, (F.col("a.initial") == F.col("b.initial")) & (F.col("a.block") == F.col("b.block"))
                   & (F.col("a.customer_id") < F.col("b.customer_id")))
            .where(F.levenshtein(F.col("a.surname"), F.col("b.surname")) <= 1)
            .select(F.col("a.customer_id").alias("id_a"), F.col("b.customer_id").alias("id_b"))
            .distinct())


def _row_profiles(customers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct record shapes per id, with how many ids share the full name
    and the surname (a rare name is stronger evidence than a common one)."""
    canon = canonical_labels(customers, profiles)
    shapes = canon.select(
        "customer_id", "name", "surname", "email", F.col("mobile_phone_number").alias("phone"),
        mixed_birth_date("date_of_birth").alias("born"), F.col("canonical_country").alias("country"),
        "source_id").distinct()
    full = (shapes.where(F.col("name").isNotNull() & F.col("surname").isNotNull())
            .groupBy("name", "surname").agg(F.count_distinct("customer_id").alias("name_ids")))
    last = (shapes.where(F.col("surname").isNotNull())
            .groupBy("surname").agg(F.count_distinct("customer_id").alias("surname_ids")))
    return shapes.join(full, ["name", "surname"], "left").join(last, "surname", "left")


def pair_features(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Features of each candidate pair, taken over the best-matching pair of
    their records (an id may carry several records)."""
    a = rows.select(*[F.col(c).alias(f"a_{c}") for c in rows.columns])
    b = rows.select(*[F.col(c).alias(f"b_{c}") for c in rows.columns])
    j = pairs.join(a, pairs["id_a"] == a["a_customer_id"]).join(b, pairs["id_b"] == b["b_customer_id"])

    def same(col):
        return F.coalesce((F.col(f"a_{col}") == F.col(f"b_{col}")).cast("double"), F.lit(0.5))

    def dist(col):
        return F.coalesce(F.levenshtein(F.col(f"a_{col}"), F.col(f"b_{col}")).cast("double"), F.lit(99.0))

    per_rows = j.select(
        "id_a", "id_b", "by_email", "by_phone", "by_name",
        dist("name").alias("name_dist"), dist("surname").alias("surname_dist"),
        same("born").alias("same_born"), same("country").alias("same_country"),
        same("source_id").alias("same_channel"), same("email").alias("same_email"),
        same("phone").alias("same_phone"),
        F.least(F.coalesce("a_name_ids", F.lit(0)), F.coalesce("b_name_ids", F.lit(0))).alias("name_ids"),
        F.least(F.coalesce("a_surname_ids", F.lit(0)), F.coalesce("b_surname_ids", F.lit(0))).alias("surname_ids"))
    return per_rows.groupBy("id_a", "id_b").agg(
        F.max(F.col("by_email").cast("double")).alias("by_email"),
        F.max(F.col("by_phone").cast("double")).alias("by_phone"),
        F.max(F.col("by_name").cast("double")).alias("by_name"),
        F.min("name_dist").alias("name_dist"), F.min("surname_dist").alias("surname_dist"),
        F.max("same_born").alias("same_born"), F.max("same_country").alias("same_country"),
        F.min("same_channel").alias("same_channel"), F.max("same_email").alias("same_email"),
        F.max("same_phone").alias("same_phone"),
        F.min("name_ids").cast("double").alias("name_ids"),
        F.min("surname_ids").cast("double").alias("surname_ids"))


MATCH_FEATURES = ["by_email", "by_phone", "by_name", "name_dist", "surname_dist", "same_born",
                  "same_country", "same_channel", "same_email", "same_phone", "name_ids", "surname_ids"]


def held_out(col, share_in_five: int = 1):
    """True for the fixed fifth of ids chosen by a hash of the id."""
    return F.pmod(F.xxhash64(F.lit("holdout"), col), F.lit(5)) < share_in_five


def learn_duplicate_matcher(customers: DataFrame, truth: DataFrame, profiles: DataFrame,
                            seed: int = 42) -> DataFrame:
    """Score held-out candidate pairs as the same person.

    Candidates are the shared-key pairs plus surname neighbours; a pair is
    positive when one id is the other's planted duplicate.  Every pair
    touching an id whose original (its ``duplicate_of``, else itself) is in a
    hash-chosen fifth of ids is held out; a gradient-boosted tree model is
    trained on the rest and scores the held-out pairs.
    """
    keyed = duplicate_candidate_pairs(customers)
    close = surname_neighbour_pairs(customers)
    pairs = (keyed.unionByName(close.select("id_a", "id_b", F.lit(False).alias("by_email"),
                                            F.lit(False).alias("by_phone"), F.lit(False).alias("by_name")))
             .groupBy("id_a", "id_b")
             .agg(F.max("by_email").alias("by_email"), F.max("by_phone").alias("by_phone"),
                  F.max("by_name").alias("by_name")))
    origin = truth.select("customer_id", F.coalesce("duplicate_of", "customer_id").alias("origin"),
                          "duplicate_of")
    oa = origin.select(F.col("customer_id").alias("id_a"), F.col("origin").alias("origin_a"),
                       F.col("duplicate_of").alias("dup_a"))
    ob = origin.select(F.col("customer_id").alias("id_b"), F.col("origin").alias("origin_b"),
                       F.col("duplicate_of").alias("dup_b"))
    labelled = (pairs.join(oa, "id_a", "left").join(ob, "id_b", "left")
                .withColumn("label", ((F.col("dup_a") == F.col("id_b")) | (F.col("dup_b") == F.col("id_a")))
                            .cast("double"))
                .fillna({"label": 0.0})
                .withColumn("hold", held_out(F.coalesce("origin_a", "id_a")) | held_out(F.coalesce("origin_b", "id_b"))))
    features = pair_features(labelled.select("id_a", "id_b", "by_email", "by_phone", "by_name"),
                             _row_profiles(customers, profiles))
    data = features.join(labelled.select("id_a", "id_b", "label", "hold"), ["id_a", "id_b"]).checkpoint()
    model = Pipeline(stages=[
        VectorAssembler(inputCols=MATCH_FEATURES, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=3, seed=seed),
    ]).fit(data.where(~F.col("hold")))
    scored = model.transform(data.where(F.col("hold")))
    return scored.select("id_a", "id_b", vector_to_array("probability")[1].alias("score"))


def learn_duplicate_matcher_job(spark: SparkSession, root: str) -> DataFrame:
    from basketry.session import checkpoint_root

    checkpoint_root(spark)
    return learn_duplicate_matcher(read_delivered(spark, root, "customers"),
                                   read_delivered(spark, root, "customer_truth"),
                                   read_lookup(spark, root, "country_profiles"))


# ---------------------------------------------------------------------------
# duplicate_member_scores


def duplicate_member_scores(customers: DataFrame, truth: DataFrame, profiles: DataFrame, seed: int = 42) -> DataFrame:
    """How likely each id is the same person as the smallest id of a key it shares.

    A key is an email, a phone or a full name.  Each id meets one
    representative per key, so candidates grow in line with the records, not
    with the square of a key's group.  A pair is positive when both ids have the
    same original in ``truth``.  Pairs touching a hash-chosen fifth of the
    originals are held out; boosted trees learn from the other labelled pairs
    and score all.  Returns customer_id, representative_id, score and held_out.
    """
    linked = duplicate_key_members(customers).where("customer_id <> first_id")
    pairs = linked.groupBy(F.col("customer_id").alias("id_a"), F.col("first_id").alias("id_b")).agg(
        *(F.bool_or(F.col("kind") == kind).alias(f"by_{kind}") for kind in ("email", "phone", "name")))
    features = pair_features(pairs, _row_profiles(customers, profiles))
    origin = truth.select("customer_id", F.coalesce("duplicate_of", "customer_id").alias("origin"))
    for side in "ab":
        features = features.join(origin.select(F.col("customer_id").alias(f"id_{side}"), F.col("origin").alias(f"origin_{side}")), f"id_{side}", "left")
    data = written(features.select(
        "id_a", "id_b", *MATCH_FEATURES, (F.col("origin_a") == F.col("origin_b")).cast("double").alias("label"),
        (held_out(F.coalesce("origin_a", "id_a")) | held_out(F.coalesce("origin_b", "id_b"))).alias("held_out")), "member-pairs")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=MATCH_FEATURES, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=seed),
    ]).fit(data.where("label is not null and not held_out"))
    return model.transform(data).select(F.col("id_a").alias("customer_id"), F.col("id_b").alias("representative_id"),
                                        vector_to_array("probability")[1].alias("score"), "held_out")


def duplicate_member_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_member_scores(read_delivered(spark, root, "customers"), read_delivered(spark, root, "customer_truth"),
                                   read_lookup(spark, root, "country_profiles"))
