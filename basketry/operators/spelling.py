"""Typing errors in names, corrected against the name lexicon.

Two words are one edit apart if they become equal when each loses at most one
character, at places that fit the edit.  So every unknown name and every
lexicon value is written down once as it is and once without each of its
characters, and the two lists meet in an equi-join.  Each distinct name takes
part once, and no name is compared with the whole lexicon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.raw import read_delivered, read_lookup


def _shortened(words: DataFrame, column: str) -> DataFrame:
    """Each word as it is (at 0) and without its character at 1, 2, ...:
    adds ``stem``, ``at`` and the ``lost`` character."""
    word = F.col(column)
    forms = F.transform(F.sequence(F.lit(0), F.length(word)), lambda at: F.struct(
        F.when(at == 0, word).otherwise(F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.length(word)))).alias("stem"),
        at.alias("at"), F.when(at > 0, F.substring(word, at, F.lit(1))).alias("lost")))
    return words.select("*", F.inline(forms))


def single_edit_corrections(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The one lexicon value that is a single edit away from a name.

    ``names`` holds (kind, text), ``lexicon`` (kind, value).  An edit inserts,
    deletes or replaces a character or swaps two neighbours.  Names in the
    lexicon, and names with no such value or several, are left out.  Returns
    kind, text and corrected.
    """
    values = lexicon.where("kind is not null and value is not null").select("kind", "value").distinct()
    longest = values.select(F.max(F.length("value"))).scalar()
    unknown = (names.where(F.col("text").isNotNull() & (F.length("text") <= longest + 1)).distinct()
               .join(values.withColumnRenamed("value", "text"), ["kind", "text"], "left_anti"))
    known = _shortened(values, "value").select("kind", "stem", "value", F.col("at").alias("value_at"), F.col("lost").alias("value_lost"))
    apart = F.abs(F.col("at") - F.col("value_at"))
    one_edit = (((F.col("at") == 0) != (F.col("value_at") == 0))  # one more or one less character
                | ((F.col("at") > 0) & (F.col("value_at") > 0)
                   & ((apart == 0) | ((apart == 1) & (F.col("lost") == F.col("value_lost"))))))  # another one, or two swapped
    return (_shortened(unknown, "text").join(known, ["kind", "stem"]).where(one_edit)
            .groupBy("kind", "text").agg(F.min("value").alias("corrected"), F.max("value").alias("other"))
            .where("corrected = other").drop("other"))


def correct_name_typos(customers: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Given names and surnames with single typing errors corrected.

    Leading and trailing spaces are removed first.  Given names are compared
    with lexicon values of kind ``first``, surnames with those of kind
    ``last``, over all locales; a name stays if it is a lexicon value or if
    not exactly one value is a single edit away.  Every row is kept.
    """
    kinds = {"first": "name", "last": "surname"}
    first, last = (customers.select(F.lit(kind).alias("kind"), F.trim(column).alias("text")) for kind, column in kinds.items())
    corrections = single_edit_corrections(first.union(last), lexicon)
    out = customers.select("customer_id", "name", "surname", *(F.trim(c).alias(f"trimmed_{c}") for c in kinds.values()))
    for kind, column in kinds.items():
        found = corrections.where(F.col("kind") == kind).select(F.col("text").alias(f"trimmed_{column}"), F.col("corrected").alias(f"new_{column}"))
        out = out.join(found, f"trimmed_{column}", "left")
    return out.select("customer_id", "name", "surname",
                      *(F.coalesce(f"new_{c}", f"trimmed_{c}").alias(f"corrected_{c}") for c in kinds.values()))


def correct_name_typos_job(spark: SparkSession, root: str) -> DataFrame:
    return correct_name_typos(read_delivered(spark, root, "customers"), read_lookup(spark, root, "name_lexicon"))
