"""Persons entered twice: entries with the same or nearly the same name and nothing that speaks against it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.relational import join_group_values

EVIDENCE = ["email_address", "middle_name", "suffix"]


def _similar_names(names: DataFrame) -> DataFrame:
    """Pairs of distinct names one edit apart, both ways round, and each name with itself.

    Names one edit apart become equal once at most one character is deleted from either.  So only names
    that share such a shorter form meet, which are few, whatever the number of names.

    A name has about as many forms as characters.  Spark takes the forms for as small as the names and would
    send all of them to every executor through the driver, hence the hint for a join by shuffle.
    """
    shorter = F.transform(
        F.sequence(F.lit(1), F.char_length("name")),
        lambda i: F.concat(F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.char_length("name"))),
    )
    forms = F.array_distinct(F.concat(F.array("name"), F.when(F.char_length("name") > 0, shorter).otherwise(F.array())))
    keyed = names.select("name", F.explode(forms).alias("form"))
    other = keyed.withColumnRenamed("name", "other_name")
    edits = F.levenshtein("name", "other_name")
    return keyed.join(other.hint("merge"), "form").select("name", "other_name").distinct().withColumn("edits", edits).where("edits <= 1")


def persons_entered_twice(entries: DataFrame) -> DataFrame:
    """Pairs of entries whose names are at most one edit apart and whose other details don't contradict.

    ``entries`` holds ``entry_id``, ``first_name``, ``last_name`` and the columns of ``EVIDENCE``.  Case and
    outer spaces are ignored, accents are not.  A missing detail contradicts nothing.

    Entries that both have an address can only pair if it is the same, so they meet by name and address.
    Only entries without an address meet all others of their name, so a very common name costs little
    more than the pairs it has.
    """
    def clean(column: str) -> Column:
        return F.trim(F.lower(column))

    cleaned = entries.select(
        "entry_id",
        F.concat(clean("first_name"), F.lit(" "), clean("last_name")).alias("name"),
        *[F.lower(c).alias(c) for c in EVIDENCE],
    ).where(F.col("name").isNotNull())
    similar = _similar_names(cleaned.select("name").distinct())
    left = join_group_values(cleaned, similar.hint("merge"), ["name"])
    right = cleaned.select(F.col("name").alias("other_name"), *[F.col(c).alias(f"_{c}") for c in ("entry_id", *EVIDENCE)])
    right = right.hint("merge")

    agrees = F.lit(True)
    for c in EVIDENCE[1:]:
        agrees &= F.coalesce(F.col(c) == F.col(f"_{c}"), F.lit(True))
    known, other_known = F.col("email_address").isNotNull(), F.col("_email_address").isNotNull()
    same_name = left["other_name"] == right["other_name"]
    in_order = F.col("entry_id") < F.col("_entry_id")
    pairs = [
        left.where(known).join(right.where(other_known), same_name & (F.col("email_address") == F.col("_email_address")) & in_order & agrees),
        left.where(~known).join(right, same_name & in_order & agrees),
        left.where(known).join(right.where(~other_known), same_name & in_order & agrees),
    ]
    found = [p.select(F.col("entry_id").alias("entry_a"), F.col("_entry_id").alias("entry_b"), "edits") for p in pairs]
    return found[0].unionByName(found[1]).unionByName(found[2])
