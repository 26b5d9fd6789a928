"""Invoices that were probably entered twice, also with a mistyped reference.

References one typing error apart share a spelling that is left when one character is
taken out of either. These shortened spellings are the index that finds candidates, so
references are compared only with those that share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["fiscal_year", "doc_no"]
VALUE = ["gross_amount", "currency"]


def shortened(text: Column) -> Column:
    """Hashes of the text itself and of every spelling with one character less."""
    places = F.sequence(F.lit(1), F.char_length(text))
    less = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text)))))
    return F.array_distinct(F.array_append(less, F.xxhash64(text)))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one added, missing or replaced character, or two swapped neighbours, turn ``a`` into ``b``."""
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.char_length(a) - 1, F.lit(1))),
        lambda i: F.concat(
            F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
            F.substring(a, i + 2, F.char_length(a)),
        ) == b,
    )
    return (a != b) & ((F.levenshtein(a, b, 1) >= 0) | ((F.char_length(a) == F.char_length(b)) & swapped))


def duplicate_invoices(invoices: DataFrame) -> DataFrame:
    """Invoices with at least one double: their number, how many agree in amount too, and the earliest of them.

    Doubles have the same vendor and an equal reference, or the same vendor, amount and
    currency and references one typing error apart. Spaces and the case of A-Z don't
    count; invoices without a reference are left out. Equal invoices are first reduced
    to one row per spelling and amount with their number, so many copies cost no more
    than one.
    """
    spelling = F.translate("reference", "ABCDEFGHIJKLMNOPQRSTUVWXYZ ", "abcdefghijklmnopqrstuvwxyz")
    rows = (
        invoices.select(*KEY, "company", "posting_date", "vendor", "reference", *VALUE).distinct()
        .withColumn("spelling", spelling).where(F.col("spelling") != "")
    )
    place = F.struct("posting_date", *KEY)
    group = ["vendor", "spelling", *VALUE]
    spellings = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("number"), F.min(place).alias("first")).checkpoint()

    # An invoice itself is the earliest of its spelling only once; then the second one counts.
    equal = rows.groupBy("vendor", "spelling").agg(
        F.count(F.lit(1)).alias("equal"), F.min(place).alias("first_equal"),
    )
    second = (
        rows.join(equal, ["vendor", "spelling"]).where(place != F.col("first_equal"))
        .groupBy("vendor", "spelling").agg(F.min(place).alias("second_equal"))
    )

    index = spellings.select("*", F.explode(shortened(F.col("spelling"))).alias("short"))
    others = index.withColumnsRenamed({"spelling": "other", "number": "other_number", "first": "other_first"})
    near = (
        index.join(others, ["vendor", *VALUE, "short"]).where(one_error_apart(F.col("spelling"), F.col("other")))
        .select(*group, "other", "other_number", "other_first").distinct()
        .groupBy(*group).agg(F.sum("other_number").alias("near"), F.min("other_first").alias("first_near"))
    )
    found = (
        rows.join(equal, ["vendor", "spelling"]).join(second, ["vendor", "spelling"], "left")
        .join(spellings.select(*group, "number"), group).join(near, group, "left")
        .withColumn("near", F.coalesce("near", F.lit(0)))
        .withColumn("doubles", F.col("equal") - 1 + F.col("near")).where("doubles > 0")
    )
    other_equal = F.when(place == F.col("first_equal"), F.col("second_equal")).otherwise(F.col("first_equal"))
    return found.withColumn("earliest", F.least(other_equal, F.col("first_near"))).select(
        *KEY, "company", "vendor", "reference", "gross_amount", "doubles",
        (F.col("number") - 1 + F.col("near")).alias("same_amount"),
        F.col("earliest.fiscal_year").alias("first_year"), F.col("earliest.doc_no").alias("first_doc"),
    )
