"""Names that mean the same, or that a reader would take for one another."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.session import materialize
from tillroll.sources.world import World

EQUAL, TYPO, ACCENTS = 1.00, 0.95, 0.90


@F.pandas_udf(StructType().add("canonical", "string").add("plain", "string"))
def spelled(names: pd.Series) -> pd.DataFrame:
    """Names in composed Unicode and lower case with single blanks; ``plain`` has no diacritics either."""
    canonical = names.map(lambda name: " ".join(unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower()).split()))
    plain = canonical.map(lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)))
    return pd.DataFrame({"canonical": canonical, "plain": plain})


def _near_keys(name: Column) -> Column:
    """Hashes of the name and of each variant without one character. Names one edit apart share one."""
    without = lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    shorter = F.when(F.length(name) > 0, F.transform(F.sequence(F.lit(1), F.length(name)), without)).otherwise(F.array())
    return F.array_distinct(F.array_append(shorter, F.xxhash64(name)))


def match_members(values: DataFrame, members: DataFrame) -> DataFrame:
    """The members that each value may mean. Both sides have ``attribute`` and ``term``; only equal attributes match.

    Scores 1.00 for equal spellings (case, blanks and Unicode form don't count), 0.95 if one
    character was inserted, deleted or replaced, and 0.90 if only diacritics differ. A
    value isn't matched with itself. ``ambiguous`` marks the rows of a value with two matches or more
    at its highest score. NULLs match nothing, and repeated rows count once.
    """
    terms = values.select("attribute", "term", F.lit(0).alias("side")).unionByName(members.select("attribute", "term", F.lit(1).alias("side")))
    terms = materialize(terms.dropna().distinct().withColumn("form", spelled("term")).select("attribute", "term", "side", "form.*"), "names")
    # Forms get a number, so that no text has to be copied for each variant.
    forms = materialize(terms.select("attribute", "canonical", "plain").distinct().withColumn("id", F.monotonically_increasing_id()), "names")

    keys = forms.select("id", "attribute", F.explode(_near_keys(F.col("canonical"))).alias("key"))
    a, b = (forms.select(F.col("id").alias(x), F.col("canonical").alias(f"{x}_name")) for x in ("a", "b"))
    near = (keys.withColumnRenamed("id", "a").join(keys.withColumnRenamed("id", "b"), ["attribute", "key"]).where("a < b").select("a", "b").distinct()
            .join(a, "a").join(b, "b").where(F.levenshtein("a_name", "b_name", 1) == 1).select("a", "b", F.lit(TYPO).alias("score")))
    plain = forms.select("attribute", "plain", F.col("id").alias("a"))
    accents = plain.join(plain.withColumnRenamed("a", "b"), ["attribute", "plain"]).where("a < b").select("a", "b", F.lit(ACCENTS).alias("score"))
    one_way = near.unionByName(accents).groupBy("a", "b").agg(F.max("score").alias("score"))
    links = (one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"), "score"))
             .unionByName(forms.select(F.col("id").alias("a"), F.col("id").alias("b"), F.lit(EQUAL).alias("score"))))

    known = terms.join(forms.drop("plain"), ["attribute", "canonical"]).select("attribute", "term", "side", "id")
    pairs = (known.where("side = 0").select("attribute", "term", F.col("id").alias("a")).join(links, "a")
             .join(known.where("side = 1").select(F.col("term").alias("match"), F.col("id").alias("b")), "b")
             .where("term <> match").select("attribute", "term", "match", F.col("score").cast("decimal(3,2)").alias("score")))
    best = (pairs.groupBy("attribute", "term", "score").agg(F.count("*").alias("n"))
            .groupBy("attribute", "term").agg((F.max_by("n", "score") > 1).alias("ambiguous")))
    return pairs.join(best, ["attribute", "term"]).select("attribute", "term", "match", "score", "ambiguous")


NAMES = {"item": {"product_name": "i_product_name", "brand": "i_brand", "manufacturer": "i_manufact"}, "reason": {"reason": "r_reason_desc"},
         "warehouse": {"warehouse": "w_warehouse_name"}, "customer_address": {"city": "ca_city"}}


def confusable_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names of products, brands, makers, reasons, warehouses and cities that a search would confuse with one another."""
    world, terms = World.read(spark, folder), None
    for table, columns in NAMES.items():
        named = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(c).alias("term")) for a, c in columns.items()]))
        some = world[table].select(named.alias("name")).select("name.*").distinct()
        terms = some if terms is None else terms.unionByName(some)
    return match_members(terms, terms)
