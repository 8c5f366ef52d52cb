"""Listings that mean the same driver or team under several spellings or ids.

Names are compared without case, accents, blanks and punctuation. Two names are linked if they are
equal or one character apart. No pairs are compared for that: names that differ in the character
at one place are equal without it, so each name looks up its forms without one character.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.plans.graphs import component_labels

#: Shorter names are linked only if they are equal.
LEAST_LENGTH = 6


def _plain(name: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] == "L" or c.isdecimal())


@F.pandas_udf(StringType())
def compared_name(names: pd.Series) -> pd.Series:
    """Names as they are compared: small letters and digits, without accents."""
    return names.map(_plain, na_action="ignore")


def name_groups(listings: DataFrame) -> DataFrame:
    """Listings with the smallest compared name of their group, group_name, and the group's size.

    Takes kind, name and any other columns; only listings of one kind are linked, also through
    others. Listings without a name are left out.
    """
    named = listings.where("name IS NOT NULL").withColumn("text", compared_name("name"))
    # A node is a kind and a compared name. Strings order by code point, so the smallest is found by min.
    node = F.concat_ws("\n", "kind", "text")
    nodes = named.select("kind", "text", node.alias("node")).distinct()
    long = nodes.where(F.length("text") >= LEAST_LENGTH)
    places = long.select("*", F.explode(F.expr("sequence(1, length(text))")).alias("place"))
    without = F.expr("concat(substring(text, 1, place - 1), substring(text, place + 1))")
    shorter = places.select("kind", "node", "place", without.alias("text"))
    # Equal without the character at one place: that character was replaced.
    replaced = shorter.select("node", F.concat_ws("\n", "kind", "place", "text").alias("group"))
    # Equal to another name without one character: it was left out there.
    inserted = shorter.join(long.select("kind", "text", F.col("node").alias("group")), ["kind", "text"]).select("node", "group")
    own = nodes.select("node", F.col("node").alias("group"))
    labels = component_labels(own.union(replaced).union(inserted), "node", ["group"])
    found = named.withColumn("node", node).join(labels, "node")
    sizes = found.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    group_name = F.substring_index("label", "\n", -1).alias("group_name")
    return found.join(sizes, "label").select(*listings.columns, group_name, "size")
