"""The province dimension and the lookup of province labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def province_dimension(dim: DataFrame) -> DataFrame:
    """Code to display-name pairs, unchanged. Any table of this shape will do."""
    return dim.select("province_code", "province_name")


def label_provinces(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Add ``province``: the display name of an exactly equal code, else the code.

    Codes sharing a name get the same label. Spark ships the dimension to all
    tasks while it is below its broadcast threshold in bytes.
    """
    return facts.join(province_dimension(dim), on="province_code", how="left").withColumn(
        "province", F.coalesce(F.col("province_name"), F.col("province_code"))
    ).drop("province_name")


def province_lookup(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Label of each distinct province code found in the facts.

    Codes are reduced to their distinct values first, so only a handful of rows
    reach the join.
    """
    codes = facts.select("province_code").distinct()
    return codes.join(province_dimension(dim), on="province_code", how="left").select(
        "province_code", F.coalesce(F.col("province_name"), F.col("province_code")).alias("province")
    )
