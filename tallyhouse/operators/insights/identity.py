"""Entity resolution for products that were renamed or renumbered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import sum_money
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.keyed import lookup_join
from tallyhouse.sources.workspace import stage

VARIANT_KEY = ("source_database", "item_no", "item_name")


def resolve_item_identities(lines: DataFrame) -> DataFrame:
    """Transitively group each source's (number, upper-cased name) variants that share either field.

    Each group is identified by its minimum item number.
    """
    variants = stage(
        lines.filter((F.col("item_no") != "") & (F.col("item_name") != ""))
        .withColumn("item_name", F.upper("item_name"))
        .groupBy(*VARIANT_KEY)
        .agg(sum_money("sub_total").alias("gross_sales"))
    ).withColumn("node", F.struct("source_database", "item_no"))
    # Linking each number to the minimum number with the same name needs only one edge per variant.
    name_key = ["source_database", "item_name"]
    min_nodes = variants.groupBy(*name_key).agg(F.min("node").alias("b"))
    roots = connected_components(
        lookup_join(variants, min_nodes, name_key).select(F.col("node").alias("a"), "b")
    )
    members = lookup_join(variants, roots, ["node"]).withColumn(
        "group_item_no", F.nvl("root.item_no", "item_no")
    )
    group_key = ["source_database", "group_item_no"]
    group_totals = members.groupBy(*group_key).agg(
        F.count("*").alias("group_size"), sum_money("gross_sales").alias("group_sales")
    )
    return lookup_join(members, group_totals, group_key).select(
        *VARIANT_KEY, "group_item_no", "group_size", "gross_sales", "group_sales"
    )
