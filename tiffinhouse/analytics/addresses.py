"""Entity resolution for spelling variants in the address dimension."""

from pyspark.sql import DataFrame, SparkSession

from tiffinhouse.catalog import stg
from tiffinhouse.functions.sql import named_exprs
from tiffinhouse.functions.texts import normalize_text
from tiffinhouse.operators.components import connected_components
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.near_matches import find_fuzzy_match_edges
from tiffinhouse.sources.folder import open_tables
from tiffinhouse.staging import records
from tiffinhouse.storage.scratch import checkpoint


def resolve_addresses(deliveries: DataFrame) -> DataFrame:
    """Map each distinct `address` to its cluster's most frequent spelling and number of spelling variants.

    Two addresses match if their normalized forms are equal, or contain the same numbers and are within an edit
    distance of two. A different house or flat number is never treated as a typo.
    """
    address_counts = (
        deliveries.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(*named_exprs(doc_count="count(*)"))
    )
    addresses = checkpoint(
        address_counts.withColumn("normal_form", normalize_text("address"))
    )
    normalized_forms = addresses.selectExpr("normal_form AS text").distinct()
    with_blocking_key = normalized_forms.selectExpr(
        "text", "array_join(regexp_extract_all(text, '[0-9]+', 0), ' ') AS block"
    )
    components = connected_components(
        find_fuzzy_match_edges(with_blocking_key.filter("block != ''"))
    )
    clustered = lookup_join(
        addresses, components.withColumnRenamed("node", "normal_form"), "normal_form"
    ).selectExpr(*addresses.columns, "coalesce(component, normal_form) AS place")
    canonical_addresses = clustered.groupBy("place").agg(
        *named_exprs(
            usual_address="min(struct(-doc_count, address)).address",
            spellings="count(*)",
        )
    )
    return lookup_join(clustered, canonical_addresses, "place").drop("place")


def delivery_address_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Map each staged address to its most frequent spelling variant so reports can count distinct locations."""
    return resolve_addresses(
        records.deliveries(open_tables(spark, folder).read(stg.DELIVERY_DOCS))
    )
