"""Detail-layer loads for couriers, addresses, delivery timestamps, deliveries and delivery facts."""

from pyspark.sql import DataFrame

from tiffinhouse.catalog import dds, stg
from tiffinhouse.detail.load import LoadInputs, Load, Lookup, RecordSource
from tiffinhouse.functions.sql import add_optimizer_barrier
from tiffinhouse.operators.constraints import filter_valid_rows
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.ranking import keep_max_per_key
from tiffinhouse.staging import records

# Deduplication keeps the most recently seen version of a record, breaking ties by the latest staging id.
VERSION_ORDER = ("seen_ts", "source_id")

COURIER_RECORDS = RecordSource("couriers", stg.COURIER_DOCS, records.couriers)
DELIVERY_RECORDS = RecordSource(
    "deliveries",
    stg.DELIVERY_DOCS,
    lambda docs: records.deliveries(docs).drop("raw_rate"),
)


def get_latest_delivery_versions(versions: DataFrame) -> DataFrame:
    """Return the latest parsed version for each valid, non-null `delivery_key`."""
    valid_versions = filter_valid_rows(dds.DM_DELIVERIES, versions).filter(
        "delivery_key IS NOT NULL"
    )
    return keep_max_per_key(valid_versions, ["delivery_key"], VERSION_ORDER)


def _build_address_rows(inputs: LoadInputs) -> DataFrame:
    return inputs.records(DELIVERY_RECORDS).select("source_id", "address")


def _build_timestamp_rows(inputs: LoadInputs) -> DataFrame:
    return inputs.records(DELIVERY_RECORDS).select("delivery_ts")


def _build_delivery_rows(inputs: LoadInputs) -> DataFrame:
    """Resolve the three foreign keys of every staged version, keeping unmatched rows with a null foreign key."""
    versions = inputs.records(DELIVERY_RECORDS).drop(*dds.DELIVERY_MEASURES)
    couriers = inputs.read(dds.DM_COURIER).selectExpr(
        "id_courier AS courier_key", "id AS courier_id"
    )
    addresses = inputs.read(dds.DM_DELIVERY_ADDRESS).selectExpr(
        "address", "id AS address_id"
    )
    timestamps = inputs.read(dds.DM_DELIVERY_TS).selectExpr(
        "delivery_ts", "id AS delivery_ts_id"
    )
    joined = lookup_join(
        lookup_join(
            lookup_join(versions, couriers, "courier_key"), addresses, "address"
        ),
        timestamps,
        "delivery_ts",
    )
    return joined.drop("courier_key", "address", "delivery_ts").withColumnRenamed(
        "order_key", "order_object_id"
    )


def _build_fact_rows(inputs: LoadInputs) -> DataFrame:
    """Return the measures of the version in the dimension. Invalid measures never fall back to an older version."""
    measures = add_optimizer_barrier(
        inputs.records(DELIVERY_RECORDS).select("source_id", *dds.DELIVERY_MEASURES)
    )
    deliveries = inputs.read(dds.DM_DELIVERIES).filter("delivery_key IS NOT NULL")
    return measures.join(
        deliveries.selectExpr("source_id", "id AS delivery_id"), "source_id"
    )


COURIERS = Load(
    dds.DM_COURIER,
    lambda inputs: inputs.records(COURIER_RECORDS),
    COURIER_RECORDS,
    newest=VERSION_ORDER,
    rivals="id_courier",
)
ADDRESSES = Load(dds.DM_DELIVERY_ADDRESS, _build_address_rows, DELIVERY_RECORDS)
DELIVERY_TIMES = Load(
    dds.DM_DELIVERY_TS,
    _build_timestamp_rows,
    DELIVERY_RECORDS,
    id_order=("delivery_ts IS NULL", "delivery_ts"),
    repeated=lambda versions: versions.filter("delivery_ts IS NULL").limit(1),
)
DELIVERIES = Load(
    dds.DM_DELIVERIES,
    _build_delivery_rows,
    DELIVERY_RECORDS,
    newest=VERSION_ORDER,
    id_order=("source_id",),
    rivals="delivery_key",
    repeated=lambda versions: versions.filter("delivery_key IS NULL"),
    lookups=(
        Lookup(dds.DM_COURIER, "id_courier", "courier_key", ("id_courier",)),
        Lookup(dds.DM_DELIVERY_ADDRESS, "address", "address", ("address",)),
        Lookup(dds.DM_DELIVERY_TS, "delivery_ts", "delivery_ts", ("delivery_ts",)),
    ),
)
DELIVERY_FACTS = Load(
    dds.FCT_DELIVERY,
    _build_fact_rows,
    DELIVERY_RECORDS,
    lookups=(
        Lookup(
            dds.DM_DELIVERIES,
            "nvl2(delivery_key, source_id, NULL)",
            "source_id",
            ("delivery_key", "source_id"),
        ),
    ),
)

DELIVERY_LOADS = (COURIERS, ADDRESSES, DELIVERY_TIMES, DELIVERIES)
