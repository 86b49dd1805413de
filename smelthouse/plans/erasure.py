"""Erase customers' personal data (PII) from bronze, silver and gold, retaining their ids, keys and orders."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from smelthouse.functions.amounts import total
from smelthouse.functions.codes import UNKNOWN
from smelthouse.functions.text import normalize_case
from smelthouse.operators.frames import union_all
from smelthouse.operators.joins import Dimension, lookup
from smelthouse.plans.gold import DIM_CUSTOMERS
from smelthouse.plans.silver import CUSTOMER_ATTRIBUTES, erp_customer_number
from smelthouse.plans.stored_rules import loaded_rules
from smelthouse.sources.schemas import CUSTOMERS, LOCATIONS, PERSONS, SALES, Columns
from smelthouse.storage.scratch import checkpoint
from smelthouse.storage.table import Table
from smelthouse.storage.warehouse import Warehouse

LOG_COLUMNS: Columns = {"customer_id": "bigint", "erp_rows_deleted": "bigint"}

# Replacement values for each table's PII columns. They match what a refresh from the redacted bronze would produce.
_ERASED_RECORD = dict.fromkeys(CUSTOMER_ATTRIBUTES)
_ERASURE_VALUES = {
    ("gold", DIM_CUSTOMERS, "customer_id"): {
        **dict.fromkeys(
            ["customer_number", "first_name", "last_name", "birth_date", "country"]
        ),
        **dict.fromkeys(["marital_status", "gender"], UNKNOWN),
    },
    ("silver", CUSTOMERS, "cst_id"): {
        **_ERASED_RECORD,
        **dict.fromkeys(["cst_marital_status", "cst_gndr"], UNKNOWN),
    },
    ("bronze", CUSTOMERS, "cst_id"): _ERASED_RECORD,
}
_ERP_TABLES = [
    (layer, name) for layer in ("silver", "bronze") for name in (PERSONS, LOCATIONS)
]


def find_inactive_customers(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return the ids of customers whose latest record or order predates `cutoff`, excluding those with no dates."""
    records = (
        warehouse.table("bronze", CUSTOMERS)
        .read()
        .select("cst_id", "cst_create_date", lit(True))
    )
    orders = (
        warehouse.table("silver", SALES)
        .read()
        .select("sls_cust_id", "sls_order_dt", lit(False))
    )
    activity = (
        records.union(orders)
        .toDF("customer_id", "day", "is_record")
        .dropna(subset="customer_id")
    )
    latest = activity.groupBy("customer_id").agg(
        F.max("day").alias("day"), F.max("is_record").alias("is_customer")
    )
    return latest.where(col("is_customer") & (col("day") < cutoff)).select(
        "customer_id"
    )


def erase_customers(warehouse: Warehouse, customer_ids: DataFrame) -> list[str]:
    """Redact the customers' records and delete their ERP rows, except rows whose number a retained customer shares.

    Bronze customer records are redacted last because they are the only link to the ERP rows. This makes the erasure
    idempotent: a rerun completes an interrupted erasure and is a no-op after a completed one.

    Superseded folders written through this `warehouse` instance are deleted. Those from earlier runs are not owned
    by this run, so their paths are returned, along with those of any other tables with PII columns, such as the
    copies kept by merges and streams. The erasure is complete only once the caller has removed or rebuilt those.
    """
    erased_ids = Dimension.of(customer_ids.dropna().distinct())
    log = erasure_log(warehouse)
    log.create()
    records = lookup(
        warehouse.reader("bronze")(CUSTOMERS),
        erased_ids.select(cst_id="customer_id"),
        ["cst_id"],
        "semi",
    )
    unlogged_ids = erased_ids.rows.join(log.read(), "customer_id", "anti")
    if not (
        records.dropna("all", subset=CUSTOMER_ATTRIBUTES).isEmpty()
        and unlogged_ids.isEmpty()
    ):
        _delete_erp_rows(warehouse, erased_ids, records, unlogged_ids)
        for (layer, name, id_column), replacements in _ERASURE_VALUES.items():
            _redact_rows(
                warehouse.table(layer, name),
                erased_ids.rows.toDF(id_column),
                replacements,
            )

    tables = [
        warehouse.table(layer, name)
        for layer, name, *_ in (*_ERASURE_VALUES, *_ERP_TABLES)
    ]
    stale_folders = [folder for table in tables for folder in table.unused_folders()]
    other_pii_paths = {
        t.location for t in warehouse.tables() if _has_personal_data(t)
    } - {t.location for t in tables}
    return [
        folder for folder in stale_folders if not warehouse.files.delete_if_own(folder)
    ] + sorted(other_pii_paths)


def erasure_log(warehouse: Warehouse) -> Table:
    """Return the audit table of erased ids and the number of bronze ERP rows deleted for each. It contains no PII."""
    return warehouse.table("audit", "erased_customers", LOG_COLUMNS)


def _delete_erp_rows(
    warehouse: Warehouse,
    erased_ids: Dimension,
    records: DataFrame,
    unlogged_ids: DataFrame,
) -> None:
    """Log the ERP deletion counts for `unlogged_ids`, then delete the ERP rows for all erased `records`."""
    rules = loaded_rules(warehouse)
    join_key = normalize_case("cst_key", rules.ignore_case).alias("_number")
    erased_keys = checkpoint(
        records.select(col("cst_id").alias("customer_id"), join_key).dropna().distinct()
    )
    retained = lookup(
        warehouse.reader("silver")(CUSTOMERS),
        erased_ids.select(cst_id="customer_id"),
        ["cst_id"],
        "anti",
    )
    delete_keys = Dimension.of(
        erased_keys.select("_number")
        .distinct()
        .join(retained.select(join_key).distinct(), "_number", "anti")
    )

    def read_with_join_key(layer: str, name: str) -> DataFrame:
        cid = erp_customer_number(name, rules) if layer == "bronze" else col("cid")
        return (
            warehouse.table(layer, name)
            .read()
            .withColumn("_number", normalize_case(cid, rules.ignore_case))
        )

    erp_rows = union_all(
        read_with_join_key("bronze", name).select("_number")
        for name in (PERSONS, LOCATIONS)
    )
    delete_counts = lookup(
        erased_keys,
        lookup(erp_rows, delete_keys, ["_number"], "semi").groupBy("_number").count(),
        ["_number"],
    )
    delete_counts = delete_counts.groupBy("customer_id").agg(
        total("count").alias("rows")
    )
    log_entries = unlogged_ids.join(delete_counts, "customer_id", "left").select(
        "customer_id", zeroifnull("rows")
    )
    log = erasure_log(warehouse)
    log.append(log_entries.toDF(*LOG_COLUMNS), f"erasure-{log.version().number}")

    for layer, name in _ERP_TABLES:
        table = warehouse.table(layer, name)
        table.replace(
            lookup(
                read_with_join_key(layer, name), delete_keys, ["_number"], "anti"
            ).drop("_number"),
            table.version().labels,
        )


def _has_personal_data(table: Table) -> bool:
    current_version = table.version()
    return bool(
        current_version
        and current_version.columns.keys() & {"cst_key", "customer_number", "cid"}
    )


def _redact_rows(
    table: Table, ids: DataFrame, replacements: dict[str, str | None]
) -> None:
    flagged_df = lookup(table.read(), ids.withColumn("_erased", lit(True)), ids.columns)
    redactions = {
        name: when(col("_erased"), value).otherwise(col(name))
        for name, value in replacements.items()
    }
    table.replace(
        flagged_df.withColumns(redactions).drop("_erased"), table.version().labels
    )
