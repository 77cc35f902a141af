"""Jobs over the catalogs: reading tables by name, keys, pairs, columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concordia.jobs import (
    SOURCE_SCHEMA,
    SOURCE_SIDE,
    TARGET_SCHEMA,
    TARGET_SIDE,
    read,
    source_side,
    target_side,
)
from concordia.sources import catalog
from concordia.sources.tables import TableUnavailable, scan_query as run_query, scan_table as read_by_name

MISSING_SCHEMA = (
    "source_schema string, source_table string, target_schema string, target_table string, error string"
)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source table APP.ORDERS read by its catalog name, unchanged."""
    return read_by_name(source_side(spark, data_dir), "APP", "ORDERS")


# Target orders in one currency, the currency bound as a query parameter.
ORDERS_IN_CURRENCY_SQL = "SELECT order_id, status FROM {orders} WHERE currency = :cur"


def scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """A parameterised query on the target side: orders paid in CHF."""
    orders = target_side(spark, data_dir).read(TARGET_SCHEMA, "orders")
    return run_query(spark, ORDERS_IN_CURRENCY_SQL, {"orders": orders}, {"cur": "CHF"})


def _constraints(spark, data_dir):
    return read(spark, data_dir, "cat_constraints")


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary keys of the source schema APP, one row per table."""
    return catalog.discover_keys(_constraints(spark, data_dir), SOURCE_SIDE, SOURCE_SCHEMA)


def source_pairs(spark: SparkSession, data_dir: str, *, with_mapping: bool = True) -> DataFrame:
    keys = catalog.discover_keys(_constraints(spark, data_dir), SOURCE_SIDE, SOURCE_SCHEMA)
    mapping = read(spark, data_dir, "table_map") if with_mapping else None
    return catalog.pair_tables(keys, mapping, target_schema=TARGET_SCHEMA)


def pair_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target, key and chunk count for each keyed source table."""
    return source_pairs(spark, data_dir)


def discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogued column with its type class."""
    return catalog.discover_columns(read(spark, data_dir, "cat_columns"))


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys declared on the target schema public."""
    return catalog.discover_foreign_keys(_constraints(spark, data_dir), TARGET_SIDE, TARGET_SCHEMA)


def unreadable_pairs(spark: SparkSession, data_dir: str, pairs: DataFrame) -> list[tuple]:
    """Pairs whose target is not catalogued or whose data cannot be read.

    The pair list is one row per catalogued table, so it is walked on the
    driver; each read only resolves a schema, it scans no rows.
    """
    columns = read(spark, data_dir, "cat_columns")
    targets = {
        (r["schema_name"].lower(), r["table_name"].lower())
        for r in catalog.catalog_tables(columns, TARGET_SIDE).collect()
    }
    src, tgt = source_side(spark, data_dir), target_side(spark, data_dir)
    out = []
    for p in pairs.orderBy("source_schema", "source_table").collect():
        names = (p["source_schema"], p["source_table"], p["target_schema"], p["target_table"])
        if (p["target_schema"].lower(), p["target_table"].lower()) not in targets:
            out.append((*names, f"target {p['target_schema']}.{p['target_table']} not found in the target catalog"))
            continue
        errors = []
        for side, schema, table, label in ((src, names[0], names[1], "source"), (tgt, names[2], names[3], "target")):
            try:
                side.read(schema, table)
            except TableUnavailable as exc:
                errors.append(f"{label} {exc}")
        if errors:
            out.append((*names, "; ".join(errors)))
    return out


def missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs that cannot be compared, with the reason."""
    rows = unreadable_pairs(spark, data_dir, source_pairs(spark, data_dir))
    return spark.createDataFrame(rows, MISSING_SCHEMA)


def extra_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target tables that no pair points to."""
    return catalog.extra_tables(
        source_pairs(spark, data_dir), read(spark, data_dir, "cat_columns"), TARGET_SIDE
    )


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pair's columns side by side by position, with disagreements flagged."""
    return catalog.schema_diff(
        source_pairs(spark, data_dir), read(spark, data_dir, "cat_columns"), SOURCE_SIDE, TARGET_SIDE
    )


def read_table_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table mapping with invalid rows flagged."""
    return catalog.read_table_map(read(spark, data_dir, "table_map"))


def target_catalog(spark: SparkSession, data_dir: str) -> set[tuple[str, str]]:
    """Lower-cased (schema, table) names the target catalog declares."""
    columns = read(spark, data_dir, "cat_columns")
    return {
        (r["schema_name"].lower(), r["table_name"].lower())
        for r in catalog.catalog_tables(columns, TARGET_SIDE).collect()
    }

