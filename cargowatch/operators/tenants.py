"""Each tenant's rows of every table, for export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargowatch.model import Tables

TENANT = "tenant"
OF_COMPANY = ("products", "rfid_destinations", "shipments", "esp_devices", "esp_auth_log", "audit_logs")
OF_SHIPMENT = ("shipment_items", "gps_tracking", "rfid_scans", "missing_products_log")


def tenant_rows(t: Tables) -> dict[str, DataFrame]:
    """Every table's rows as stored, with the owner they belong to as ``tenant``.

    Rows follow their company, or their shipment's company; those that lead to
    no stored company belong to nobody.  A truck shared by companies belongs
    once to each of their owners.
    """
    companies = t.companies.select(F.col("id").alias("_company"), F.col("owner_id").alias(TENANT)).filter(F.col(TENANT).isNotNull()).distinct()
    shipments = t.shipments.select(F.col("id").alias("_shipment"), F.col("company_id").alias("_company")).join(companies, "_company").drop("_company").distinct()
    operators = t.trucks.select(F.col("id").alias("_truck"), F.explode("companies.company_id").alias("_company")).join(companies, "_company").drop("_company").distinct()

    def belonging(name: str, column: str, owners: DataFrame) -> DataFrame:
        rows = t.table(name)
        return rows.join(owners, rows[column] == owners[owners.columns[0]]).select(rows["*"], TENANT)

    return {
        "companies": t.companies.filter(F.col("owner_id").isNotNull()).withColumn(TENANT, F.col("owner_id")),
        "trucks": belonging("trucks", "id", operators.select("_truck", TENANT)),
        **{name: belonging(name, "company_id", companies) for name in OF_COMPANY},
        **{name: belonging(name, "shipment_id", shipments.select("_shipment", TENANT)) for name in OF_SHIPMENT},
    }


def rows_per_tenant(rows: dict[str, DataFrame]) -> DataFrame:
    """How many rows of each table every owner has."""
    return reduce(DataFrame.unionByName, [
        df.groupBy(F.col(TENANT).alias("owner_id")).agg(F.count(F.lit(1)).alias("row_count")).select("owner_id", F.lit(name).alias("table_name"), "row_count")
        for name, df in rows.items()
    ])


def export_tenants(rows: dict[str, DataFrame], out: str) -> None:
    """Write each table under ``out`` with one folder per owner (``{table}/tenant={owner}``).

    An owner's rows are gathered into few files, and those of a large owner
    are split among tasks.
    """
    for name, df in rows.items():
        df.hint("rebalance", TENANT).write.partitionBy(TENANT).parquet(f"{out.rstrip('/')}/{name}")
