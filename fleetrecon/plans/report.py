"""The 26-column asset report template.

Both reports share one header.  Each column is filled from a field of the
joined row, a constant, or left empty; the mapping is data, and
``conform`` turns it into one ``select`` of built-in expressions.
Column names use ``_`` where the printed header has a space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The report header, in order (``_`` prints as a space).
REPORT_COLUMNS = [
    "Telemetry", "Name", "Product_ID", "Product_Description", "Advisories",
    "Critical_Security_Advisories", "Location", "Coverage_Status", "Software_Type",
    "Software_Release", "IP_Address", "Asset_Groups", "Contract_Number", "Managed_By",
    "Coverage_End_Date", "Support_Coverage", "CX_Level", "Last_Date_of_Support",
    "End_of_Software_maintenance", "Last_Scan", "Product_Family", "Product_Type",
    "Role", "Serial_Number", "Asset_Type", "Sales_Order_Number",
]
COUNT_COLUMNS = {"Advisories", "Critical_Security_Advisories"}

# Constant columns of both reports.
CONSTANTS = {"Telemetry": "Connected", "Asset_Type": "Hardware"}

# Full report: report column -> field of the joined row (None: always empty).
# ``__product_id`` is productId, or basePid when the hardware has no productId
# column; the bridged report prefers basePid the same way.
FULL_REPORT_FIELDS = {
    "Name": "Name",
    "Product_ID": "__product_id",
    "Product_Description": "productDescription",
    "Advisories": "advisories",
    "Critical_Security_Advisories": "critical",
    "Location": "sysLocation",
    "Coverage_Status": "coverageStatus",
    "Software_Type": "swType",
    "Software_Release": "swVersion",
    "IP_Address": "ipAddress",
    "Asset_Groups": None,
    "Contract_Number": "contractNumber",
    "Managed_By": "collectorId",
    "Coverage_End_Date": "coverageEndDate",
    "Support_Coverage": "serviceLevel",
    "CX_Level": "serviceProgram",
    "Last_Date_of_Support": "lastDateOfSupport",
    "End_of_Software_maintenance": "eoSwMaintenanceReleasesDate",
    "Last_Scan": None,
    "Product_Family": "productFamily",
    "Product_Type": "productType",
    "Role": None,
    "Serial_Number": "serialNumber",
    "Sales_Order_Number": None,
}

# Bridged report: the same template filled from hardware, the bridged
# device and the contract; it carries no advisories, location, collector
# or service program, and takes product and dates from the item itself.
BRIDGED_REPORT_FIELDS = {
    "Name": "Name",
    "Product_ID": "__product_id",
    "Product_Description": "itemDescription",
    "Advisories": None,
    "Critical_Security_Advisories": None,
    "Location": None,
    "Coverage_Status": "coverageStatus",
    "Software_Type": "swType",
    "Software_Release": "swVersion",
    "IP_Address": "ipAddress",
    "Asset_Groups": None,
    "Contract_Number": "contractNumber",
    "Managed_By": None,
    "Coverage_End_Date": "coverageEndDate",
    "Support_Coverage": "serviceLevel",
    "CX_Level": None,
    "Last_Date_of_Support": "ldosDate",
    "End_of_Software_maintenance": "eosmDate",
    "Last_Scan": None,
    "Product_Family": "productFamily",
    "Product_Type": "productType",
    "Role": None,
    "Serial_Number": "serialNumber",
    "Sales_Order_Number": None,
}


def header_label(column: str) -> str:
    """Printed header label of a report column."""
    return column.replace("_", " ")


def device_name(hostname: Column, sys_name: Column) -> Column:
    """hostname unless null or empty, else sysName; a blank space counts as a name."""
    return F.when(hostname.isNotNull() & (hostname != F.lit("")), hostname).otherwise(sys_name)


def column_fallback(df: DataFrame, candidates: list[str], dtype: str = "string") -> Column:
    """The first candidate *column* that exists in ``df``, else a typed null.

    A null value in an existing column stays null; this chooses by schema,
    not by value, and is decided while the plan is built.
    """
    for name in candidates:
        if name in df.columns:
            return F.col(name)
    return F.lit(None).cast(dtype)


def conform(df: DataFrame, fields: dict[str, str | None], keys: list[str]) -> DataFrame:
    """Select ``keys`` then the 26 report columns, typed, from the joined row.

    A mapped field missing from ``df`` gives an empty column.  The template
    is one ``selectExpr`` of SQL text.
    """
    have = set(df.columns)
    out = [f"`{k}`" for k in keys]
    for name in REPORT_COLUMNS:
        dtype = "bigint" if name in COUNT_COLUMNS else "string"
        if name in CONSTANTS:
            value = "'" + CONSTANTS[name].replace("'", "''") + "'"
        else:
            source = fields.get(name)
            value = f"`{source}`" if source and source in have else "NULL"
        out.append(f"CAST({value} AS {dtype}) AS `{name}`")
    return df.selectExpr(*out)
