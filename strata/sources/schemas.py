"""Declared schemas of the raw (bronze) tables.

Types follow the feeds: ids are 64-bit, money, quantities and ``yyyyMMdd`` dates
are 32-bit integers, dates are dates.  Every column is nullable; nothing is
inferred from data.
"""

from __future__ import annotations

from pyspark.sql.types import (DataType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

_TYPES: dict[str, DataType] = {"STRING": StringType(), "BIGINT": LongType(),
                               "INT": IntegerType(), "DATE": DateType(),
                               "TIMESTAMP": TimestampType()}


def _schema(columns: str) -> StructType:
    """A nullable schema from ``"name TYPE, ..."`` with the five types raw tables use."""
    fields = []
    for item in columns.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

CRM_CUSTOMER_INFO = _schema(
    "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
    "cst_marital_status STRING, cst_gndr STRING, cst_create_date DATE")

CRM_PRD_INFO = _schema(
    "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
    "prd_start_dt DATE, prd_end_dt DATE")

CRM_SALES_DETAILS = _schema(
    "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
    "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT")

ERP_CUST_AZ12 = _schema("cid STRING, bdate DATE, gen STRING")

ERP_LOC_A101 = _schema("cid STRING, cntry STRING")

ERP_PX_CAT_G1V2 = _schema(
    "id STRING, cat STRING, subcat STRING, maintenance STRING")

SALES_FEED_LINES = _schema(
    "file_name STRING, received_at TIMESTAMP, line_no INT, line STRING")

#: The six warehouse feeds, in load order.
FEEDS: dict[str, StructType] = {
    "crm_customer_info": CRM_CUSTOMER_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

#: All raw tables: the six feeds plus the delivered feed lines.
RAW_TABLES: dict[str, StructType] = {**FEEDS, "sales_feed_lines": SALES_FEED_LINES}

#: Declared text widths of the raw tables (characters), checked by the constraint audit.
DECLARED_WIDTHS: dict[str, dict[str, int]] = {
    "crm_customer_info": {"cst_key": 100, "cst_firstname": 50, "cst_lastname": 50,
                          "cst_marital_status": 5, "cst_gndr": 5},
    "crm_prd_info": {"prd_key": 50, "prd_nm": 50, "prd_line": 50},
    "crm_sales_details": {"sls_ord_num": 50, "sls_prd_key": 50},
    "erp_cust_az12": {"cid": 50, "gen": 30},
    "erp_loc_a101": {"cid": 50, "cntry": 50},
    "erp_px_cat_g1v2": {"id": 10, "cat": 50, "subcat": 50, "maintenance": 10},
}
