"""Names and schemas of the CRM and ERP sources. Columns are listed in file order."""

from collections.abc import Mapping

Columns = Mapping[str, str]

CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
PERSONS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"

CUSTOMER_FEED = "crm_cust_feed"
PRODUCT_FEED = "crm_prd_feed"
SALES_FEED = "crm_sales_feed"
EXPORT_LINES = "export_lines"

SOURCES: Mapping[str, Columns] = {
    CUSTOMERS: {
        "cst_id": "bigint",
        "cst_key": "string",
        "cst_firstname": "string",
        "cst_lastname": "string",
        "cst_marital_status": "string",
        "cst_gndr": "string",
        "cst_create_date": "date",
    },
    PRODUCTS: {
        "prd_id": "bigint",
        "prd_key": "string",
        "prd_nm": "string",
        "prd_cost": "int",
        "prd_line": "string",
        "prd_start_dt": "timestamp_ntz",
    },
    SALES: {
        "sls_ord_num": "string",
        "sls_prd_key": "string",
        "sls_cust_id": "bigint",
        "sls_order_dt": "int",
        "sls_ship_dt": "int",
        "sls_due_dt": "int",
        "sls_sales": "int",
        "sls_quantity": "int",
        "sls_price": "int",
    },
    PERSONS: {"cid": "string", "bdate": "date", "gen": "string"},
    LOCATIONS: {"cid": "string", "cntry": "string"},
    CATEGORIES: {
        "id": "string",
        "cat": "string",
        "subcat": "string",
        "maintenance": "string",
    },
}

RECEIVED: Columns = {"received_at": "timestamp_ntz"}

EXTRACTS: Mapping[str, Columns] = {
    **SOURCES,
    CUSTOMER_FEED: {**SOURCES[CUSTOMERS], **RECEIVED},
    PRODUCT_FEED: {**SOURCES[PRODUCTS], **RECEIVED},
    SALES_FEED: {**SOURCES[SALES], **RECEIVED},
    EXPORT_LINES: {
        "source_name": "string",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {type_name}" for name, type_name in columns.items())
