"""The online shop's order-entry sources and its star mart, as specs.

Everything table- or column-specific lives here; the operators only see specs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from starloom.spec import CodeLookup, DimSpec, Scd2Spec, Table, col

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
MONEY = T.DecimalType(19, 4)
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()

# The open end of a current version, and the date that stands for "no date".
OPEN_END = dt.datetime(2999, 12, 31)
NO_DATE = dt.datetime(1900, 1, 1)


# ---------------------------------------------------------------- raw sources

REF_CODES = Table("ref_codes", (col("code_set"), col("code"), col("description")), ("code_set", "code"))

CUSTOMERS = Table("customers", (
    col("customer_id", LONG), col("organisation_or_person"), col("organisation_name"), col("gender"),
    col("first_name"), col("middle_initial"), col("last_name"), col("email_address"), col("login_name"),
    col("login_password"), col("phone_number"), col("address_line1"), col("address_line2"),
    col("address_line3"), col("address_line4"), col("town_city"), col("county"), col("country"),
), ("customer_id",))

CUSTOMER_PAYMENT_METHODS = Table("customer_payment_methods", (
    col("customer_payment_id", LONG), col("customer_id", LONG), col("payment_method_code"),
    col("credit_card_number"), col("payment_method_details"),
), ("customer_payment_id",))

PRODUCTS = Table("products", (
    col("product_id", LONG), col("product_type_code"), col("product_name"), col("product_price", MONEY),
    col("product_color"), col("product_size"), col("product_description"),
), ("product_id",))

SHOP_ORDERS = Table("shop_orders", (
    col("order_id", LONG), col("customer_id", LONG), col("order_status_code"),
    col("date_order_placed", TS), col("order_details"),
), ("order_id",))

ORDER_ITEMS = Table("order_items", (
    col("order_item_id", LONG), col("order_id", LONG), col("product_id", LONG),
    col("order_item_status_code"), col("order_item_quantity", INT), col("order_item_price", MONEY),
), ("order_item_id",))

INVOICES = Table("invoices", (
    col("invoice_number", LONG), col("order_id", LONG), col("invoice_status_code"), col("invoice_date", TS),
), ("invoice_number",))

PAYMENTS = Table("payments", (
    col("payment_id", LONG), col("invoice_number", LONG), col("payment_date", TS),
    col("payment_amount", MONEY),
), ("payment_id",))

SHIPMENTS = Table("shipments", (
    col("shipment_id", LONG), col("order_id", LONG), col("invoice_number", LONG),
    col("shipment_tracking_number"), col("shipment_date", TS), col("other_shipment_details"),
), ("shipment_id",))

SHIPMENT_ITEMS = Table("shipment_items", (col("shipment_id", LONG), col("order_item_id", LONG)),
                       ("shipment_id", "order_item_id"))

CUSTOMER_UPDATES = Table("customer_updates", (
    col("customer_id", LONG), col("organisation_or_person"), col("organisation_name"), col("gender"),
    col("first_name"), col("middle_initial"), col("last_name"), col("email_address"), col("login_name"),
    col("login_password"), col("phone_number"), col("address_line1"), col("address_line4"),
    col("town_city"), col("county"), col("country"), col("credit_card_number"),
    col("customer_payment_id", LONG), col("payment_method_code"), col("payment_method_description"),
    col("extracted_at", TS),
), ("customer_id", "extracted_at", "customer_payment_id"))

PRODUCT_UPDATES = Table("product_updates", (
    col("product_id", LONG), col("product_type_code"), col("product_name"), col("product_price", MONEY),
    col("product_color"), col("product_size"), col("product_description"), col("extracted_at", TS),
), ("product_id", "extracted_at"))

# The ten tables the staging extract joins, and the two change-batch feeds.
STAGING_SOURCES = (ORDER_ITEMS, SHOP_ORDERS, PRODUCTS, INVOICES, PAYMENTS, SHIPMENTS, SHIPMENT_ITEMS,
                   CUSTOMERS, CUSTOMER_PAYMENT_METHODS, REF_CODES)
CHANGE_FEEDS = (CUSTOMER_UPDATES, PRODUCT_UPDATES)
ALL_SOURCES = (*STAGING_SOURCES, *CHANGE_FEEDS)
SOURCES_BY_NAME = {t.name: t for t in ALL_SOURCES}

# Code sets of ref_codes and the raw columns they resolve.
PRODUCT_TYPE = "product_type"
PAYMENT_METHOD = "payment_method"
ORDER_STATUS = "order_status"
ORDER_ITEM_STATUS = "order_item_status"
INVOICE_STATUS = "invoice_status"

# ---------------------------------------------------------------- staging

STAGING_COLUMNS = (
    ("order_id", LONG), ("order_item_id", LONG), ("order_item_price", MONEY), ("order_item_quantity", INT),
    ("date_order_placed", TS), ("order_details", STR), ("invoice_date", TS), ("invoice_number", LONG),
    ("invoice_order_id", LONG), ("product_id", LONG), ("product_name", STR), ("product_color", STR),
    ("product_size", STR), ("product_price", MONEY), ("product_description", STR),
    ("product_type_code", STR), ("payment_method_code", STR), ("payment_method_description", STR),
    ("customer_id", LONG), ("organisation_or_person", STR), ("organisation_name", STR), ("first_name", STR),
    ("middle_initial", STR), ("last_name", STR), ("gender", STR), ("email_address", STR),
    ("login_name", STR), ("login_password", STR), ("phone_number", STR), ("address_line1", STR),
    ("address_line2", STR), ("address_line3", STR), ("address_line4", STR), ("town_city", STR),
    ("county", STR), ("country", STR), ("order_status_code", STR), ("order_status_description", STR),
    ("order_item_status_code", STR), ("order_item_status_description", STR),
    ("customer_payment_id", LONG), ("credit_card_number", STR), ("payment_method_details", STR),
    ("shipment_id", LONG), ("shipment_date", TS), ("shipment_tracking_number", STR),
    ("other_shipment_details", STR), ("payment_id", LONG), ("payment_amount", MONEY), ("payment_date", TS),
    ("shipment_order_item_id", LONG), ("shipment_order_id", LONG), ("shipment_item_id", LONG),
    ("shipment_invoice_number", LONG), ("rsc_invoice_status_code", STR), ("invoice_status_description", STR),
)
STAGING = Table("staging", tuple(col(n, t) for n, t in STAGING_COLUMNS))

# ---------------------------------------------------------------- mart

DIM_CUSTOMERS = Table("dim_customers", (
    col("customer_key", LONG, required=True), col("customer_id", LONG, required=True),
    col("organisation_or_person", width=1), col("organisation_name", width=50, default="Not Organization"),
    col("gender", width=10, default="N/A"), col("first_name", width=50, default="N/A"),
    col("middle_initial", width=50, default="N/A"), col("last_name", width=50, default="N/A"),
    col("email_address", width=50), col("login_name", width=50), col("login_password", width=25),
    col("phone_number", width=50), col("address_line1", width=50), col("address_line4", width=50, default="N/A"),
    col("town_city", required=True, width=50), col("county", required=True, width=50),
    col("country", required=True, width=50), col("credit_card_number", width=50, default="Pain in Check"),
    col("customer_payment_id", LONG, default=0), col("payment_method_code", required=True, width=4),
    col("payment_method_description", width=50), col("is_current", BOOL, default=True),
    col("end_date", TS, default=OPEN_END),
), ("customer_key",))

DIM_PRODUCTS = Table("dim_products", (
    col("product_key", LONG, required=True), col("product_id", LONG, required=True),
    col("product_type_code", required=True, width=10), col("product_name", required=True, width=100),
    col("product_price", MONEY, required=True), col("product_color", required=True, width=50),
    col("product_size", width=10, default="N/A"), col("product_description", width=100),
    col("is_current", BOOL, default=True), col("end_date", TS, default=OPEN_END),
), ("product_key",))

DIM_DATE = Table("dim_date", tuple(col(n, t, required=True) for n, t in (
    ("date_key", INT), ("date", DATE), ("day", INT), ("day_suffix", STR), ("weekday", INT),
    ("weekday_name", STR), ("weekday_name_short", STR), ("weekday_name_first_letter", STR),
    ("dow_in_month", INT), ("day_of_year", INT), ("week_of_month", INT), ("week_of_year", INT),
    ("month", INT), ("month_name", STR), ("month_name_short", STR), ("month_name_first_letter", STR),
    ("quarter", INT), ("quarter_name", STR), ("year", INT), ("mmyyyy", STR), ("month_year", STR),
    ("is_weekend", BOOL),
)), ("date_key",))

DIM_SHIPMENTS = Table("dim_shipments", (
    col("shipment_key", LONG, required=True), col("shipment_id", LONG), col("shipment_order_id", LONG),
    col("invoice_number", LONG), col("shipment_tracking_number", width=25),
), ("shipment_key",))

DIM_INVOICE_PAYMENTS = Table("dim_invoice_payments", (
    col("invoice_payment_key", LONG, required=True), col("invoice_number", LONG),
    col("payment_id", LONG, default=0), col("order_id", LONG), col("invoice_status_code", width=50),
    col("invoice_status_description", width=50),
), ("invoice_payment_key",))

FACT_ORDERS = Table("fact_orders", (
    col("fact_key", LONG, required=True), col("customer_key", LONG), col("product_key", LONG),
    col("invoice_payment_key", LONG), col("shipment_key", LONG), col("date_key", INT), col("order_id", LONG),
    col("order_item_id", LONG), col("order_item_quantity", INT), col("order_item_price", MONEY),
    col("payment_amount", MONEY), col("order_details", width=100), col("date_order_placed", TS),
    col("payment_date", TS), col("shipment_date", TS), col("invoice_date", TS),
), ("fact_key",))

MART_TABLES = (DIM_CUSTOMERS, DIM_PRODUCTS, DIM_DATE, DIM_SHIPMENTS, DIM_INVOICE_PAYMENTS, FACT_ORDERS)

# Grain of the fact: one row per order item, shipment and invoice payment.
FACT_GRAIN = ("order_item_id", "shipment_id", "invoice_number", "payment_id")

# ---------------------------------------------------------------- history

CUSTOMER_HISTORY = Scd2Spec(
    table=DIM_CUSTOMERS,
    business_key="customer_id",
    surrogate_key="customer_key",
    tracked=("organisation_name", "last_name", "email_address", "login_name", "login_password",
             "phone_number", "address_line1", "address_line4", "town_city", "county", "country",
             "credit_card_number", "customer_payment_id", "payment_method_code", "payment_method_description"),
    fill_na=("gender", "first_name", "middle_initial", "last_name"),
    code_lookups=(CodeLookup("payment_method_code", PAYMENT_METHOD, "payment_method_code",
                             "payment_method_description"),),
    tiebreak="customer_payment_id",
    guarded="payment_method_description",
    literal_successor_end=dt.datetime(2999, 12, 31),
)

PRODUCT_HISTORY = Scd2Spec(
    table=DIM_PRODUCTS,
    business_key="product_id",
    surrogate_key="product_key",
    tracked=("product_type_code", "product_name", "product_price", "product_color", "product_size",
             "product_description"),
    fill_na=("product_size",),
    code_lookups=(CodeLookup("product_type_code", PRODUCT_TYPE, "product_type_code"),),
    guarded="product_type_code",
    literal_successor_end=dt.datetime(2999, 12, 30),
)

SHIPMENT_DIM = DimSpec(
    table=DIM_SHIPMENTS,
    natural_key=("shipment_id",),
    surrogate_key="shipment_key",
    source_columns={"shipment_id": "shipment_id", "shipment_order_id": "shipment_order_id",
                    "invoice_number": "shipment_invoice_number",
                    "shipment_tracking_number": "shipment_tracking_number"},
)

INVOICE_PAYMENT_DIM = DimSpec(
    table=DIM_INVOICE_PAYMENTS,
    natural_key=("invoice_number", "payment_id"),
    surrogate_key="invoice_payment_key",
    source_columns={"invoice_number": "invoice_number", "payment_id": "payment_id",
                    "order_id": "invoice_order_id", "invoice_status_code": "rsc_invoice_status_code",
                    "invoice_status_description": "invoice_status_description"},
)

# Allowed values of the person-or-organisation flag.
PARTY_TYPES = ("O", "P")
