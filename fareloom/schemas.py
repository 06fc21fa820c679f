"""Schemas for the raw exports and the three main tables."""

import re
from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIME = TimestampNTZType()

# Placeholder for a rolled-up dimension in a subtotal row.
ALL = "(all)"


def make_schema(**fields: DataType) -> StructType:
    """Build a schema from the given fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema` with the given fields appended."""
    return StructType([*schema, *make_schema(**fields)])


VISIT_SCHEMA = make_schema(
    client_id=LONG,
    counter_user_id_hash=TEXT,
    visit_id=LONG,
    visit_date=DATE,
    traffic_source=TEXT,
    adv_engine=TEXT,
    utm_medium=TEXT,
    utm_source=TEXT,
    utm_campaign=TEXT,
    goals_id=ArrayType(LONG),
    goals_serial_number=ArrayType(LONG),
    products_brand=ArrayType(TEXT),
    products_category1=ArrayType(TEXT),
    products_category2=ArrayType(TEXT),
    products_id=ArrayType(TEXT),
    products_name=ArrayType(TEXT),
    products_price=ArrayType(DOUBLE),
    products_purchase_id=ArrayType(TEXT),
    products_quantity=ArrayType(LONG),
    products_variant=ArrayType(TEXT),
    purchase_id=ArrayType(TEXT),
    purchase_affiliation=ArrayType(TEXT),
    purchase_product_quantity=ArrayType(LONG),
    purchase_revenue=ArrayType(DOUBLE),
    purchase_date_time=ArrayType(TIME),
)

EXPORT_LINE_SCHEMA = make_schema(
    line_id=LONG, export_date=DATE, file_id=LONG, line_text=TEXT
)

# Header columns of a mailing report file, in order.
REPORT_HEADER = tuple("""
    ReportDate ReportMessageName ReportSubject ReportMessageLink ReportRevenue
    Sent Delivered Opened Clicked Unsubscribed
    ReportStartDate Channel Campaign Category MailingId
    ReportOrders ReportMessagesTotal ReportDeliveryRate ReportOpenRate ReportClickRate ReportCTOR
    ReportConversionRate ReportUnsubscribeRate ReportSpamRate ReportBounceRate
    ReportConversions ReportConversionsRevenue ReportAverageOrderValue ReportConversionRevenuePerRecipient
    ReportSpam ReportBounced
    ReportTemplate ReportFolder ReportTags ReportBrand ReportHeatMap ReportMailingVariantNum
    """.split())

# Raw report schema: the header names in snake case, all typed as strings.
REPORT_SCHEMA = make_schema(
    **{re.sub("(?<=[a-z])(?=[A-Z])", "_", name).lower(): TEXT for name in REPORT_HEADER}
)

# Maps each counter column in the mailing table to its source column in the report.
COUNTERS = {
    "send": "sent",
    "delivered": "delivered",
    "opened": "opened",
    "clicked": "clicked",
    "unsubscribed": "unsubscribed",
}

MAILING_SCHEMA = make_schema(
    date=DATE,
    mailing_name=TEXT,
    utm_source=TEXT,
    utm_medium=TEXT,
    utm_campaign=TEXT,
    **dict.fromkeys(COUNTERS, LONG),
    start_date=TEXT,
    channel=TEXT,
    campaign=TEXT,
    category=TEXT,
    mailing_id=TEXT,
)

# Product categories counted in the order table, in column order.
TICKET = "ticket"
EXTRAS = (
    "seat",
    "meal",
    "luggage",
    "alfaInsurance",
    "sealineInsurance",
    "alfaHealth",
    "sberhealth",
    "aeroexpress",
    "pets",
    "sportEquipment",
    "weapon",
    "packing",
    "businessLounge",
    "autoCheckin",
    "smsNotifications",
    "timeToThink",
    "unaccompaniedMinor",
)
CATEGORIES = (TICKET, *EXTRAS)


def make_order_schema(categories: Sequence[str] = CATEGORIES) -> StructType:
    """Build the order table schema, with one count column per category."""
    return make_schema(
        visitID=LONG,
        clientID=LONG,
        PNR=TEXT,
        LastName=TEXT,
        PaymentID=TEXT,
        TrafficSource=TEXT,
        UTMSource=TEXT,
        UTMCampaign=TEXT,
        **dict.fromkeys(categories, LONG),
        Revenue=DOUBLE,
        departure=TEXT,
        arrival=TEXT,
        tariff=TEXT,
        type=TEXT,
        purchaseDate=DATE,
        purchaseTime=TEXT,
    )


ORDER_SCHEMA = make_order_schema()
KEYED_ORDER_SCHEMA = StructType([*make_schema(purchase_id=TEXT), *ORDER_SCHEMA])
