"""Column lists and types of the landing tables, in table order."""

from __future__ import annotations

# (column, Spark type) per landing table, without ingest_date.
FOOD_ORDERS_COLUMNS = (
    ("order_id", "bigint"),
    ("delivery_order_id", "bigint"),
    ("payment_order_id", "bigint"),
    ("channel_id", "bigint"),
    ("order_status", "string"),
    ("order_amount", "double"),
    ("order_delivery_fee", "double"),
    ("order_delivery_cost", "double"),
    ("order_moment_created", "string"),
    ("order_created_day", "int"),
    ("order_created_month", "int"),
    ("order_created_year", "int"),
)
DELIVERIES_COLUMNS = (
    ("delivery_id", "bigint"),
    ("delivery_order_id", "bigint"),
    ("driver_id", "bigint"),
    ("delivery_distance_meters", "double"),
    ("delivery_status", "string"),
)
PAYMENTS_COLUMNS = (
    ("payment_id", "bigint"),
    ("payment_order_id", "bigint"),
    ("payment_amount", "double"),
    ("payment_fee", "double"),
    ("payment_method", "string"),
    ("payment_status", "string"),
)
CHANNELS_COLUMNS = (
    ("channel_id", "bigint"),
    ("channel_name", "string"),
    ("channel_type", "string"),
)

# Inbox file stem -> (landing table, columns). Other stems are tables the
# reports do not know; they land with types inferred per file.
KNOWN_FILES = {
    "orders": ("food_orders", FOOD_ORDERS_COLUMNS),
    "deliveries": ("deliveries", DELIVERIES_COLUMNS),
    "payments": ("payments", PAYMENTS_COLUMNS),
    "channels": ("channels", CHANNELS_COLUMNS),
}


def ddl(columns) -> str:
    return ", ".join(f"{name} {kind.upper()}" for name, kind in columns)
