"""The order schema shared by all feeds, files and tables."""

# Order columns and their types, in raw file field order.
ORDER_TYPES = {
    "transaction_id": "string",
    "date": "string",
    "customer_id": "string",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "quantity": "bigint",
    "unit_price": "double",
    "discount": "double",
    "payment_method": "string",
    "city": "string",
    "state": "string",
    "order_status": "string",
    "rating": "double",
}

ORDER_COLUMNS = tuple(ORDER_TYPES)
TEXT_COLUMNS = tuple(name for name, dtype in ORDER_TYPES.items() if dtype == "string")
CLEAN_COLUMNS = (*ORDER_COLUMNS, "revenue")

HEADER = ",".join(ORDER_COLUMNS)

# Monetary values use exact decimals: REVENUE_TYPE for a single order, TOTAL_TYPE for aggregates.
REVENUE_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

ORDER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in ORDER_TYPES.items())
CLEAN_SCHEMA = f"{ORDER_SCHEMA}, revenue {REVENUE_TYPE}"

# Statuses for fulfilled orders and for orders that count as lost revenue.
COMPLETED_STATUSES = ("Delivered", "Shipped")
LOST_STATUSES = ("Cancelled", "Returned")
