"""Names and messages that external systems depend on."""

# Sales system extracts: file name template, date token format, columns, and the status to reconcile.
EXTRACT_NAME_TEMPLATE = "Sales_Out_%s.csv"
DATE_TOKEN_FORMAT = "yyMMdd"
EXTRACT_COLUMNS = (
    "order_id",
    "product_id",
    "transaction_status",
    "quantity",
    "revenue",
)
SETTLED = "settled"

# Chat assistant tool: its name, its only argument, and the fixed messages in its JSON responses.
TOOL_NAME = "reconciliation_menu"
TOOL_ARGUMENT = "target_date"
MATCH_MESSAGE = (
    "All settled transactions match successfully between CSV and Delta Table."
)
LOAD_ERROR_MESSAGE = "Could not load source file for date %s. Details: %s"

# JSON key to column mappings for a mismatch and its items, in output order.
# "delta" and "table" both refer to the processed table; neither denotes a difference.
MISMATCH_KEYS = {
    "source_revenue": "source_revenue",
    "delta_revenue": "target_revenue",
    "source_volume": "source_volume",
    "delta_volume": "target_volume",
    "revenue_variance": "revenue_variance",
    "volume_variance": "volume_variance",
}
MISMATCH_LIST_KEY = "mismatched_orders"
MISMATCH_ITEM_KEYS = {
    "order_id": "order_id",
    "product_id": "product_id",
    "source_volume": "source_volume",
    "table_volume": "target_volume",
    "source_revenue": "source_revenue",
    "table_revenue": "target_revenue",
}
