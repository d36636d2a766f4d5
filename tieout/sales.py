"""The default reconciliation spec: settled sales against the processed table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.conventions import SETTLED
from tieout.spec import Field, ReconSpec

DATE_COLUMN = "business_date"
KEYS = ("order_id", "product_id")
ITEM_KEYS = (DATE_COLUMN, *KEYS)
MEASURES = ("volume", "revenue")
VARIANCES = ("volume_variance", "revenue_variance")

SALES_SPEC = ReconSpec(
    day=Field(DATE_COLUMN, "business_date", "settlement_date"),
    keys=(Field.named("order_id"), Field.named("product_id")),
    measures=(
        Field("volume", "quantity", "processed_quantity"),
        Field("revenue", "revenue", "processed_revenue"),
    ),
    source_filter=f"transaction_status = '{SETTLED}'",
)

# Arrival timestamp: when a row became visible in the source or target.
ARRIVAL_FIELD = Field("arrived_at", "received_at", "loaded_at")


def is_settled() -> Column:
    """Match the settled status exactly (case-sensitive, no whitespace trimming)."""
    return F.col("transaction_status").eqNullSafe(SETTLED)


def has_keys() -> Column:
    return F.col("order_id").isNotNull() & F.col("product_id").isNotNull()
