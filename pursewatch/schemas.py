"""Declared schemas of the stored tables, and the names that all jobs share."""

MONEY = "decimal(18,2)"
UNCATEGORISED = "Uncategorised"

# The twelve columns that every publisher's file is standardised to, in their published order.
STANDARD_TYPES = {
    "department": "string",
    "entity": "string",
    "expense_area": "string",
    "transaction_number": "string",
    "date": "date",
    "amount": MONEY,
    "expense_type": "string",
    "supplier": "string",
    "description": "string",
    "postcode": "string",
    "source_file": "string",
    "month": "string",
}
STANDARD_COLUMNS = tuple(STANDARD_TYPES)

# The fields for which a layout can name a header.
LAYOUT_FIELDS = (
    "department",
    "entity",
    "date",
    "expense_type",
    "expense_area",
    "supplier",
    "transaction_number",
    "amount",
    "description",
    "postcode",
)

# The columns that the findings of all detectors share.
ANOMALY_TYPES = {
    "anomaly_type": "string",
    "severity": "string",
    "department": "string",
    "supplier": "string",
    "details": "string",
    "amount": "decimal(38,2)",
    "count": "bigint",
}
ANOMALY_COLUMNS = tuple(ANOMALY_TYPES)

STANDARD = ", ".join(f"{name} {kind}" for name, kind in STANDARD_TYPES.items())
ANOMALIES = ", ".join(f"{name} {kind}" for name, kind in ANOMALY_TYPES.items())
CLASSIFIED = f"{STANDARD}, category string"
PAYMENTS = f"payment_id bigint, {STANDARD}, loaded_at timestamp_ntz"
SPEND_FILES = "path string, delivered_at timestamp_ntz, content binary"
# Optional columns of that table, by which a file too large for one row is stored in pieces.
FILE_PIECES = "size_bytes bigint, records_before bigint, widest int"
LAYOUTS = "department string, " + ", ".join(
    f"{field}_header string" for field in LAYOUT_FIELDS
)
LOOKUP = "department string, expense_type string, category string"
KEYWORDS = "keyword string, category string, priority int"
THRESHOLDS = f"department string, threshold {MONEY}, calculated_on date"
REVIEWS = (
    "review_id bigint, payment_id bigint, category string, reviewed_at timestamp_ntz"
)
RULE_EDITS = f"edit_id bigint, {LOOKUP}, edited_at timestamp_ntz"
