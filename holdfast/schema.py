"""Customer schema, column groups and accepted values."""

CUSTOMER_TYPES = {
    "customer_id": "string",
    "gender": "string",
    "age": "int",
    "married": "string",
    "state": "string",
    "number_of_referrals": "int",
    "tenure_in_months": "int",
    "value_deal": "string",
    "phone_service": "string",
    "multiple_lines": "string",
    "internet_service": "string",
    "internet_type": "string",
    "online_security": "string",
    "online_backup": "string",
    "device_protection_plan": "string",
    "premium_support": "string",
    "streaming_tv": "string",
    "streaming_movies": "string",
    "streaming_music": "string",
    "unlimited_data": "string",
    "contract": "string",
    "paperless_billing": "string",
    "payment_method": "string",
    "monthly_charge": "double",
    "total_charges": "double",
    "total_refunds": "double",
    "total_extra_data_charges": "double",
    "total_long_distance_charges": "double",
    "total_revenue": "double",
    "customer_status": "string",
    "churn_category": "string",
    "churn_reason": "string",
}
CUSTOMER_COLUMNS = tuple(CUSTOMER_TYPES)

CUSTOMER_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in CUSTOMER_TYPES.items())
EXTRACT_SCHEMA = f"row_no bigint, {CUSTOMER_SCHEMA}"
UPDATE_SCHEMA = f"update_id bigint, changed_at timestamp_ntz, {CUSTOMER_SCHEMA}"
LINE_SCHEMA = "line_no bigint, file_name string, line string"


def _get_column_range(first: str, last: str) -> tuple[str, ...]:
    return CUSTOMER_COLUMNS[
        CUSTOMER_COLUMNS.index(first) : CUSTOMER_COLUMNS.index(last) + 1
    ]


NUMERIC_COLUMNS = tuple(
    name for name, dtype in CUSTOMER_TYPES.items() if dtype != "string"
)
CATEGORICAL_COLUMNS = tuple(
    name
    for name in _get_column_range("gender", "churn_category")
    if name not in NUMERIC_COLUMNS
)
INTERNET_COLUMNS = _get_column_range("internet_type", "unlimited_data")
SERVICE_COLUMNS = (
    *_get_column_range("phone_service", "internet_service"),
    *_get_column_range("online_security", "unlimited_data"),
    "paperless_billing",
)

# Cumulative totals since sign-up. These are always low for new customers and would bias their predictions.
CUMULATIVE_COLUMNS = _get_column_range("total_charges", "total_revenue")

FEATURE_COLUMNS = _get_column_range("gender", "monthly_charge")
NUMERIC_FEATURES = tuple(name for name in FEATURE_COLUMNS if name in NUMERIC_COLUMNS)
TEXT_FEATURES = tuple(name for name in FEATURE_COLUMNS if name not in NUMERIC_COLUMNS)

# Accepted values of the status and churn category columns.
JOINED, STAYED, CHURNED = STATUSES = ("Joined", "Stayed", "Churned")
KNOWN_OUTCOMES = (STAYED, CHURNED)
CHURN_CATEGORIES = ("Price", "Competitor", "Dissatisfaction", "Attitude", "Other")

# Fill values for structural nulls, in columns that only apply to customers with a given service or deal.
STRUCTURAL_FILL_VALUES = {
    **dict.fromkeys(INTERNET_COLUMNS, "No Internet Service"),
    "multiple_lines": "No Phone Service",
    "value_deal": "No Deal",
}
