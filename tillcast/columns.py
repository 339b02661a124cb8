"""Column names and defaults shared by all pipeline stages."""

# Per-user numeric features, in model input order.
NUMERIC_FEATURES = (
    "start_count",
    "capture_count",
    "capture_rate",
    "mean_amount_requested",
    "max_amount_requested",
    "mean_downpayment_amount",
    "mean_loan_amount",
    "mean_term",
    "mean_annual_income",
    "mean_fico",
    "user_age_days",
    "account_age_days",
    "time_since_last_app_days",
)
VECTOR_COLUMNS = tuple(f"{name}_vector_minmax" for name in NUMERIC_FEATURES)

# Embedding dimension of each categorical index column, in model input order.
CATEGORY_EMBEDDING_DIMS = {
    "merchant_industry_last_idx": 50,
    "product_type_last_idx": 10,
    "email_domain_last_idx": 50,
    "email_domain_suffix_last_idx": 10,
    "billing_address_city_last_idx": 128,
    "billing_address_region_last_idx": 128,
}
CATEGORY_COLUMNS = tuple(CATEGORY_EMBEDDING_DIMS)

# The set of previous merchants: embedding dimension, truncation length and padded length.
SET_COLUMN = "merchant_set"
SET_EMBEDDING_DIM = 256
SET_MAX_ITEMS = 5
SET_PADDED_LENGTH = 10

JOINED_COLUMNS = ("idx", *VECTOR_COLUMNS, *CATEGORY_COLUMNS, SET_COLUMN, "label")
EXAMPLE_COLUMNS = ("idx", *CATEGORY_COLUMNS, SET_COLUMN, "label", "numeric_features")

# A pass is one split's data for one epoch. A prepared row is keyed by its position in a pass.
PASS_KEY = ("split", "epoch")
FILE_KEY = (*PASS_KEY, "file_no")
ROW_KEY = (*FILE_KEY, "row_no")

TRAIN, VALIDATION, TEST = SPLITS = ("train", "validation", "test")
SPLIT_WEIGHTS = {TRAIN: 0.70, VALIDATION: 0.15, TEST: 0.15}
SPLIT_SHARDS = {TRAIN: 6, VALIDATION: 2, TEST: 2}
SEED = 23
