"""Definitions of all output tables."""

from brandloom.sources.inputs import declared_schema
from brandloom.sources.ledgers import LedgerSpec, MergeStrategy
from brandloom.sources.quarantine import QuarantineTables
from brandloom.sources.tables import TableSpec

_LIST_SCHEMA = (
    "userid string, brand string, score string, brd_nm string, cnt string, prdid string"
)
_FEATURE_SCHEMA = "feat1 string, feat2 array<bigint>"
_ACTION_COUNTS_SCHEMA = "view_cnt bigint, cart_cnt bigint, ord_cnt bigint"
_BRAND_METRICS_SCHEMA = "viewers bigint, cart_cnt bigint, buyers bigint, ord_amt bigint"
_PARAMETER_SCHEMA = "feature_index int, block string, cate1 bigint, weight double, factors array<double>"
_ENTRY_SCHEMA = (
    "userid string, rnk int, brand string, score double, brd_nm string, cnt bigint"
)
_PARSED_LINE_SCHEMA = (
    "line string, status string, label int, "
    "feature_indices array<int>, feature_values array<double>"
)
_VALIDATED_EVENT_SCHEMA = (
    f"{declared_schema('shop_events')}, "
    "copies bigint, status string, dt string, late boolean, brd_id string, cate1 bigint"
)


def change_feed(table: LedgerSpec) -> TableSpec:
    """Define a table's change feed (inserts, updates and deletes), partitioned by delivery."""
    columns = f"{table.columns}, change string, delivery string"
    return TableSpec(f"{table.name}_changes", columns, "delivery")


def _sum_ledger_spec(name: str, columns: str, *keys: str) -> LedgerSpec:
    return LedgerSpec(name, columns, keys, MergeStrategy.SUM)


def _upsert_ledger_spec(name: str, columns: str, key: str) -> LedgerSpec:
    return LedgerSpec(name, columns, (key,), MergeStrategy.LATEST)


# Loaded from the clickstream.
EVENTS = QuarantineTables(
    TableSpec("events", _VALIDATED_EVENT_SCHEMA, "dt", file_format="parquet")
)
DAILY_CUST_BRAND = TableSpec(
    "daily_cust_brand",
    f"dt string, pcid string, brd_id string, {_ACTION_COUNTS_SCHEMA}",
    "dt",
)
DAILY_BRAND = TableSpec(
    "daily_brand", f"dt string, brd_id string, {_BRAND_METRICS_SCHEMA}", "dt"
)
DAILY_CUST_CATEGORY = TableSpec(
    "daily_sect_view_cnt",
    "dt string, pcid string, sect_b_cd bigint, view_cnt bigint",
    "dt",
)
DAILY_CUST_PRODUCT = TableSpec(
    "daily_prd_view_cnt", "dt string, pcid string, prd_id string, view_cnt bigint", "dt"
)
CUST_BRAND_HISTORY = TableSpec(
    "cust_brand_history",
    f"{DAILY_CUST_BRAND.columns}, origin string, "
    "log_view_cnt bigint, log_cart_cnt bigint, log_ord_cnt bigint",
    "dt",
)
HISTORIES = {
    name: LedgerSpec(
        f"extended_{name}", declared_schema(name), ("dt",), MergeStrategy.ALL
    )
    for name in ("daily_cust_brand", "daily_sect_view_cnt", "daily_prd_view_cnt")
}
MEASURED_VIEWS = TableSpec(
    "measured_views",
    f"{declared_schema('shop_events')}, "
    "brand string, measured_sec bigint, source string, dt string",
    "dt",
    file_format="parquet",
)

# Long-term attributes and labels.
CUSTOMER_PROFILES = TableSpec(
    "customer_profiles",
    "pcid string, categories array<bigint>, click_ratios array<double>, "
    "click_total bigint, purchase_amt bigint",
)
BRAND_PROFILES = TableSpec("brand_profiles", f"brd_id string, {_BRAND_METRICS_SCHEMA}")
PREFERENCE_LABELS = TableSpec("preference_labels", declared_schema("brand_target"))

# Long-term recall.
RECALL_LISTS = TableSpec("recall_lists", _LIST_SCHEMA)
WINDOW_RECALL_LISTS = _upsert_ledger_spec("window_recall_lists", _LIST_SCHEMA, "userid")
WINDOW_RECALL_CHANGES = change_feed(WINDOW_RECALL_LISTS)

# Features rebuilt by a full refresh.
FEATURE_OFFSETS = TableSpec(
    "feature_offsets", "pcid_emb bigint, brand_emb bigint, ismatch bigint"
)
CATEGORY_NUMBERING = TableSpec("category_numbering", "cate1 bigint, cat_id bigint")
CUSTOMER_FEATURES = TableSpec("pcid_features", f"pcid string, {_FEATURE_SCHEMA}")
BRAND_FEATURES = TableSpec("brand_features", f"brd_id string, {_FEATURE_SCHEMA}")
FEATURE_VERSIONS = TableSpec(
    "feature_versions",
    f"kind string, id string, valid_from string, valid_to string, {_FEATURE_SCHEMA}",
)

# Features updated incrementally with each delivery.
CATEGORY_TOTALS = _sum_ledger_spec(
    "category_totals",
    "pcid string, sect_b_cd bigint, view_cnt bigint",
    "pcid",
    "sect_b_cd",
)
KNOWN_CATEGORIES = _sum_ledger_spec("known_categories", "sect_b_cd bigint", "sect_b_cd")
COUNTED_VIEWS = _sum_ledger_spec(
    "counted_views",
    f"{DAILY_CUST_CATEGORY.columns}, row_cnt bigint",
    "dt",
    "pcid",
    "sect_b_cd",
)
INCREMENTAL_CUSTOMER_FEATURES = _upsert_ledger_spec(
    "running_pcid_features", CUSTOMER_FEATURES.columns, "pcid"
)
KNOWN_VISITORS = LedgerSpec(
    "known_visitors",
    "brd_id string, cate1 bigint, pcid string",
    ("brd_id", "cate1"),
    MergeStrategy.ALL,
)
VISITOR_COUNTS = _sum_ledger_spec(
    "visitor_counts", "brd_id string, cate1 bigint, visitors bigint", "brd_id", "cate1"
)
INCREMENTAL_BRAND_FEATURES = _upsert_ledger_spec(
    "running_brand_features", BRAND_FEATURES.columns, "brd_id"
)

# Preference model.
TRAINING_EXAMPLES = TableSpec(
    "training_examples",
    "pcid string, brand string, label int, split string, line string, lot bigint",
)
PREFERENCE_MODEL = TableSpec("preference_model", _PARAMETER_SCHEMA)
PROFILE_MODEL = TableSpec("preference_model_with_profiles", _PARAMETER_SCHEMA)
MODEL_WEIGHTS = TableSpec("model_weights", _PARAMETER_SCHEMA, file_format="parquet")
TEST_PROBABILITIES = TableSpec(
    "test_probabilities", "pcid string, brand string, label int, probability double"
)

# Serving.
RERANK_LISTS = TableSpec("rerank_lists", _LIST_SCHEMA)
AFFINITY_LISTS = TableSpec("affinity_rerank_lists", _LIST_SCHEMA)
TOP_BRAND = TableSpec(
    "top_brand",
    "userid string, candidates bigint, brand string, brd_nm string, score double",
)
ALL_BRAND_RANKING = TableSpec(
    "all_brand_ranking", "userid string, rnk int, brand string, score double"
)

# Data exchange with external trainers and scorers.
CANDIDATE_VECTORS = TableSpec(
    "candidate_vectors",
    "userid string, pos int, brand string, is_match boolean, line string",
)
IMPORTED_LINES = QuarantineTables(
    TableSpec("imported_lines", _PARSED_LINE_SCHEMA, "status")
)
ATTACHED_SCORES = TableSpec(
    "attached_scores", "line_no bigint, userid string, brand string, score double"
)
IMPORTED_MODEL_ENTRIES = TableSpec("imported_model_entries", _ENTRY_SCHEMA)

# Short-term recall.
DWELL_WINDOWS = TableSpec(
    "dwell_windows",
    "target_date date, userid string, brand string, dwell bigint, begin_dt string, end_dt string",
    "target_date",
)
DWELL_MODEL = TableSpec(
    "dwell_model",
    "kind string, id string, n_pairs bigint, target_scale string, bias double, "
    "factors array<double>, implicit_factors array<double>",
)
DWELL_HOLDOUT = TableSpec(
    "dwell_holdout",
    "userid string, brand string, dwell bigint, held_out boolean, predicted double",
)
DWELL_CANDIDATE_LISTS = TableSpec(
    "dwell_candidate_lists", declared_schema("candidate_lists")
)
NEW_CUSTOMER_LISTS = TableSpec("new_customer_lists", declared_schema("candidate_lists"))

# Summaries.
VISITOR_SKETCHES = TableSpec(
    "visitor_sketches",
    "brd_id string, sketch binary, dt string",
    "dt",
    file_format="parquet",
)

# Maintained by streaming jobs.
LIVE_CUST_BRAND = _sum_ledger_spec(
    "live_daily_cust_brand", DAILY_CUST_BRAND.columns, "dt", "pcid", "brd_id"
)
LIVE_DWELL_WINDOWS = _sum_ledger_spec(
    "live_dwell_windows",
    "target_date date, brand string, views bigint, dwell bigint",
    "target_date",
    "brand",
)
LIVE_CATEGORY_TOTALS = _sum_ledger_spec(
    "live_category_totals", CATEGORY_TOTALS.columns, "pcid", "sect_b_cd"
)
LIVE_CUSTOMER_SHARES = _upsert_ledger_spec(
    "live_customer_shares",
    "pcid string, total bigint, categories array<bigint>, shares array<double>, "
    "strong array<bigint>",
    "pcid",
)
LIVE_BRAND_TOTALS = _sum_ledger_spec(
    "live_brand_totals",
    f"userid string, brand string, {_ACTION_COUNTS_SCHEMA}",
    "userid",
    "brand",
)
LIVE_RECALL = _upsert_ledger_spec(
    "live_recall", "userid string, brand string, score double, rnk int", "userid"
)
LIVE_RERANK = _upsert_ledger_spec("live_rerank", _ENTRY_SCHEMA, "userid")

# Ledger tables that can be exported as single-directory snapshots for downstream consumers.
SNAPSHOTS = {
    table.name: table
    for table in (
        WINDOW_RECALL_LISTS,
        INCREMENTAL_CUSTOMER_FEATURES,
        INCREMENTAL_BRAND_FEATURES,
        LIVE_CUST_BRAND,
        LIVE_DWELL_WINDOWS,
        LIVE_CUSTOMER_SHARES,
        LIVE_RECALL,
        LIVE_RERANK,
        *HISTORIES.values(),
    )
}

# Maps inputs from upstream systems to the output tables that can replace them.
OWN_INPUTS = {
    "candidate_lists": DWELL_CANDIDATE_LISTS,
    "brand_target": PREFERENCE_LABELS,
    "daily_cust_brand": CUST_BRAND_HISTORY,
    "daily_sect_view_cnt": HISTORIES["daily_sect_view_cnt"],
    "daily_prd_view_cnt": HISTORIES["daily_prd_view_cnt"],
    "shop_events": MEASURED_VIEWS,
}
