"""Source and sink table definitions for the streaming jobs."""

from dataclasses import replace

from areascore.functions.text import column_name
from areascore.sources.landing import SALE_HEADERS
from areascore.sources.tables import (
    FACT,
    PROPERTY_SALES,
    STAGED_SALES,
    VALIDATED_COLUMNS,
    Table,
)
from areascore.stages.pillars import SCORE_COLUMNS
from areascore.stages.sales import DELIVERY_COLUMNS, SALE_KEY, STAGING_COLUMNS
from areascore.stages.scoring import KEY_METRICS
from areascore.streaming.updates import price_quotes

_FEED_PROJECTION = PROPERTY_SALES.only(
    *SALE_KEY, *DELIVERY_COLUMNS, *VALIDATED_COLUMNS, *STAGING_COLUMNS
)
SALES_FEED = Table(_FEED_PROJECTION.name, _FEED_PROJECTION.columns)

_SALE_KEY_COLUMNS = PROPERTY_SALES.only(*SALE_KEY).columns

LANDED_SALES = Table(
    "landed_sales",
    {
        "file_path": "string",
        "record_no": "bigint",
        **{column_name(header): "string" for header in SALE_HEADERS},
    },
)
LOAD_LEDGER = Table(
    "load_ledger",
    {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "status": "string",
        "n_records": "bigint",
        "n_valid": "bigint",
        "latest_contract": "date",
    },
)
SALE_VERSIONS = Table(
    "sale_versions", {**_SALE_KEY_COLUMNS, "contract_date": "date", "price": "bigint"}
)
MONTHLY_ACTIVITY = Table(
    "monthly_activity",
    {
        "suburb_id": "string",
        "month_start": "date",
        "n_sales": "bigint",
        "n_under_budget": "bigint",
        "mean_price": "double",
        "min_price": "bigint",
        "max_price": "bigint",
    },
    key=("suburb_id", "month_start"),
)
PRICE_QUOTES = Table(
    "price_quotes",
    {**_SALE_KEY_COLUMNS, "download_date_time": "timestamp_ntz", "price": "bigint"},
    key=(*SALE_KEY, "download_date_time"),
    merge=price_quotes,
)
PRICE_HISTORY = Table(
    "price_history",
    {
        **_SALE_KEY_COLUMNS,
        "version_no": "int",
        "price": "bigint",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "price_change": "bigint",
    },
    key=SALE_KEY,
)
# No job filters this table by year, so it is left unpartitioned to avoid a sort on write.
RECEIVED_SALES = replace(STAGED_SALES, name="received_sales", partitions={})
SHORTLIST = Table(
    "shortlist",
    {
        "position": "int",
        "rank": "bigint",
        **FACT.only("suburb_id", "suburb_name").columns,
        "composite": "double",
        **FACT.only(*SCORE_COLUMNS, *KEY_METRICS).columns,
    },
)
