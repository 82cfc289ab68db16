"""Explicit table schemas. No read from the lake uses schema inference.

`period` is always the first day of the month that a row or document belongs to.
"""

# Landing tables: raw output of the downloaders.
DOCUMENTS = "doc_id bigint, period date, fetched_at timestamp_ntz, file_name string, body string"
PORT_REPORTS = "doc_id bigint, port_id bigint, period date, fetched_at timestamp_ntz, file_name string, page_texts array<string>"
PORT_TABLE_ROWS = (
    "doc_id bigint, page_no int, table_no int, row_no int, cells array<string>"
)
BINARY_FILES = "path string, modified_at timestamp_ntz, content binary"
PORT_SITES = "folder string, port_id bigint"
LISTING_PAGES = "page_id bigint, url string, fetched_at timestamp_ntz, html string"

# Validated rows: the columns that the fact builder needs from each source.
PORT = "period date, port_id bigint, commodity string, direction string, tonnes double"
FX = "period date, quote_date date, buy double, sell double"
TRADE = (
    "period date, flow string, country string, fob_usd double, weight_kg double, "
    "concm string, co_ncm string, ncm string"
)
CROP = "period date, crop string, state string, production_kt double"
CROSSWALK = "commodity string, crop string"

# Input folder tables by name.
INPUTS = {
    "port_moves": f"{PORT}, loaded_at timestamp_ntz",
    "fx_quotes": FX,
    "trade_rows": f"{TRADE}, loaded_at timestamp_ntz",
    "crop_output": CROP,
    "crosswalk": CROSSWALK,
    "port_reports": PORT_REPORTS,
    "port_grid": PORT_TABLE_ROWS,
    "fx_docs": DOCUMENTS,
    "trade_docs": DOCUMENTS,
    "crop_docs": DOCUMENTS,
    "binary_files": BINARY_FILES,
    "port_sites": PORT_SITES,
    "listing_pages": LISTING_PAGES,
}

# Silver tables by source: validated rows with lineage to their source document and line.
SILVER = {
    "port": "doc_id bigint, row_no int, direction string, port_id bigint, period date, commodity string, tonnes double",
    "fx": f"doc_id bigint, row_no int, {FX}",
    "trade": f"doc_id bigint, row_no int, {TRADE}",
    "crop": f"doc_id bigint, row_no int, {CROP}",
}

# Gold tables by name.
FACTS = {
    "fact_port": f"{PORT}, fx_buy double, fx_sell double, fx_source string",
    "fact_trade": (
        "period date, flow string, country string, product_code string, fob_usd double, weight_kg double, "
        "fx_sell double, fob_brl double, fx_source string"
    ),
    "fact_origin": (
        f"{PORT}, state string, production_kt double, national_kt double, state_share double, est_tonnes double"
    ),
}

QUARANTINE = (
    "doc_id bigint, row_no int, operation string, period date, source_file string, page_no int, field string, "
    "raw_value string, category string, subject string, raw_json string, message string, run_id string, "
    "processed_at timestamp_ntz"
)
