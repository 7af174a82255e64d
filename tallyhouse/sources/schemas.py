"""Input table schemas. Timestamps are local wall-clock times without a time zone."""

POS_LINES_SCHEMA = """
    source_database string, store_name string, sales_no string, item_no string, item_name string,
    qty decimal(18,4), sub_total decimal(18,4), item_sub_total decimal(18,4), disc_name string,
    disc_amt decimal(18,4), pro_disc_amt decimal(18,4), svc_amt decimal(18,4),
    tax_amt decimal(18,4), take_away_item string, c_date timestamp_ntz,
    order_datetime timestamp_ntz, uploaded_at timestamp_ntz
"""
POS_TENDERS_SCHEMA = """
    source_database string, store_name string, sales_no string, payment_name string,
    tender_amt decimal(18,4), c_date timestamp_ntz, uploaded_at timestamp_ntz
"""
POS_CANCELLATIONS_SCHEMA = """
    source_database string, store_name string, sales_no string, item_name string,
    qty decimal(18,4), c_date timestamp_ntz, uploaded_at timestamp_ntz
"""
ITEM_MASTER_SCHEMA = "source_database string, item_name string, category_code string, m_date timestamp_ntz"
CAMPAIGN_LOG_SCHEMA = """
    change_id bigint, campaign_id string, change_kind string, changed_at timestamp_ntz,
    payload string
"""
JOURNAL_ROWS_SCHEMA = """
    file_path string, row_no bigint, load_date date, cells array<string>, is_number array<boolean>
"""
STOCK_SHEET_SCHEMA = "row_no bigint, cells array<string>"
OUTLETS_SCHEMA = """
    row_id bigint, outlet_code string, full_name string, email string, name_in_email string,
    address string, delivery_day string, brand string, aliases array<string>, name_pattern string,
    store_code string
"""
SUPPLIER_CONFIG_SCHEMA = (
    "row_id bigint, sheet_name string, col_a string, col_b string, col_c string"
)
FORM_CELLS_SCHEMA = """
    file_path string, content_id string, folder string, week_start date, saved_at timestamp_ntz,
    sheet_name string, sheet_no int, is_visible boolean, row_no bigint, col_no bigint,
    cell_text string, cell_number double, cell_time timestamp_ntz, fill_rgb string
"""
MAIL_MESSAGES_SCHEMA = """
    message_id bigint, sender_email string, sender_name string, subject string, body string,
    received timestamp_ntz, attachments array<struct<name:string,content_id:string>>
"""
WORKBOOK_FILES_SCHEMA = "file_path string, saved_at timestamp_ntz, content binary"

INPUT_SCHEMAS = {
    "pos_lines": POS_LINES_SCHEMA,
    "pos_tenders": POS_TENDERS_SCHEMA,
    "pos_cancellations": POS_CANCELLATIONS_SCHEMA,
    "item_master": ITEM_MASTER_SCHEMA,
    "campaign_log": CAMPAIGN_LOG_SCHEMA,
    "journal_rows": JOURNAL_ROWS_SCHEMA,
    "stock_sheet": STOCK_SHEET_SCHEMA,
    "outlets": OUTLETS_SCHEMA,
    "supplier_config": SUPPLIER_CONFIG_SCHEMA,
    "form_cells": FORM_CELLS_SCHEMA,
    "mail_messages": MAIL_MESSAGES_SCHEMA,
    "workbook_files": WORKBOOK_FILES_SCHEMA,
}

# Maps each point-of-sale (POS) table to its date column.
DATE_COLUMNS = {
    "pos_lines": "c_date",
    "pos_tenders": "c_date",
    "pos_cancellations": "c_date",
    "item_master": "m_date",
}
RECEIPT_TABLES = ("pos_lines", "pos_tenders", "pos_cancellations")
