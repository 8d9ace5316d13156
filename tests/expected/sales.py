import math
import re
from datetime import date
from functools import cache

from tests.support import group_rows, get_key, select_columns, get_latest_by_key

UPLOAD_KEY = "business_id upload_timestamp"
ROW_KEY = f"{UPLOAD_KEY} row_no"
SALE_COLUMNS = "product customer_id price quantity total_sales payment_method sale_date"
NUMERIC_COLUMNS = ["price", "quantity", "total_sales"]
REQUIRED_FIELDS = {
    "product": "Product",
    "customer_id": "Customer ID",
    "total_sales": "Total Sales",
    "quantity": "Quantity",
    "payment_method": "Payment Method",
    "price": "Price",
    "sale_date": "Date",
}


def parse_number(cell):
    is_number = re.fullmatch(r"(?a)[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell)
    return float(cell) if is_number and math.isfinite(float(cell)) else None


def date_in(cell):
    patterns = {
        "y": "(?P<year>[0-9]{4})",
        "m": "(?P<month>[0-9]{1,2})",
        "d": "(?P<day>[0-9]{1,2})",
    }
    for date_format in ("y-m-d", "d-m-y", "m/d/y", "d/m/y"):
        if match := re.fullmatch(
            "".join(patterns.get(c, c) for c in date_format), cell
        ):
            try:
                return date(
                    **{name: int(digits) for name, digits in match.groupdict().items()}
                )
            except ValueError:
                continue
    return None


def validate_row(row):
    cells = {name: (row[name] or "").strip() for name in REQUIRED_FIELDS}
    missing_fields = [
        header for name, header in REQUIRED_FIELDS.items() if not cells[name]
    ]
    parsed = cells | {
        name: parse_number(cells[name]) or 0.0 for name in NUMERIC_COLUMNS
    }
    parsed["sale_date"] = date_in(cells["sale_date"])
    error_checks = {
        "missing_fields": missing_fields,
        "invalid_date": not parsed["sale_date"],
        "quantity_out_of_range": int(parsed["quantity"]) not in range(-(2**31), 2**31),
    }
    reason = next((name for name, applies in error_checks.items() if applies), None)
    return (
        row | parsed | {"reason": reason, "missing_fields": missing_fields, "raw": row}
    )


def get_valid_rows(rows):
    return [
        row | {"quantity": int(row["quantity"])} for row in rows if not row["reason"]
    ]


def outcome(rows):
    skipped = sum(bool(row["missing_fields"]) for row in rows)
    stored = len(get_valid_rows(rows))
    failed = len(rows) - skipped - stored
    status = (
        "Skipped"
        if skipped == len(rows)
        else "Partially Processed" if failed else "Processed"
    )
    return dict(
        rows_read=len(rows),
        rows_skipped=skipped,
        rows_failed=failed,
        rows_stored=stored,
        status=status,
    )


@cache
def distinct_rows(tables):
    return [
        validate_row(duplicates[0])
        for duplicates in group_rows(tables.raw_sales_rows, ROW_KEY).values()
    ]


def clean_sales_rows(tables):
    return [
        select_columns(row, f"{ROW_KEY} {SALE_COLUMNS}")
        for row in distinct_rows(tables)
        if not row["missing_fields"]
    ]


def rejected_sales_rows(tables):
    for row in distinct_rows(tables):
        if row["reason"]:
            raw_values = {
                "raw_date": row["raw"]["sale_date"],
                "raw_quantity": row["raw"]["quantity"],
            }
            yield select_columns(row, f"{ROW_KEY} reason missing_fields") | raw_values


def load_sales_records(tables):
    registry_by_upload = group_rows(tables.file_registry, UPLOAD_KEY)
    for row in get_valid_rows(distinct_rows(tables)):
        for file in registry_by_upload[get_key(row, UPLOAD_KEY)]:
            yield select_columns(
                row | file,
                f"{ROW_KEY} business_region subscription_type {SALE_COLUMNS} status",
            )


def upsert_sales_records(tables):
    upsert_key = "business_id file_name row_no"
    rows = get_valid_rows(distinct_rows(tables))
    writes = group_rows(rows, upsert_key)
    for key, row in get_latest_by_key(rows, upsert_key, "upload_timestamp").items():
        yield select_columns(row, f"{upsert_key} upload_timestamp {SALE_COLUMNS}") | {
            "writes": len(writes[key])
        }


def sales_load_outcomes(tables):
    for rows in group_rows(distinct_rows(tables), UPLOAD_KEY).values():
        yield select_columns(rows[0], UPLOAD_KEY) | outcome(rows)


def sales_quality_report(tables):
    def get_violated_rule(name, cell):
        if not cell:
            return "missing"
        if name in NUMERIC_COLUMNS and parse_number(cell) is None:
            return "invalid_number"
        return "invalid_date" if name == "sale_date" and not date_in(cell) else None

    for rows in group_rows(distinct_rows(tables), UPLOAD_KEY).values():
        cells = (
            {
                "name": name,
                "rule": get_violated_rule(name, (row["raw"][name] or "").strip()),
                **row,
            }
            for row in rows
            for name in REQUIRED_FIELDS
        )
        for (name, rule), group in group_rows(cells, "name rule").items():
            if rule:
                yield select_columns(rows[0], UPLOAD_KEY) | {
                    "column_name": name,
                    "rule_name": rule,
                    "violations": len(group),
                    "first_row_no": min(cell["row_no"] for cell in group),
                    "share": len(group) / len(rows),
                }


def sales_control_totals(tables):
    records = (
        r | {"sale_month": r["sale_date"].replace(day=1)}
        for r in upsert_sales_records(tables)
    )
    for rows in group_rows(records, "business_id sale_month").values():
        yield select_columns(rows[0], "business_id sale_month") | {
            "records": len(rows),
            "units": sum(row["quantity"] for row in rows),
            "total_sales": sum(row["total_sales"] for row in rows),
            "customers": len(group_rows(rows, "customer_id")),
            "zero_totals": sum(row["total_sales"] == 0 for row in rows),
            "mismatches": sum(
                abs(r["price"] * r["quantity"] - r["total_sales"]) > 0.005 for r in rows
            ),
        }
