import codecs
import csv
import io
from functools import cache

from tests.expected import annotation, sales
from tests.expected.dictionaries import HEADER_TO_FIELD
from tests.expected.messages import (
    UPLOAD_KEY,
    deliveries_of,
    parse_s3_key,
    route_uploads,
)
from tests.expected.text import cleaned, cleaned_and_masked
from tests.support import group_rows, get_key, select_columns, get_latest_by_key

OBJECT_KEY = "bucket_name s3_key"
SALES_CELL_COLUMNS = (
    "sale_date category product price quantity total_sales customer_id payment_method"
)
SALES_HEADER = (
    "Date,Category,Product,Price,Quantity,Total Sales,Customer ID,Payment Method"
)


def parse_csv_lines(content):
    """Return the non-empty CSV rows, or None if the content is missing, empty or not UTF-8."""
    try:
        text = content.decode("utf-8-sig") if content else None
    except UnicodeDecodeError:
        return None
    return (
        None
        if text is None
        else list(filter(None, csv.reader(io.StringIO(text, newline=""))))
    )


def parse_sales_cells(content):
    header, *lines = parse_csv_lines(content) or [[]]
    for row_no, line in enumerate(lines, 1):
        cells = dict(zip(header, line + [""] * len(header)))
        column_headers = zip(SALES_CELL_COLUMNS.split(), SALES_HEADER.split(","))
        yield {"row_no": row_no} | {
            name: cells.get(title) or None for name, title in column_headers
        }


def decode_content(content):
    boms = {
        "utf-8": codecs.BOM_UTF8,
        "utf-16le": codecs.BOM_UTF16_LE,
        "utf-16be": codecs.BOM_UTF16_BE,
    }
    for encoding, bom in boms.items():
        if content.startswith(bom):
            return encoding, content.removeprefix(bom).decode(encoding, "replace")
    try:
        return "utf-8", content.decode()
    except UnicodeDecodeError:
        return "windows-1252", content.decode("windows-1252", "replace")


@cache
def current_objects(tables):
    return get_latest_by_key(
        tables.stored_objects, OBJECT_KEY, "last_modified object_id"
    )


def filter_csv_objects(objects, data_type):
    for obj in objects:
        fields = parse_s3_key(obj["s3_key"])
        if fields["file_format"] == "csv" and fields["data_type"].lower() == data_type:
            yield obj | fields


def resolve_header_alias(data_type, header):
    return HEADER_TO_FIELD[data_type].get(header.strip().lower())


def list_storage_prefixes(tables):
    rows = []
    for obj in tables.stored_objects:
        folders = obj["s3_key"].split("/")[:-1][:4]
        for depth in range(len(folders) + 1):
            prefix = "".join(f"{folder}/" for folder in folders[:depth])
            rows.append(obj | {"prefix": prefix, "depth": depth})
    for versions in group_rows(rows, "bucket_name prefix").values():
        current = get_latest_by_key(
            versions, OBJECT_KEY, "last_modified object_id"
        ).values()
        yield select_columns(versions[0], "bucket_name prefix depth") | {
            "objects": len(current),
            "current_bytes": sum(version["size_bytes"] for version in current),
            "versions": len(versions),
            "all_bytes": sum(version["size_bytes"] for version in versions),
            "last_modified": max(version["last_modified"] for version in versions),
        }


def reconcile_store_registry(tables):
    stored_sizes = {
        key: version["size_bytes"] for key, version in current_objects(tables).items()
    }
    latest_files = get_latest_by_key(
        tables.file_registry, OBJECT_KEY, "upload_timestamp business_id"
    )
    registered_sizes = {key: file["file_size"] for key, file in latest_files.items()}
    for key in {key for key, _ in stored_sizes.items() ^ registered_sizes.items()}:
        registered_finding = (
            "size_mismatch" if key in stored_sizes else "missing_object"
        )
        yield dict(zip(OBJECT_KEY.split(), key)) | {
            "finding": (
                registered_finding if key in registered_sizes else "unregistered"
            ),
            "stored_size": stored_sizes.get(key),
            "registered_size": registered_sizes.get(key),
        }


def read_sales_csv(tables):
    for obj in filter_csv_objects(tables.stored_objects, "sales"):
        for row in parse_sales_cells(obj["content"]):
            yield {"object_id": obj["object_id"], **row}


def decode_text_files(tables):
    for obj in tables.stored_objects:
        if obj["s3_key"].lower().endswith(".txt") and obj["content"] is not None:
            encoding, text = decode_content(obj["content"])
            yield dict(
                object_id=obj["object_id"],
                encoding=encoding,
                text=text,
                n_chars=len(text),
            )


def map_column_aliases(tables):
    for data_type in HEADER_TO_FIELD:
        for obj in filter_csv_objects(tables.stored_objects, data_type):
            header = (parse_csv_lines(obj["content"]) or [[]])[0]
            fields = [resolve_header_alias(data_type, cell) for cell in header]
            for column_no, (cell, field) in enumerate(zip(header, fields), 1):
                yield {
                    "object_id": obj["object_id"],
                    "column_no": column_no,
                    "header": cell or None,
                    "field_name": field,
                    "competing": field is not None and fields.count(field) > 1,
                }


def parse_typed_rows(tables, data_type, **parsers):
    for obj in filter_csv_objects(current_objects(tables).values(), data_type):
        header, *lines = parse_csv_lines(obj["content"]) or [[]]
        for row_no, line in enumerate(lines, 1):
            row = {"object_id": obj["object_id"], "row_no": row_no} | select_columns(
                obj, "business_id"
            )
            for name, parser in parsers.items():
                cells = (
                    c.strip()
                    for h, c in zip(header, line)
                    if resolve_header_alias(data_type, h) == name
                )
                row[name] = next(map(parser, filter(None, cells)), None)
            yield row


def amount(cell):
    return sales.parse_number(cell) or 0.0


def load_inventory_files(tables):
    return parse_typed_rows(
        tables,
        "inventory",
        product_id=str,
        stock_level=amount,
        reorder_threshold=amount,
        last_updated=sales.date_in,
        supplier=str,
    )


def load_marketing_files(tables):
    return parse_typed_rows(
        tables,
        "marketing",
        campaign_id=str,
        ad_spend=amount,
        clicks=amount,
        conversion_rate=amount,
    )


def process_file(tables, file):
    """Return the file with its sales ``rows`` or text ``chunks``, row counts and final status (``ending``)."""
    file = file | {name: file[name].lower() for name in ("data_type", "file_format")}
    content = current_objects(tables).get(get_key(file, OBJECT_KEY), {}).get("content")
    error_checks = {
        "UNSUPPORTED_FORMAT": file["file_format"] not in ("csv", "txt"),
        "NOT_FOUND": content is None,
        "UNREADABLE": file["file_format"] == "csv" and parse_csv_lines(content) is None,
    }
    error_code = next((code for code, applies in error_checks.items() if applies), None)
    file |= {
        "error_code": error_code,
        "rows": [],
        "chunks": [],
        "rows_read": 0,
        "rows_stored": 0,
    }
    if error_code:
        return file | {"ending": "Failed"}
    if file["file_format"] == "txt":
        file["text"] = decode_content(content)[1]
        file["chunks"] = annotation.sliding_windows(cleaned(file["text"])[0].split())
        stored_count = len(file["chunks"])
    elif file["data_type"] == "sales":
        rows = [sales.validate_row(row) for row in parse_sales_cells(content)]
        counts = sales.outcome(rows)
        return file | {"rows": rows, "ending": counts.pop("status")} | counts
    else:
        stored_count = len(parse_csv_lines(content)[1:])
    return file | {
        "rows_stored": stored_count,
        "ending": "Processed" if stored_count else "Skipped",
    }


@cache
def worked_files(tables):
    valid = [delivery for delivery in deliveries_of(tables) if delivery["is_valid"]]
    return [
        process_file(tables, f)
        for f in get_latest_by_key(
            valid, UPLOAD_KEY, "received_at delivery_id"
        ).values()
    ]


def run_worker_queue(tables):
    for file in worked_files(tables):
        result = file | {"status": file["ending"]}
        yield select_columns(
            result, f"{UPLOAD_KEY} s3_key data_type file_format status error_code"
        )


def load_sales_files(tables):
    columns = (
        f"{sales.ROW_KEY} business_region subscription_type {sales.SALE_COLUMNS} status"
    )
    for file in worked_files(tables):
        for row in sales.get_valid_rows(file["rows"]):
            yield select_columns(file | row, columns)


def index_text_files(tables):
    """Yield text file chunks, omitting columns that depend on the annotator or embedder."""
    for file in worked_files(tables):
        for batch_id, tokens in enumerate(file["chunks"], 1):
            sentences = annotation.split_into_sentences(" ".join(tokens))
            yield {
                **select_columns(file, UPLOAD_KEY),
                "batch_id": batch_id,
                **select_columns(file, "business_region subscription_type data_type"),
                "sentences": sentences,
                "text_hash": annotation.digest(" ".join(sentences)),
                **select_columns(
                    annotation.compute_sentiment(tables, " ".join(sentences)),
                    "polarity sentiment",
                ),
            }


def ingest_uploads_end_to_end(tables):
    for file in route_uploads(tables):
        status = file["status"]
        error_code = None if file["route"] else "UNRECOGNIZED_TYPE"
        stored_count = 0
        if status == "Routed" and file["file_size"] <= 0:
            status, error_code = "Failed", "INVALID_MESSAGE"
        elif status == "Routed":
            status, error_code, stored_count = get_key(
                process_file(tables, file), "ending error_code rows_stored"
            )
        outcome = {
            "status": status,
            "error_code": error_code,
            "records_stored": stored_count,
        }
        yield select_columns(file, f"{UPLOAD_KEY} s3_key route") | outcome


def build_subword_chunks(tables, file, masked=False):
    raw_text = file.get("text", "")
    cleaned_text = cleaned_and_masked(raw_text) if masked else cleaned(raw_text)[0]
    for window in annotation.split_subword_windows(tables, cleaned_text):
        sentences = annotation.split_into_sentences(window["chunk_text"])
        text = " ".join(sentences)
        text_fields = {"sentences": sentences, "text_hash": annotation.digest(text)}
        yield file | window | text_fields | annotation.compute_sentiment(tables, text)


def indexed_upload_chunks(tables):
    """Yield the chunks of routed text files, omitting model-dependent columns."""
    context_columns = "business_region subscription_type data_type"
    text_columns = "piece_count sentences text_hash polarity sentiment chunk_text"
    for file in route_uploads(tables):
        if file["status"] == "Routed" and file["file_size"] > 0:
            for chunk in build_subword_chunks(
                tables, process_file(tables, file), masked=True
            ):
                yield select_columns(
                    chunk, f"{UPLOAD_KEY} batch_id {context_columns} {text_columns}"
                )


def try_batch_tier(tables):
    for file in (
        process_file(tables, f) for f in route_uploads(tables) if f["file_size"] > 2048
    ):
        if file["data_type"] not in ("sales", "inventory", "marketing"):
            file |= dict(
                ending="Failed", error_code="UNRECOGNIZED_TYPE", rows=[], rows_stored=0
            )
        rejected_row_numbers = [row["row_no"] for row in file["rows"] if row["reason"]]
        yield select_columns(file, f"{UPLOAD_KEY} s3_key file_size data_type") | {
            "status": file["ending"],
            "error_code": file["error_code"],
            "records_stored": file["rows_stored"],
            "rows_rejected": len(rejected_row_numbers),
            "last_rejected_row": max(rejected_row_numbers, default=None),
        }
