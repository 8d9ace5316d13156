"""Generate a small snapshot of the service in which nearly every row is an edge case.

All data is synthetic: the businesses, addresses, identity numbers and keys, and the deliberately
malformed JSON, CSV and text. Rows are sampled with a fixed seed from small value pools to produce
key collisions, ties and interactions between rules.
"""

import codecs
import hashlib
import json
import math
from random import Random

from tests.expected.dictionaries import (
    ABBREVIATIONS,
    CURRENCIES,
    MULTIPLIER_ZEROS,
    SMALL_WORDS,
    UNITS,
)
from tests.expected.files import SALES_HEADER
from tests.support import make_timestamp

BUSINESSES = ["acme", "acme", "acme", "Acme", "bāzār", "", "a b=c%20"]
REGIONS = ["guntur", "vizag", "Guntur", "nowhere", "", "గుంటూరు"]
TIERS = ["pro", "pro", "free", "PRO"]
DATA_TYPES = [
    "sales",
    "sales",
    "SALES",
    "inventory",
    "Inventory",
    "marketing",
    "payroll",
]
FILE_NAMES = "a.csv a.csv b.v2.CSV n.txt N.TXT .csv ..a.csv x.pdf bare e.".split()
STATUSES = [
    "Received",
    "Routed",
    "BatchProcessing",
    "Failed",
    "Processed",
    "Partially Processed",
]

NUMBER_CELLS = (
    "1|2|3|4.50|12.5| 7\xa0|\t2.9|-2.7|.75|40.|+15|0|-0.5|1e2|1E-2|1e999|1,250|"
    "7.5d|1_000|NaN|inf|0x1F|٣|.|2147483647.9|2147483648|-2147483648.9|-2147483649"
).split("|")
DATE_CELLS = (
    "2024-03-04|2024-3-4|04-03-2024|03/04/2024|25/12/2024|12/25/2024| 2025-01-31\u2003|2024-02-29|"
    "2025-02-29|13/13/2024|2/30/2024|0/1/2024|2024/03/04|24-03-04|2024-003-04|0000-01-01|"
    "1500-02-28|2024-03-04 10:30|2024|--"
).split("|")
TEXT_CELLS = [
    "Tea",
    "tea",
    " Green  Tea\t",
    'Mug, "large"',
    "two\nlines",
    "చాయ్",
    "back\\slash",
]
OTHER_HEADERS = (
    "SKU| Stock |qty|Vendor|last modified|restock level|Ad Id|BUDGET|clicks|conversions|x|"
).split("|")
BLANK_VALUES = [None, "", " ", "\xa0\t"]

TEXT_FRAGMENTS = [
    *CURRENCIES,
    *UNITS,
    *ABBREVIATIONS,
    *["Rs.", "Ac.", "account.", "PAN Number", "S/O", "GST", "Dollars."],
    *"good bad fine the invoice invoce ivnoice recieve stcok tea teh abc acb bca".split(),
    *"5 007 2.5 ₹15 $0.001 1,200 25000000 2,50,00,000 ₹13,26,000 1/2/25 12-11-2024 ٣٤٥".split(),
    *"gst@shop.example s/o@x.example a@b.c. ZZZZZ1234Z ZZZZ0123456 TXN42 TXN1234567".split(),
    *[
        "Ref: AB1234",
        "ref please",
        "0000 1111 2222",
        "0000-1111-2222-3333",
        "+91 00000 11111",
    ],
    *[
        "000-12-3456",
        "192.0.2.1",
        "01/02/1990",
        "www.shop.example/a",
        "fake" * 8,
        "123456789",
    ],
    *"<b> </b> <!-- --> <script> </SCRIPT> <style> </style> < >".split(),
    *"&amp;lt; &#8377; &copy <PAN>".split(),
    *r"\par \fs24 {\*\gen} { } uc0u8377 u8377 menu2024 Helvetica;".split(),
    *"! !!! ?! ... , ,, : ; ( ) \" ' _ - / % # ₹ $".split(),
    *[
        "👍",
        "📦🚚",
        "𝐀",
        "é",
        "e\u0301",
        "ß",
        "ǆ",
        "İ",
        "ΟΔΟΣ",
        "ﬁ",
        "２５",
        "½",
        "कि",
        "\x00",
    ],
]
NUMBER_FRAGMENTS = [
    *SMALL_WORDS,
    *MULTIPLIER_ZEROS,
    *MULTIPLIER_ZEROS,
    "Two",
    "LAKH",
    "7",
    "₹1.25",
    "x",
]
SEPARATORS = [" "] * 10 + [
    "",
    "",
    ".",
    ". ",
    ", ",
    "  ",
    "\n",
    "\r\n",
    "\xa0",
    "\u2003",
    "\u200b",
]

WORDS = [
    *"tea Tea TEA rice the The good bad fine stock invoice ab aaab 123 ٣٤٥ 12.5 Guntur".split(),
    *[
        " padded ",
        "Acme & Sons",
        "naïve",
        "İzmir",
        "ΟΔΟΣ",
        "कि",
        "𝐀𝐁𝐂",
        "ＴＥＡ",
        "...",
        "",
    ],
]


def generate_tables(seed=7):
    rng = Random(seed)
    objects = _generate_stored_objects(rng)
    uploads = [(rng.choice(BUSINESSES), _random_timestamp(rng)) for _ in range(40)]
    chunks = [_generate_chunk(rng, chunk_id, uploads) for chunk_id in range(120)]
    vectors = [_random_vector(rng) for _ in range(200)]
    notes = generate_texts(rng, 1500)
    return {
        "stored_objects": objects,
        "upload_messages": _generate_upload_messages(rng, objects),
        "work_messages": _generate_work_messages(rng, objects, uploads),
        "file_registry": _generate_file_registry(rng, objects, uploads[8:]),
        "status_updates": _generate_status_updates(rng, uploads[:30]),
        "raw_sales_rows": _generate_sales_rows(rng, uploads),
        "business_notes": [
            _generate_note(rng, doc_id, text) for doc_id, text in enumerate(notes)
        ],
        "pages": [
            {"page_id": page_id, "html": text}
            for page_id, text in enumerate(notes[:500])
        ],
        "tagged_chunks": chunks,
        "text_vectors": _generate_text_vectors(rng, chunks),
        "search_entries": [
            _generate_search_entry(rng, entry_id, vectors) for entry_id in range(300)
        ],
        "search_requests": [
            _generate_search_request(rng, request_id, vectors)
            for request_id in range(60)
        ],
        "word_lexicon": _build_lexicon(),
    }


def generate_texts(rng, count):
    def random_text(fragments, length):
        return "".join(
            rng.choice(fragments) + rng.choice(SEPARATORS) for _ in range(length)
        )

    fixed_texts = [
        None,
        "",
        " \n",
        "👍",
        "QUJD" * 5,
        "QUJD" * 4 + "QQ==",
        "x" * 101,
        "ac.pan ac.qty rs.usd",
    ]
    boundary_texts = [
        " ".join(f"w{n}" for n in range(size)) for size in (462, 463, 512, 513, 925)
    ]
    random_texts = (
        random_text(
            NUMBER_FRAGMENTS if i % 4 == 0 else TEXT_FRAGMENTS, rng.randrange(1, 14)
        )
        for i in range(count)
    )
    return [
        *fixed_texts,
        *boundary_texts,
        random_text(TEXT_FRAGMENTS, 1500),
        *random_texts,
    ]


def make_notification(key, size=100, time="2025-01-01T00:00:00Z", **overrides):
    return {
        "eventVersion": "2.1",
        "eventSource": "demo:store",
        "awsRegion": "zz-1",
        "eventTime": time,
        "eventName": "ObjectCreated:Put",
        "s3": {
            "bucket": {"name": "main", "arn": "arn:demo"},
            "object": {"key": key, "size": size, "eTag": "e", "sequencer": "s"},
        },
        **overrides,
    }


def make_work_message(key, time="2025-01-01T00:00:00Z", **overrides):
    region, tier, business_id, data_type, file_name = (key.split("/") + [""] * 4)[:5]
    return {
        "company": business_id,
        "event_time": time,
        "data_type": data_type,
        "business_region": region,
        "subscription": tier,
        "file_size": 100,
        "file_format": file_name.rpartition(".")[2],
        "s3_key": key,
        "bucket": "main",
        "status": "Received",
        **overrides,
    }


def _random_timestamp(rng):
    return make_timestamp(
        rng.choice([0, 30, 31, 59, 80, 86, 89]), rng.choice([0, 0.000001, 1, -1])
    )


def _maybe_null(rng, value, null_rate=0.1):
    return None if rng.random() < null_rate else value


def _random_nullable_list(rng, make_item, max_length):
    return _maybe_null(
        rng,
        [_maybe_null(rng, make_item()) for _ in range(rng.randrange(max_length + 1))],
    )


def _generate_sales_cells(rng):
    def random_cell(values, valid_count):
        if rng.random() < 0.03:
            return rng.choice(BLANK_VALUES)
        return rng.choice(values[:valid_count] if rng.random() < 0.6 else values)

    value_pools = [
        DATE_CELLS,
        TEXT_CELLS,
        TEXT_CELLS,
        *[NUMBER_CELLS] * 3,
        TEXT_CELLS,
        TEXT_CELLS,
    ]
    return [random_cell(values, 7) for values in value_pools]


def _generate_csv(rng, data_type):
    header = SALES_HEADER.split(",")
    if data_type != "sales":
        header = rng.choices(OTHER_HEADERS, k=8)
    column_order = rng.sample(range(8), 8) if rng.random() < 0.3 else list(range(8))
    header = [header[i] for i in column_order] + rng.choice(
        [[], [], ["Remark"], ["Price"]]
    )
    lines = [header[: rng.choice([6, 9, 9, 9, 9])]]
    for _ in range(rng.choice([0, 1, 3, 12])):
        cells = _generate_sales_cells(rng)
        line = ([cells[i] for i in column_order] + ["9", "extra"])[
            : rng.choice([5, 8, 8, 9, 10])
        ]
        lines.append(rng.choice([line] * 8 + [[], [""] * 8, header]))

    def format_cell(cell):
        needs_quotes = set(cell or "") & set(',"\n') or rng.random() < 0.1
        return (
            '"' + (cell or "").replace('"', '""') + '"' if needs_quotes else cell or ""
        )

    newline = rng.choice(["\n", "\r\n"])
    body = newline.join(",".join(map(format_cell, line)) for line in lines)
    return (
        rng.choice(["", "", "\ufeff", newline]) + body + rng.choice(["", newline])
    ).encode()


def _generate_text_file(rng):
    text = rng.choice(generate_texts(rng, 12)[1:])
    bom, encoding = rng.choice(
        [
            (b"", "utf-8"),
            (b"", "windows-1252"),
            (codecs.BOM_UTF8, "utf-8"),
            (codecs.BOM_UTF16_LE, "utf-16le"),
            (codecs.BOM_UTF16_BE, "utf-16be"),
        ]
    )
    corrupt_suffix = rng.choice(
        [b"", b"", b"\x81", b"\xd8\xd8", b"\xdc\xdcab", b"\xd8\xd8a", b"\xe2\x82"]
    )
    return (
        bom * rng.choice([1, 1, 2]) + text.encode(encoding, "replace") + corrupt_suffix
    )


def _generate_stored_objects(rng):
    keys = [
        "short/key.txt",
        "no-slash",
        "/",
        "a/b/c/sales/",
        "guntur/pro/acme/sales/2025/a.csv",
    ]
    keys += [
        "/".join(map(rng.choice, (REGIONS, TIERS, BUSINESSES, DATA_TYPES, FILE_NAMES)))
        for _ in range(220)
    ]
    objects = []
    for object_id, key in enumerate(keys + rng.choices(keys, k=120)):
        data_type = (key.lower().split("/") + [""] * 3)[3]
        content = (
            _generate_text_file(rng)
            if key.lower().endswith("txt")
            else _generate_csv(rng, data_type)
        )
        objects.append(
            {
                "object_id": object_id,
                "bucket_name": rng.choice(["main"] * 9 + ["other"]),
                "s3_key": key,
                "last_modified": make_timestamp(rng.randrange(2)),
                "size_bytes": rng.choice([100, 100, 0, 2**40]),
                "content": rng.choice(
                    [content] * 16 + [None, b"", b"\xff\x00", codecs.BOM_UTF8]
                ),
            }
        )
    return objects


def _generate_deliveries(rng, bodies):
    edge_cases = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "{'a': 1}",
        '{"a": NaN}',
        "{},{}",
    ]
    for body in rng.sample(bodies, 12):
        edge_cases += [body[:-1], f"{body} x", f"{body}]", f"[{body}]", f" \n{body}\t"]
        edge_cases.append('{"x": 1, "x": {"y": 1, "y": 2},' + body[1:])
    return [
        {
            "delivery_id": delivery_id,
            "message_id": _maybe_null(rng, f"m{rng.randrange(60)}"),
            "queue_name": rng.choice(["sales", "Sales"]),
            "received_at": _random_timestamp(rng),
            "body": body,
        }
        for delivery_id, body in enumerate(
            bodies + edge_cases + rng.choices(bodies, k=40)
        )
    ]


def _random_timestamp_string(rng, timestamp):
    iso = timestamp.isoformat()
    valid = [iso, iso[:-6], iso[:-6] + "Z", iso[:-6] + "-00:00"]
    variants = [iso[:16], iso[:-6] + "+05:30", iso[:-6] + "+0530", iso[:19] + ",5Z"]
    invalid = [
        "",
        "soon",
        iso[:10],
        "2025-02-30T00:00:00Z",
        "2025-01-01T25:00:00Z",
        1735689600,
    ]
    return rng.choice(valid * 12 + variants + invalid)


def _size(rng):
    return rng.choice(
        [100] * 40 + ["100", 0, -1, 10485760, 10485761, 2**63, 1.0, "1 KB", True, None]
    )


def _generate_upload_messages(rng, objects):
    def random_record():
        record = make_notification(
            rng.choice(objects)["s3_key"],
            _size(rng),
            _random_timestamp_string(rng, _random_timestamp(rng)),
        )
        record["s3"]["object"] |= rng.choice(
            [{}] * 20 + [{"versionId": "v1"}] * 9 + [{"eTag": 5}]
        )
        faults = [
            {"eventName": "ObjectRemoved:Delete"},
            {"awsRegion": None},
            {"s3": []},
            {"s3": ""},
        ]
        return rng.choice(
            [record] * 60 + [record | fault for fault in faults] + [None, 5, [record]]
        )

    def random_attribute():
        name = rng.choice(["password", "name", "Name", "origin", None])
        return {
            "attr_name": name,
            "attr_value": _maybe_null(rng, rng.choice(TEXT_FRAGMENTS)),
        }

    payloads = [
        {"Records": [random_record() for _ in range(rng.choice([1, 1, 2, 4]))]}
        for _ in range(260)
    ]
    payloads += [
        {"Records": []},
        {"records": [random_record()]},
        {"Records": make_notification("a/b/c/d/e")},
    ]
    return [
        delivery
        | {"message_attributes": _random_nullable_list(rng, random_attribute, 4)}
        for delivery in _generate_deliveries(
            rng, [json.dumps(payload) for payload in payloads]
        )
    ]


def _generate_work_messages(rng, objects, uploads):
    faults = [
        {"status": None},
        {"bucket": [], "company": {}},
        {"status": 7},
        {"subscription": True},
    ]
    bodies = []
    for i, stored_object in enumerate([*objects, {"s3_key": "a/b/c/sales/gone.csv"}]):
        business_id, timestamp = rng.choice(
            [rng.choice(uploads), ("acme", make_timestamp(2, i))]
        )
        overrides = {"company": business_id, "file_size": _size(rng)}
        overrides |= rng.choice([{}] * 30 + faults)
        bodies.append(
            json.dumps(
                make_work_message(
                    stored_object["s3_key"],
                    _random_timestamp_string(rng, timestamp),
                    **overrides,
                )
            )
        )
    return _generate_deliveries(rng, bodies)


def _generate_file_registry(rng, objects, uploads):
    now = 1743465600
    return [
        {
            "business_id": business_id,
            "upload_timestamp": timestamp,
            "data_type": rng.choice(DATA_TYPES),
            "business_region": rng.choice(REGIONS),
            "subscription_type": rng.choice(TIERS),
            "file_name": rng.choice(FILE_NAMES),
            "file_size": rng.choice([100, 7]),
            "file_format": rng.choice(["csv", "CSV", "txt", ""]),
            "s3_key": rng.choice([*objects[:12], {"s3_key": "gone"}])["s3_key"],
            "bucket_name": "main",
            "status": rng.choice(STATUSES[:4]),
            "ttl": rng.choice([None, None, now - 1, now, now + 1]),
        }
        for business_id, timestamp in sorted(set(uploads))
    ]


def _generate_status_updates(rng, uploads):
    updates = []
    for update_id in range(150):
        business_id, timestamp = (
            uploads[10] if update_id % 3 == 0 else rng.choice(uploads)
        )
        updates.append(
            {
                "update_id": update_id,
                "business_id": business_id,
                "upload_timestamp": timestamp,
                "new_status": rng.choice([*STATUSES, "routed", ""]),
                "updated_at": _random_timestamp(rng),
            }
        )
    return updates + rng.choices(updates, k=40)


def _generate_sales_rows(rng, uploads):
    columns = "sale_date category product price quantity total_sales customer_id payment_method"
    rows = []
    for business_id, timestamp in sorted(set(uploads)):
        upload = dict(
            business_id=business_id,
            upload_timestamp=timestamp,
            file_name=rng.choice("aAb"),
        )
        for row_no in rng.choice(
            [[1], [1, 2, 3], range(1, 140), [-64, -1, 0, 63, 64, 2**40]]
        ):
            rows.append(
                upload
                | {"row_no": row_no}
                | dict(zip(columns.split(), _generate_sales_cells(rng)))
            )
    return rows + rng.choices(rows, k=300)


def _generate_note(rng, doc_id, text):
    return {
        "doc_id": doc_id,
        "business_id": rng.choice(BUSINESSES),
        "business_region": rng.choice(REGIONS),
        "subscription_type": rng.choice(TIERS),
        "data_type": rng.choice(DATA_TYPES),
        "upload_timestamp": _random_timestamp(rng),
        "text": text,
    }


def _random_word(rng):
    return rng.choice([rng.choice(WORDS), f"word{rng.randrange(90)}"])


def _random_sentences(rng):
    return _random_nullable_list(
        rng, lambda: " ".join(rng.choices(WORDS, k=rng.randrange(6))), 3
    )


def _generate_chunk(rng, chunk_id, uploads):
    tags = ["NOUN", "noun", "PROPN", "NUM", "VERB", "PUNCT", "punct", None]
    labels = ["ORG", "PERSON", "GPE", "DATE", "MONEY", "CARDINAL", "EVENT", "org", None]

    def random_token():
        return {"word": _maybe_null(rng, _random_word(rng)), "pos": rng.choice(tags)}

    def random_entity():
        first, last = (_maybe_null(rng, rng.randrange(-1, 9)) for _ in range(2))
        text = _maybe_null(rng, _random_word(rng))
        return dict(
            text=text, label=rng.choice(labels), first_token=first, last_token=last
        )

    business_id, timestamp = rng.choice(uploads)
    return {
        "chunk_id": chunk_id,
        "business_id": business_id if chunk_id else "wordless",
        "upload_timestamp": timestamp,
        "batch_id": rng.randrange(1, 3),
        "sentences": _random_sentences(rng),
        "tokens": _random_nullable_list(rng, random_token, 90) if chunk_id else None,
        "entities": _random_nullable_list(rng, random_entity, 4),
        "reviewed_sentiment": rng.choice(["Positive", "Neutral", "negative", None]),
    }


def _random_vector(rng):
    valid = [rng.gauss(0, 1) for _ in range(64)]
    invalid = [None, [], valid[1:], [*valid, 1.0], [0.0] * 64, [0.0], [None]]
    invalid += [
        [*valid[1:], bad_value] for bad_value in (None, math.nan, math.inf, -math.inf)
    ]
    return rng.choice([valid] * 45 + invalid)


def _generate_text_vectors(rng, chunks):
    responses = []
    for response_id in range(250):
        text = " ".join(
            s for s in rng.choice(chunks)["sentences"] or [] if s is not None
        )
        responses.append(
            {
                "response_id": response_id,
                "text_hash": hashlib.sha256(text.encode()).hexdigest(),
                "embedded_at": make_timestamp(rng.randrange(2)),
                "embedding": _random_vector(rng),
            }
        )
    return responses + responses[:30]


def _generate_search_context(rng, null_rate):
    return {
        "business_region": _maybe_null(rng, rng.choice(REGIONS[:3]), null_rate),
        "data_type": _maybe_null(rng, rng.choice(DATA_TYPES[:4]), null_rate),
    }


def _generate_search_entry(rng, index, vectors):
    def random_score():
        return rng.choice(
            [0.5, 0.6, 0.7, 0.9, 0.1, -0.1, 0.2, None, math.nan, math.inf]
        )

    def random_ranked_keyword():
        return {
            "keyword": _maybe_null(rng, " ".join(rng.choices(WORDS[:9], k=2))),
            "score": random_score(),
        }

    sentiment = {
        "sentiment": rng.choice(["Positive", "Negative", "x", None]),
        "polarity": random_score(),
    }
    metadata = {
        "entities": _random_nullable_list(rng, lambda: rng.choice(WORDS[:5]), 3),
        "locations": _random_nullable_list(rng, lambda: rng.choice(REGIONS), 3),
        "ranked_keywords": _random_nullable_list(rng, random_ranked_keyword, 6),
    }
    return _generate_search_context(rng, 0.1) | {
        "entry_id": index * 7 % 300 - 5,
        "business_id": rng.choice(BUSINESSES),
        "subscription_type": _maybe_null(rng, rng.choice(TIERS)),
        "indexed_at": _random_timestamp(rng),
        "batch_id": 1,
        "sentences": _random_sentences(rng),
        "sentiment_analysis": _maybe_null(rng, sentiment),
        "indexed_metadata": _maybe_null(rng, metadata),
        "embedding": rng.choice(vectors) if index % 3 else [1.0, -2.0] * 32,
    }


def _generate_search_request(rng, request_id, vectors):
    return _generate_search_context(rng, 0.7) | {
        "request_id": request_id,
        "business_id": _maybe_null(rng, rng.choice([*BUSINESSES, "unknown"]), 0.5),
        "from_time": _maybe_null(rng, _random_timestamp(rng), 0.7),
        "to_time": _maybe_null(rng, _random_timestamp(rng), 0.7),
        "query_text": _maybe_null(
            rng, " ".join(rng.choices(WORDS, k=rng.randrange(5)))
        ),
        "min_score": rng.choice([None, 0.5, 0.7]),
        "embedding": rng.choice([*vectors[:20], [1.0, -2.0] * 32, [0.0] * 64]),
    }


def _build_lexicon():
    frequencies = dict.fromkeys(
        "invoice receive stock tea the ten abcd cab good".split(), 5
    )
    frequencies |= {"tee": 9, "bad": 0, "ca": 1, "εδος": 2}
    polarities = {"good": 0.5, "bad": -0.7, "fine": 0.2, "tea": 0.0, "οδος": -0.2}
    pieces = [
        *"abegirst015.,$",
        *(f"##{letter}" for letter in "aeiost0125"),
        "in",
        "##voice",
        "#",
    ]
    return [
        {
            "term": term,
            "frequency": frequencies.get(term),
            "is_stopword": term in ("the", "in"),
            "polarity": polarities.get(term),
            "is_piece": term in pieces,
        }
        for term in sorted({*frequencies, *polarities, *pieces})
    ]
