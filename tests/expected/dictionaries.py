"""Word lists and scores for expected results, defined independently of the library's own.

The reference implementations and edge-case data use these copies, so an incorrect entry in the
library causes a test failure.
"""


def _build_alias_map(aliases_by_value):
    return {
        alias: value
        for value, aliases in aliases_by_value.items()
        for alias in aliases.split("|")
    }


CURRENCIES = _build_alias_map(
    {"₹": "rs|rupee|rupees|inr", "$": "dollar|dollars|usd|bucks"}
)

UNITS = _build_alias_map(
    {
        "pieces": "pcs",
        "units": "nos",
        "liters": "ltr",
        "kilograms": "kg",
        "grams": "gm|gms",
        "milliliters": "ml",
        "12 units": "dozen",
    }
)

# In order of precedence.
ABBREVIATIONS = dict(entry.strip().split(": ") for entry in """
        qty: quantity; mrp: maximum retail price; mfg: manufacturing; exp: expiry;
        gst: goods and services tax; amt: amount; dob: date of birth;
        upi: unified payments interface; sms: message; od: outstanding;
        emi: equated monthly installment; emis: equated monthly installment; cust: customer;
        customer: customer; txn: transaction; ref: reference; ac: account; account: account;
        crm: customer relationship management; acc: account; ifsc: indian financial system code;
        kyc: know your customer; pan: permanent account number; hno: house number; s/o: son of
    """.split(";"))

_ONES = "zero one two three four five six seven eight nine"
_TEENS = (
    "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen"
)
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety"
SMALL_WORDS = {
    word: value for value, word in enumerate(f"{_ONES} {_TEENS}".split())
} | {word: 10 * tens for tens, word in enumerate(_TENS.split(), 2)}

MULTIPLIER_ZEROS = _build_alias_map(
    {
        2: "hundred",
        3: "thousand",
        5: "lakh|lakhs|lac|lacs",
        6: "million",
        7: "crore|crores",
        9: "billion",
    }
)

SENSITIVE_KEYS = """
    username password Authorization authorization api_key X-API-KEY email first_name firstname name
    full_name fullname last_name lastname phone_number gift_card_number giftcard_number
    credit_card_number creditcard
""".split()

HEADER_TO_FIELD = {
    "inventory": _build_alias_map(
        {
            "product_id": "product_id|sku|product id|stock item",
            "stock_level": "stock_level|stock|quantity|available stock|qty",
            "reorder_threshold": "reorder_threshold|minimum stock|restock level",
            "last_updated": "last_updated|date updated|last modified",
            "supplier": "supplier|supplier name|vendor",
        }
    ),
    "marketing": _build_alias_map(
        {
            "campaign_id": "campaign_id|campaign|ad id",
            "ad_spend": "ad_spend|budget|total spend",
            "clicks": "clicks|ad clicks|impressions",
            "conversion_rate": "conversion_rate|conversion|conversions|lead to sale rate",
        }
    ),
}

ENTITY_SCORES = _build_alias_map(
    {
        ("entities", 0.9): "ORG|PERSON|PRODUCT",
        ("locations", 0.85): "GPE",
        ("dates", 0.8): "DATE",
        ("numbers", 0.7): "MONEY",
        ("numbers", 0.6): "CARDINAL",
    }
)
TAG_SCORES = {
    "PROPN": ("keywords", 0.7),
    "NOUN": ("keywords", 0.6),
    "NUM": ("numbers", 0.5),
}
