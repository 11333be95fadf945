"""Default lookup tables, used when a run does not provide its own."""

# Stock codes that represent postage, fees and manual entries.
SERVICE_CODES = (
    ("AMAZONFEE", "marketplace fee"),
    ("B", "bad debt"),
    ("BANK CHARGES", "bank fee"),
    ("C2", "carriage"),
    ("CRUK", "charity commission"),
    ("D", "discount"),
    ("DOT", "web shop postage"),
    ("M", "manual entry"),
    ("POST", "postage"),
    ("S", "sample"),
)

# Country names as spelled on invoices, mapped to report slicer codes: ISO 3166 alpha-2 or a common abbreviation.
COUNTRY_CODES = (
    ("Australia", "AU"),
    ("Austria", "AT"),
    ("Bahrain", "BH"),
    ("Belgium", "BE"),
    ("Brazil", "BR"),
    ("Canada", "CA"),
    ("Channel Islands", "CHI"),
    ("Cyprus", "CY"),
    ("Czech Republic", "CZ"),
    ("Denmark", "DK"),
    ("EIRE", "IE"),
    ("European Community", "EU"),
    ("Finland", "FI"),
    ("France", "FR"),
    ("Germany", "DE"),
    ("Greece", "GR"),
    ("Hong Kong", "HK"),
    ("Iceland", "IS"),
    ("Israel", "IL"),
    ("Italy", "IT"),
    ("Japan", "JP"),
    ("Lebanon", "LB"),
    ("Lithuania", "LT"),
    ("Malta", "MT"),
    ("Netherlands", "NL"),
    ("Norway", "NO"),
    ("Poland", "PL"),
    ("Portugal", "PT"),
    ("RSA", "ZA"),
    ("Saudi Arabia", "SA"),
    ("Singapore", "SG"),
    ("Spain", "ES"),
    ("Sweden", "SE"),
    ("Switzerland", "CH"),
    ("USA", "US"),
    ("United Arab Emirates", "AE"),
    ("United Kingdom", "UK"),
    ("Unknown", "UNK"),
    ("Unspecified", "UNS"),
)

# Report sort order, description and recommended marketing action for each segment.
SEGMENT_CATALOG = (
    (
        "Champions",
        1,
        "In the top two fifths for both recency and orders.",
        "Thank them and ask for introductions.",
    ),
    (
        "Loyal Customers",
        2,
        "Many orders, though not the very latest.",
        "Offer account terms or a standing order.",
    ),
    (
        "Potential Loyalists",
        3,
        "A fresh order on top of a short history.",
        "Suggest goods that fit their baskets.",
    ),
    (
        "New Customers",
        4,
        "Among the latest buyers, with the fewest orders.",
        "Welcome them and check on delivery.",
    ),
    (
        "Promising",
        5,
        "Few orders, the last not long ago.",
        "Make the next order easy to place.",
    ),
    (
        "Need Attention",
        6,
        "In the middle for both recency and orders.",
        "Send an offer with an end date.",
    ),
    (
        "About to Sleep",
        7,
        "Few orders, and the last is fading.",
        "Remind them of what they chose.",
    ),
    (
        "At Risk",
        8,
        "A solid history followed by a long silence.",
        "Ask why they stopped.",
    ),
    (
        "Can't Lose Them",
        9,
        "Top fifth for orders, yet silent for long.",
        "Have an account manager get in touch.",
    ),
    (
        "Hibernating",
        10,
        "Light buyers who have been away a while.",
        "Keep them on the catalogue list.",
    ),
    (
        "Lost",
        11,
        "Light buyers who have been away longest.",
        "Write once more, then rest the account.",
    ),
    (
        "Unknown",
        12,
        "Guests, and accounts with returns only.",
        "Report their totals; they cannot be mailed.",
    ),
)
