"""Test PII and secret detection. All addresses, numbers and credentials in this module are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from barforge.llm import queries
from barforge.llm.credentials import find_secrets, redact_secrets
from barforge.llm.personal_data import BootstrapConfig, find_personal_data
from tests.comparing import records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, extract_span_values

ACCESS = "AKIA" + "MADEUP00" * 2
TOKEN = "MadeUp/For+Tests0" * 2


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(float, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_FRAGMENTS = [
    *"..@@+ -()_%0é🙂\n",
    *"a,a@b.c,1.2,0255.1,256,+1 555,4242,4242 4242 4242,1.2.3.4".split(","),
]
SECRET_FRAGMENTS = [
    *"=: \"'é🙂\n",
    *"Token toKen api_key= PASSWD: abc AKIA ABCDEFGH12345 0123456789ab".split(),
]
LONG_REPETITIVE_TEXTS = [
    "1 " * 50_000,
    "a@b" + ".c" * 50_000,
    "1.2.3.4 a@b.c token=abcdef " * 3000,
    "9" * 400 + ".1.1.1",
]


@pytest.mark.parametrize(
    ("query", "rules", "fragments"),
    [
        (queries.personal_data_spans, PII_RULES, PII_FRAGMENTS),
        (queries.secret_spans, SECRET_RULES, SECRET_FRAGMENTS),
    ],
)
def test_rule_spans_match_reference_regexes(spark, tmp_path, query, rules, fragments):
    rng = random.Random(0)
    texts = (
        EDGE_CASE_TEXTS
        + LONG_REPETITIVE_TEXTS
        + ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)]
    )
    documents(spark, texts).selectExpr("*", "1 AS row", "2 AS spans").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual_rows = sorted(
        records(query(spark, str(tmp_path))), key=lambda row: row["doc_id"]
    )
    for row, text in zip(actual_rows, texts, strict=True):
        matches = [
            (kind, match)
            for kind, (pattern, _) in rules.items()
            for match in re.finditer(pattern, text or "")
        ]
        matches = sorted(
            (pair for pair in matches if rules[pair[0]][1](pair[1])),
            key=lambda pair: pair[1].start(),
        )
        expected_spans = [
            f"{kind}:{match.start()}:{match.end()}" for kind, match in matches
        ]
        assert [
            span for span in row["spans"].split(",") if span.partition(":")[0] in rules
        ] == expected_spans, text
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in rules] == [
            sum(match_kind == kind for match_kind, _ in matches) for kind in rules
        ]
    assert all(sum(row[f"n_{kind}"] for row in actual_rows) > 20 for kind in rules)


@pytest.mark.parametrize("scan", [find_personal_data, find_secrets])
def test_scan_handles_duplicate_rows_null_ids_and_empty_input(spark, scan):
    text = "a@example.com token=made-up"
    spans_df = scan(documents(spark, [text, text, text, None], [1, 1, None, None]))
    assert sorted((row.doc_id or 0, len(row.spans)) for row in spans_df.collect()) == [
        (0, 0),
        (0, 1),
        (1, 1),
        (1, 1),
    ]
    assert scan(documents(spark, [])).count() == 0


def test_pattern_bootstrapping_discovers_identifiers_iteratively(spark):
    local_numbers = [f"555 01{number}0 12" for number in range(4)]
    texts = [
        "Ring (555) 0199-77.",
        "We sold the 1234567.",
        *[f"Please call me: {number}." for number in local_numbers],
        *[f"Please call me: +1 202 555 01{number}." for number in range(10, 30)],
        *[f"Ring {number}." for number in local_numbers],
        *[
            f"The end of the line is the +1 202 555 01{number}."
            for number in range(30, 50)
        ],
    ]
    spans = extract_span_values(find_personal_data(documents(spark, texts)), texts)
    assert spans[:3] == [
        [("likely_phone", "(555) 0199-77")],
        [],
        [("likely_phone", local_numbers[0])],
    ]
    assert spans[6] == [("phone", "+1 202 555 0110")]
    one_round_spans = extract_span_values(
        find_personal_data(documents(spark, texts), settings=BootstrapConfig(rounds=1)),
        texts,
    )
    assert one_round_spans[:3] == [[], [], spans[2]]


def test_bootstrapping_learns_from_custom_seeds_but_not_duplicates(spark):
    texts = (
        [f"X{number}0000 is my passport" for number in range(4)]
        + ["mail ab123"]
        + ["mail a@example.com"] * 20
    )
    seeds = spark.createDataFrame(
        [(f"X{number}0000", "passport") for number in range(3)],
        "value string, kind string",
    )
    spans = extract_span_values(
        find_personal_data(documents(spark, texts), seeds), texts
    )
    assert spans[2:5] == [
        [("likely_passport", "X20000")],
        [("likely_passport", "X30000")],
        [],
    ]


def test_weak_matches_require_nearby_complementary_credential(spark):
    cases = {
        f"{ACCESS}\n{TOKEN}": [("access", ACCESS), ("linked_token", TOKEN)],
        f"{TOKEN}{' ' * 300}{ACCESS}": [("linked_token", TOKEN), ("access", ACCESS)],
        f"{TOKEN}{' ' * 301}{ACCESS}": [("access", ACCESS)],
        f"{ACCESS}\n \n{TOKEN}": [("access", ACCESS)],
        f"{TOKEN} at https://example.com/{TOKEN}": [],
        f"client_id={TOKEN}": [],
        "user: ann, host: example.com": [],
        "pwd=x1!": [],
        "Server=db.example;Uid=ann;Pwd=x1!;": [
            ("linked_endpoint", "Server=db.example"),
            ("linked_login", "Uid=ann"),
            ("linked_password", "Pwd=x1!"),
        ],
        "see postgres://ann:x1@db.example/main": [
            ("linked_endpoint", "postgres://ann:x1@db.example/main")
        ],
    }
    assert extract_span_values(
        find_secrets(documents(spark, cases)), list(cases)
    ) == list(cases.values())


def test_intervening_matches_do_not_count_toward_link_distance(spark):
    # The secret key, session token and access key ID are synthetic.
    key = TOKEN + "MadeUp"
    session = TOKEN * 30
    access = "ASIA" + "MADEUP00" * 2
    cases = {
        f"SecretAccessKey: {key}\nSessionToken: {session}\nId {access}": (
            "SecretAccessKey: [REDACTED]\nSession[REDACTED]\nId [REDACTED]"
        ),
        f"{access} {session} {session} {key}": " ".join(["[REDACTED]"] * 4),
        f"{key}{' ' * 150}{session}{' ' * 150}{access}": (" " * 150).join(
            ["[REDACTED]"] * 3
        ),
        f"{key}{' ' * 151}{session}{' ' * 150}{access}": f"{key}{' ' * 151}[REDACTED]{' ' * 150}[REDACTED]",
        f"{key}\n\n{session} {access}": f"{key}\n\n[REDACTED] [REDACTED]",
    }
    docs = documents(spark, cases)
    assert ("linked_token", key) in extract_span_values(
        find_secrets(docs), list(cases)
    )[0]
    assert [
        row.text for row in redact_secrets(docs).orderBy("doc_id").collect()
    ] == list(cases.values())


def test_redaction_replaces_only_secrets(spark):
    cases = {
        f'🙂 token = "{"ab12" * 10}" é {ACCESS} {TOKEN}': '🙂 [REDACTED]" é [REDACTED] [REDACTED]',
        f"{ACCESS}, then\n\nmore": "[REDACTED], then\n\nmore",
        "user: ann": "user: ann",
        "clean": "clean",
        "": "",
        None: None,
    }
    docs = documents(spark, [*cases] * 2, [None, *range(1, len(cases))] * 2).selectExpr(
        "*", "1 AS row", "2 AS spans"
    )
    redacted = redact_secrets(docs).orderBy("doc_id").collect()
    expected = [
        (doc_id or None, text, 1, 2) for doc_id, text in enumerate(cases.values())
    ]
    assert redacted[::2] == redacted[1::2] == expected
