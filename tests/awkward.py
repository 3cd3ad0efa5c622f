"""Generate the edge-case archive. All data, including PII and corrupt records, is synthetic.

Values are sampled from short lists so that duplicates, ties and shared keys are frequent. The data
is skewed: one account has about a third of the transactions.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from random import Random

from backflow.entities import MERCHANTS, TRANSACTIONS, USERS
from tests.support import at, merchant, make_reversal, make_transaction, user

# Load time offsets in hours: some minutes apart, some exactly a week apart, two exactly on a cutoff.
LOAD_HOURS = [
    -700,
    -30.25,
    0,
    0.5,
    1,
    23.9999999,
    168,
    168.0000003,
    200,
    336,
    400,
    576,
    600.123456789,
]
USER_IDS = [*(f"U{n}" for n in range(40)), "M1", "", " U1", "u1", "Ü:1"]
MERCHANT_IDS = [*(f"M{n}" for n in range(14)), "U1", "", "m1", "😀", "Ｍ"]
AMOUNTS = [
    *["10.00", "10", "10.01", "25.5", "999.99", "1000", "1000.01", "5000.005", "7200"]
    * 4,
    *["$1,234.50", "-50.00", "(3.10)", "12,50 ", "S/. 100", "1.005", ".5", "5."],
    *["1.5E+3", "１2.5"],
    *[
        "9999999999999999.99",
        "9999999999999999.995",
        "0.004",
        "0",
        "N/A",
        "1.2.3",
        ".",
        "",
        None,
    ],
]
TYPES = ["pago", "pago", "PAGO ", "reversa", " Reversa", "retiro", None]
BAD_DATES = [
    "5/1/2025",
    "31/02/2025",
    " 2025-01-01",
    "2025-01-01\n",
    "2025-01-01 10:00",
    "",
    None,
]
# Valid dates that some converters cannot handle: mistyped years, placeholders and a day in the
# Julian-to-Gregorian calendar gap.
EXTREME_DATES = ["0001-01-01", "05/01/0025", "10/10/1582", "9999-12-31"]
# File names that Spark would skip, misread or fail on, or that no file system accepts.
UNUSUAL_FILE_NAMES = [
    *(
        "_b.csv",
        ".c.csv",
        "_late/d.csv",
        "tx_2025-02-02T06:00:00.csv",
        "e[1]*.csv",
        "plain.csv/f",
    ),
    *("text.csv.gz", "g._COPYING_", "../h.csv", "i//j/", "long" * 80),
]
COUNTRIES = ["PE", "Perú", " peru ", "MÉXICO", "Colombia", "br", "Peru\u0301", "", None]
EVENT_DETAILS = [
    '{"flow_progress":{"status":"RUNNING","metrics":{"num_output_rows":95}}}',
    '{ "flow_progress" : {\n "data_quality": {"dropped_records": "5"}, "status": "COMPLETED"} }',
    '{"flow_progress":{"metrics":{"num_output_rows":"5000000000"},"data_quality":{}}}',
    '{"flow_progress":{"status":"FAILED","metrics":{"num_output_rows":1.5}}}',
    '{"flow_progress":{"status":"failed","metrics":{"num_output_rows":99999999999999999999}}}',
    '{"flow_progress":{"status":"","metrics":7,"data_quality":{"dropped_records":0}}}',
    '{"flow_progress":{"status":3,"metrics":{"num_output_rows":"n/a"}}}',
    '{"flow_progress":{"status":null,"metrics":{"num_output_rows":0}}}',
    '{"flow_progress":{"status":"RUNNING","metrics":{"num_output_rows":12}}',
    '{"flow_progress":{"status":"RUNNING"}} and more',
    "{'flow_progress':{'status':'RUNNING'}}",
    '[{"flow_progress":{"status":"RUNNING"}}]',
    '{"Flow_Progress":{"status":"RUNNING"}}',
    '{"update_progress":{"state":"FAILED"}}',
    '{"update_progress":{"state":"COMPLETED"},"flow_progress":"none"}',
    "null",
    "",
    None,
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate records for every table in the archive, keyed by table name."""
    draw = Random(seed)
    return {
        "raw_transactions": _with_duplicates(draw, _transactions(draw)),
        "raw_merchants": _with_duplicates(
            draw, [_random_merchant(draw) for _ in range(70)]
        ),
        "raw_users": _with_duplicates(draw, [_random_user(draw) for _ in range(90)]),
        "user_extracts": _random_user_extracts(draw),
        "flow_event_log": [_random_event(draw, index) for index in range(300)],
        "landing_files": _random_landing_files(draw),
        "source_manifest": _make_manifest(),
        "fraud_cases": [_random_fraud_case(draw, case_id) for case_id in range(150)],
        "role_members": [
            {"principal_name": principal, "role_name": role}
            for principal, roles in {
                "both": ["riesgo", "ingenieria"],
                "analyst": ["riesgo", "auditoria"],
                "auditor": ["auditoria"],
                "near_miss": ["Ingenieria", "riesgo "],
            }.items()
            for role in roles
        ],
    }


def _with_duplicates(draw: Random, rows: list[dict]) -> list[dict]:
    rows = rows + draw.choices(rows, k=len(rows) // 10)
    draw.shuffle(rows)
    return rows


def _random_date(draw: Random, base_date: date, offsets: list[int]) -> str | None:
    if draw.random() < 0.06:
        return draw.choice(BAD_DATES)
    return (base_date + timedelta(draw.choice(offsets))).strftime(
        draw.choice(["%d/%m/%Y", "%Y-%m-%d"])
    )


def _random_transaction(draw: Random) -> dict:
    is_hot_key = draw.random() < 1 / 3
    day_offsets = [*range(6), *range(6), -1, -24, -30, -31, 12, 29, 30, -900, 6000]
    return make_transaction(
        draw.choice([f"T{draw.randrange(1800)}"] * 20 + ["T0", " ", None]),
        draw.choice(LOAD_HOURS),
        user_id="U1" if is_hot_key else draw.choice([*USER_IDS, None]),
        merchant_id=(
            "M1" if is_hot_key else draw.choice([*MERCHANT_IDS, "unknown", None])
        ),
        channel=draw.choice(
            ["web", "web", " APP ", "app", "Pos", "atm", "\tweb", "", None]
        ),
        transaction_type=draw.choice(TYPES),
        amount=draw.choice(AMOUNTS),
        currency=draw.choice(["PEN", "PEN", " pen", "USD", "brl", None]),
        transaction_date=_random_date(draw, date(2024, 12, 30), day_offsets),
        status=draw.choice(
            ["aprobado", "aprobado", "Aprobado ", "rechazado", "anulado", None]
        ),
        reference_id=draw.choice(
            [None, None, f"T{draw.randrange(1800)}", f"T{draw.randrange(9)}"]
        ),
    )


def _transactions(draw: Random) -> list[dict]:
    chain = [
        make_reversal(
            f"C{n}", f"C{n - 1}", user_id=f"U{n // 6}", merchant_id=f"R{(n + 3) // 6}"
        )
        for n in range(70)
    ]
    cycles = [
        make_reversal("L1", "L2"),
        make_reversal("L2", "L1"),
        make_reversal("L3", "L2"),
        make_reversal("L4", "L4"),
    ]
    sentinel_rows = [make_transaction("SIN_REFERENCIA")]
    date_outliers = [
        row for hour in (0, 400, 576) for row in _make_extreme_date_transactions(hour)
    ]
    return [
        *(_random_transaction(draw) for _ in range(2000)),
        *chain,
        *cycles,
        *sentinel_rows,
        *date_outliers,
    ]


def _make_extreme_date_transactions(hour: int) -> list[dict]:
    factory = make_reversal if hour else make_transaction
    return [
        factory(f"F{hour} {day}", hour=hour, transaction_date=day)
        for day in EXTREME_DATES
    ]


def _random_merchant(draw: Random) -> dict:
    return merchant(
        draw.choice([*MERCHANT_IDS, "M1", "M1", "idle", None]),
        draw.choice(LOAD_HOURS),
        merchant_name=draw.choice([*["Shop"] * 8, ' "A", B\nC ', "", None]),
        category=draw.choice(["Retail", "retail ", "retail", "FOOD", None]),
        country=draw.choice(COUNTRIES),
        affiliation_date=_random_date(draw, date(2024, 3, 31), [0, 0, 1]),
        status=draw.choice(["activo", "ACTIVO", "Suspendido ", None]),
        risk_level=draw.choice(["bajo", " Alto", "medio", None]),
    )


def _random_user(draw: Random) -> dict:
    return user(
        draw.choice([*USER_IDS, None]),
        draw.choice(LOAD_HOURS),
        full_name=draw.choice([" Test Person ", "Test, Ñ", None]),
        document_id=draw.choice([f"{draw.randrange(40):03d}", "000", " 0", None]),
        email=draw.choice([f"{draw.randrange(90)}É@Example.com "] * 6 + [" ", None]),
        phone=draw.choice([f"{draw.randrange(40):03d}", "", None]),
        country=draw.choice(COUNTRIES),
        segment=draw.choice(["ESTÁNDAR", "estándar", "premium", None]),
        registration_date=_random_date(draw, date(2024, 2, 28), [0, 1, 2]),
    )


def _random_user_extracts(draw: Random) -> list[dict]:
    def make_extract(month: int) -> list[dict]:
        return [
            user(
                draw.choice([*USER_IDS[:20], None]),
                email=draw.choice(
                    ["a@example.com", " A@example.com", "a@example.com", None]
                ),
                segment=draw.choice(["premium", "Premium", "premium", None]),
                extract_date=date(2024, month, 28),
            )
            for _ in range(40)
        ]

    invalid_extract = [user(None, extract_date=date(2024, 2, 28))]
    return [
        *make_extract(1),
        *invalid_extract,
        *make_extract(3),
        *make_extract(4),
        *make_extract(7),
    ]


def _random_fraud_case(draw: Random, case_id: int) -> dict:
    return {
        "case_id": case_id,
        "merchant_id": draw.choice([*MERCHANT_IDS, "idle", None]),
        "fecha": draw.choice([*(date(2025, 1, day) for day in range(1, 7)), None]),
        "verdict": draw.choice(
            ["confirmado", " CONFIRMADO", "\tconfirmado", "descartado", None]
        ),
    }


def _random_event(draw: Random, index: int) -> dict:
    flows = [
        "bronze_a",
        "x.silver_gold_b",
        "gold1",
        "gold",
        "Bronze_a",
        "risk_kpis",
        None,
    ]
    origin = {
        "flow_name": draw.choice(flows),
        "pipeline_name": draw.choice(["daily", None]),
        "update_id": draw.choice(
            ["hot"] * 8 + [f"run{draw.randrange(30)}"] * 8 + [None]
        ),
    }
    return {
        "id": f"event{index}",
        "sequence": index // 2,
        "origin": draw.choice([origin] * 9 + [None]),
        "timestamp": at(draw.choice(LOAD_HOURS[2:7])),
        "message": draw.choice(["done", "Done", "", None]),
        "level": draw.choice(["INFO", "info", "ERROR", None]),
        "maturity_level": draw.choice(["STABLE", None]),
        "error": draw.choice(
            ["lost\n  at a", "lost \r\n  at b", "full", "", *[None] * 8]
        ),
        "details": draw.choice(EVENT_DETAILS),
        "event_type": draw.choice(
            ["flow_progress"] * 3 + ["FLOW_PROGRESS", "update_progress"]
        ),
    }


def _to_delimited_text(
    rows: list[dict], columns: list[str], delimiter: str, line_sep: str = "\n"
) -> str:
    def format_field(value: str | None) -> str:
        text = (value or "").replace("\n", " ")
        return f'"{text}"' if delimiter in text else text

    lines = [
        columns,
        *([format_field(row.get(name, "x")) for name in columns] for row in rows),
    ]
    return "".join(delimiter.join(line) + line_sep for line in lines)


def _random_landing_files(draw: Random) -> list[dict]:
    def make_rows(factory, count=40) -> list[dict]:
        return [factory(draw) for _ in range(count)]

    def make_json_records(factory, entity) -> list[dict]:
        return [
            {name: row[name] for name in entity.columns}
            for row in make_rows(factory, 8)
        ]

    txn_columns = TRANSACTIONS.columns
    user_columns = USERS.columns
    header = ",".join(txn_columns)
    reordered_csv = _to_delimited_text(
        make_rows(_random_transaction), txn_columns[::-1], ","
    )
    quoted_line = '"","U,1",M1,a\\b, pago ,"1""0",PEN,,,,surplus'
    wallet_records = make_json_records(_random_transaction, TRANSACTIONS)
    late_merchant = {
        "merchant_id": "unknown",
        "merchant_name": "Late",
        "verified": True,
    }
    files = {
        "transactions/plain.csv": (
            0,
            _to_delimited_text(make_rows(_random_transaction), txn_columns, ","),
        ),
        "transactions/with space+plus%20ñ.csv": (0, reordered_csv),
        "transactions/empty.csv": (30, ""),
        "transactions/header_only.csv": (50.1234567, "transaction_id,never_filled"),
        "transactions/nested/day=1/bom.csv": (
            75,
            "\ufeff"
            + _to_delimited_text(
                make_rows(_random_transaction),
                [*txn_columns[:-1], "terminal_id"],
                ",",
                "\r\n",
            ),
        ),
        "transactions/ragged.csv": (
            80,
            f"{header}\n\n  \nN1,U1\n{header}\n{quoted_line}\n,\nN2",
        ),
        "transactions/far_dates.csv": (
            80,
            _to_delimited_text(_make_extreme_date_transactions(880), txn_columns, ","),
        ),
        **{
            f"transactions/{name}": (
                75,
                _to_delimited_text([make_transaction(name)], txn_columns, ","),
            )
            for name in UNUSUAL_FILE_NAMES
        },
        "transactions/header_again.csv": (75, "transaction_id,never_filled"),
        "transactions_test/ignored.csv": (0, f"{header}\nN3,U1\n"),
        "users/first.txt": (
            0,
            _to_delimited_text(make_rows(_random_user, 8), user_columns[:-1], "|"),
        ),
        "users/empty.txt": (20, ""),
        "users/wider.txt": (
            60,
            _to_delimited_text(
                make_rows(_random_user, 8), ["language", *user_columns[::-1]], "|"
            ),
        ),
        "users/odd_names.txt": (
            80,
            "user_id|EMAIL|email|a.b `c`|source_file\n007|up|low|1|mine\n",
        ),
        "merchants/array.json": (
            0,
            json.dumps(make_json_records(_random_merchant, MERCHANTS), indent=2),
        ),
        "merchants/cut_off.json": (
            10,
            '[{"merchant_id": "M90", "merchant_name": "A"}, {"mer',
        ),
        "merchants/blank.json": (10, " \n"),
        "merchants/no_objects.json": (10, "[]"),
        "merchants/not_objects.json": (20, '[{"merchant_id": "M91", "lost": 1}, null]'),
        "merchants/two_documents.json": (
            20,
            '{"merchant_id": "M92"}\n{"merchant_id": "M93"}',
        ),
        "merchants/numbers.json": (
            20,
            '[{"merchant_id": "M94", "verified": [12345678.90,1.10]}]',
        ),
        "merchants/single.json": (80, "\n " + json.dumps(late_merchant)),
        "wallet/lines.jsonl": (0, "\r\n".join(map(json.dumps, wallet_records))),
        "wallet/numbers.jsonl": (
            0,
            '{"amount":[12345678.90, 1.10,[1e2]]}\n{"amount":1,2.50:3}',
        ),
        "wallet/odd.jsonl": (
            70,
            '{"transaction_id":"W1","amount":12345678.90,"app_build":120,"always_null":null}\n\n'
            '{"status":":1.50,\\"a\\":2.0","amount": 1E3,"channel":{"a":[1,"b"],"c":0.10}}\n'
            '{}\n{"transaction_id":"W2"\n[{"transaction_id":"W3"}]\n{"user_id":"W4"} x\nnull\n7',
        ),
        "terminals/narrow.csv": (0, "A;B\nC;D;surplus\nE\n"),
        "terminals/narrow_again.csv": (0, "A;B\nC;D;surplus\nE\n"),
        "terminals/full.csv": (
            0,
            _to_delimited_text(
                make_rows(_random_transaction), txn_columns, ";"
            ).partition("\n")[2],
        ),
        "terminals/wide.csv": (70, '\ufeffF;"G;H";;I\r\n'),
    }
    return [
        {
            "file_path": f"landing/{path}",
            "landed_at": at(800 + hour),
            "content": content,
        }
        for path, (hour, content) in files.items()
    ]


def _make_manifest() -> list[dict]:
    entries = [
        ("transactions", "transactions", {"file_format": "CSV"}),
        ("users", "users_old", {"file_format": "xml"}),
        ("users", "users", {"file_format": "text"}),
        ("merchants", "merchants", {"file_format": "json", "multiline": True}),
        ("wallet", "wallet", {"file_format": "json"}),
        ("terminals", "terminals", {"delimiter": ";", "header": False}),
        ("silent", "silent", {}),
        ("transactions", "transactions_test", {"active": None}),
    ]
    return [
        {
            "entry_no": n,
            "source_name": name,
            "source_path": f"landing/{folder}/",
            "active": True,
        }
        | options
        for n, (name, folder, options) in enumerate(entries)
    ][::-1]
