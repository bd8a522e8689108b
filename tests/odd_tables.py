"""Extend the sample tables with edge-case rows. All added rows are synthetic test data."""

from __future__ import annotations

import json
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "#hash",
    "null",
    "007",
    "Ünï 漢字 🚗",
    "￮",
    "tab\there",
]
INVALID_DATES = [
    "2025-02-30",
    "2025-3-1",
    "2025-03",
    " 2025-03-01",
    "2025-03-01 ",
    "2025-03-01T00:00",
    "20250301",
    "",
]


def event(**overrides):
    """Build a JSON message payload from valid defaults and the given field overrides."""
    defaults = {
        "event_id": "e1",
        "vehicle_id": "v1",
        "event_type": "speeding",
        "speed_mph": 81.5,
        "event_timestamp": "2025-11-03T10:15:00+00:00",
    }
    return json.dumps(defaults | overrides).encode()


def write_edge_case_tables(source_dir, target_dir):
    for name, build_edge_cases in _EDGE_CASE_BUILDERS.items():
        sample = pq.read_table(source_dir / f"{name}.parquet")
        rows = sample.to_pylist()
        most_complete_row = max(
            rows, key=lambda row: sum(value is not None for value in row.values())
        )
        edge_cases = pa.Table.from_pylist(
            build_edge_cases(most_complete_row), sample.schema
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), target_dir / f"{name}.parquet"
        )


def _beneficiaries(row):
    return [
        *(
            row | {"bene_id": f"born {text}", "dob": text, "dod": text}
            for text in INVALID_DATES
        ),
        *(row | {"bene_id": text, "county_code": text} for text in EDGE_CASE_STRINGS),
        *(
            row | {"state_code": code}
            for code in ("0", "55", "054", "", "-1", "99999999999")
        ),
        row | {"dob": "2027-06-01", "chronic_diabetes": None},
        row | {"dob": "1900-01-01", "chronic_diabetes": 1},
        {},
        {},
    ]


def _claims(row):
    return [
        *(
            row | {"claim_start_dt": text, "discharge_dt": text}
            for text in INVALID_DATES
        ),
        *(
            row | {"provider_id": text, "bene_id": text, "diagnosis_code_1": text}
            for text in EDGE_CASE_STRINGS
        ),
        *(
            row | {"provider_id": "tie", "insc_claim_amt_reimbursed": amount}
            for amount in (1.0, 1.01)
        ),
        *(
            row | {"provider_id": "refunds", "insc_claim_amt_reimbursed": amount}
            for amount in (-1.25, -1.25)
        ),
        row
        | {
            "provider_id": "unpaid",
            "insc_claim_amt_reimbursed": None,
            "claim_start_dt": "1999-12-31",
        },
        row | {"claim_id": None, "bene_id": None, "procedure_code_1": "cr\rlf\r\n"},
        *[row] * 200,
        {},
    ]


def _labels(_):
    labels = [
        ("tie", "No"),
        ("tie", "Yes"),
        ("refunds", "yes"),
        ("unpaid", "No"),
        (None, "Yes"),
        ("", "Yes"),
    ]
    labels += [(text, text) for text in EDGE_CASE_STRINGS] + [
        ("a,b", "￮"),
        ("a,b", "🚗"),
        (None, None),
    ]
    return [
        {"provider_id": provider_id, "potential_fraud": label}
        for provider_id, label in labels
    ]


def _policy_years(row):
    return [
        *(row | {"policy_year": year} for year in (1999, 2000, 2020, 2021, None)),
        *(
            row | {"alarm_credit": 77, "freq": count, "bc_claim": 10.0}
            for count in (1, -1)
        ),
        row | {"alarm_credit": None, "fire5": None, "freq": 3, "bc_claim": None},
        row | {"entity_code": 0, "premium": None, "freq": None},
        row | {"policy_num": None},
        {},
    ]


def _auto_claims(row):
    return [
        *(
            row
            | {"incident_severity": text, "auto_model": text, "incident_location": text}
            for text in EDGE_CASE_STRINGS
        ),
        *(
            row | {"collision_type": text, "policy_state": text, "_c39": text}
            for text in ("?", " ?", "??")
        ),
        row
        | {
            "policy_state": "none paid",
            "total_claim_amount": None,
            "fraud_reported": None,
        },
        *[row | {"total_claim_amount": 2**31 - 1}] * 3,
        row | {"auto_make": "Twin", "auto_model": "A B"},
        row | {"auto_make": "Twin A", "auto_model": "B"},
        {},
    ]


def _vehicles(row):
    return [
        row,
        row | {"auto_make": "Twin", "auto_model": "A B"},
        row | {"auto_make": None},
        {},
    ]


def _messages(row):
    timestamps = [
        "2025-11-03T23:59:59.999-05:30",
        "2025-11-03T10:15:00Z",
        "2025-11-03T10:15:00",
        "2025-02-30T10:15:00Z",
    ]
    payloads = [
        *(
            None,
            b"",
            b" ",
            b"null",
            b"[]",
            b"[" + event() + b"]",
            b"{}",
            b"7",
            b'"text"',
            b"\xff\xfe",
        ),
        *(
            event()[:-1],
            event()[:40],
            event() + b"}",
            event() + b" trailing",
            event() + event(),
        ),
        event(vehicle_id="?").replace(b"?", b"\xc3"),
        b"\n " + event() + b" \n",
        *(
            event(speed_mph=speed)
            for speed in ("48.5", "NaN", "", None, True, [1], {"mph": 1}, 50, -3, 1e3)
        ),
        *(event(event_id=value) for value in (None, "", 7, True, [1, 2], {"a": 1})),
        *(event(event_type=text) for text in EDGE_CASE_STRINGS),
        *(
            event(event_timestamp=text)
            for text in [*timestamps, "1969-12-31T23:30:00+00:00"]
        ),
        event(speed_mph="fast", vehicle_id=None),
        event(
            extra={"speed_mph": "x"}, complete=False, rejected="no", Event_Id="other"
        ),
        *[event()] * 3,
    ]
    return [
        row | {"kafka_partition": 99, "kafka_offset": index**3, "kafka_value": payload}
        for index, payload in enumerate(payloads)
    ]


def _product_lines(row):
    days = [
        date.fromisoformat(day)
        for day in (
            "2024-01-01",
            "2024-05-01",
            "2024-09-02",
            "2025-01-15",
            "2025-05-01",
        )
    ]
    price_histories = {
        "price hidden then changed": [10.0, None, 12.0, 12.0, None],
        "price never known at first": [None, 10.0, 12.0, None, 13.0],
        "price hidden then back": [10.0, None, 10.0, 11.0, 10.0],
    }
    lines = [
        *(
            row | {"product_id": product_id, "extract_date": day, "unit_price": price}
            for product_id, history in price_histories.items()
            for day, price in zip(days, history)
        ),
        *(row | {"product_id": "returns", "extract_date": day} for day in days[1::2]),
        *(
            row
            | {
                "product_id": "listed often",
                "extract_date": days[0],
                "unit_price": float(n),
            }
            for n in range(50)
        ),
        *(
            row
            | {
                "product_id": f"named {text}",
                "product_name": text,
                "extract_date": date(2025, 9, 1),
            }
            for text in EDGE_CASE_STRINGS
        ),
    ]
    return [line | {"line_id": 10**9 + index} for index, line in enumerate(lines)]


def _transactions(row):
    product_ids = [
        "price hidden then changed",
        "price never known at first",
        "price hidden then back",
        "returns",
        None,
    ]
    days = [
        date(1999, 12, 31),
        date(2000, 1, 1),
        date(2024, 5, 1),
        date(2024, 9, 1),
        date(2024, 9, 2),
        None,
    ]
    sale = row | {"product_id": "listed often", "transaction_date": date(2024, 2, 1)}
    return [
        *(
            row | {"product_id": product_id, "transaction_date": day}
            for product_id in product_ids
            for day in days
        ),
        *(sale | {"discount": discount} for discount in (None, 0.125, 150.0)),
        sale | {"transaction_id": None, "customer_id": None, "store_id": None},
        *[sale | {"customer_id": "twice", "store_id": "moved"}] * 300,
        {},
    ]


def _file_lines(_):
    customer_lines = [
        "id,first,last,gender,born,city,joined",
        *(f"dated,A,B,F,{text},Town,2020-01-01" for text in INVALID_DATES),
        'quoted,"Ann, ""Annie""",Lée,F,2030-01-01," North, East ",2026-01-02',
        *(
            "",
            "   ",
            ",,,,,,",
            ",,",
            "short,A",
            "long,A,B,F,1990-01-01,Town,2020-01-01,",
            ",A,B,F,,Town,",
        ),
        *(
            "twice,A,B,F,1990-01-01,Town,2020-01-01",
            "twice,A,B,F,1990-01-01,Town,",
            "twice,A,B,F,,City,",
        ),
        'blank,"",,,,,',
        "id,first,last,gender,born,city,joined",
    ]
    files = {
        "Customers odd+100%.csv": customer_lines,
        "Customers_blank_header.csv": ["", "first,A,B,F,,Town,"],
        "customers_lower_case.csv": customer_lines[:2],
        "Customers.csv.bak": customer_lines[:2],
        "Stores_odd.csv": [
            "id,name,city,region",
            "moved,Shop,A,North",
            "moved,Shop,B,North",
            "moved,Shop,C,",
            ",,,",
        ],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def _crm_versions(row):
    def make_modstamp(day):
        return {"system_modstamp": f"{day}T06:00:00.000+0000"}

    def make_versions(record_id, *states):
        return [
            won_deal
            | make_modstamp(day)
            | {"record_id": record_id, "run_no": run_no, "is_deleted": is_deleted}
            for run_no, day, is_deleted in states
        ]

    deal = (
        row | make_modstamp("2024-01-01") | {"object_name": "Opportunity", "run_no": 1}
    )
    won_deal = deal | {"stage_name": "Closed Won", "is_deleted": False}
    timestamps = [
        "2025-01-31T23:30:00.000-0200",
        "2025-02-01T00:30:00.000+0530",
        "2025-02-30T00:00:00.000+0000",
        "",
        None,
    ]
    return [
        *(
            won_deal | {"record_id": f"closed {text}", "close_date": text}
            for text in INVALID_DATES
        ),
        *(
            won_deal | {"record_id": f"created {text}", "created_date": text}
            for text in timestamps
        ),
        *(
            won_deal
            | {
                "record_id": text,
                "lead_source": text,
                "description": text,
                "amount": None,
            }
            for text in EDGE_CASE_STRINGS
        ),
        won_deal
        | {
            "record_id": "named none",
            "lead_source": "(none)",
            "sales_rep": None,
            "account_id": None,
        },
        *make_versions(
            "restored",
            (1, "2024-01-01", False),
            (2, "2024-01-02", True),
            (3, "2024-01-03", False),
        ),
        *make_versions(
            "deleted, older version late",
            (1, "2024-01-02", True),
            (2, "2024-01-01", False),
        ),
        *make_versions(
            "changed within a second", (1, "2024-01-01", False), (2, "2024-01-01", None)
        ),
        *make_versions("copied", (1, "2024-01-01", False)) * 150,
    ]


def _repairs(row):
    repairs = [
        (2, 0, event(event_id="later")),
        (1, 0, event()[:-1]),
        (1, 0, event()),
        (1, 0, event(event_id="e2")),
    ]
    repairs += [(1, 1, event() + b" x"), (1, None, event())]
    return [
        {"repair_id": 10**9 + index, "replay_no": replay_no, "kafka_partition": 99}
        | {"kafka_offset": offset, "repaired_value": payload}
        for index, (replay_no, offset, payload) in enumerate(repairs)
    ]


def _corrected_lines(row):
    row_without_snapshot = row | {
        "extract_date": date(2025, 12, 20),
        "product_id": "corrected back and forth",
    }
    return [
        row_without_snapshot
        | {"line_id": 10**9 + index, "delivery_no": 2 + index, "unit_price": price}
        for index, price in enumerate([1.0, 2.0, 1.0])
    ]


def _json_lines(row):
    lines = [
        (1, '{"n": -0, "N": true}'),
        (1, "[1]"),
        (1, '{"n": "x"} y'),
        (2, '{"n": 1e2, "N": 1}'),
        (3, "{}"),
    ]
    return [
        {
            "line_id": 10**9 + index,
            "object_name": "Odd: 100%",
            "run_no": run_no,
            "line_text": text,
        }
        for index, (run_no, text) in enumerate(lines)
    ]


_EDGE_CASE_BUILDERS = {
    "beneficiaries": _beneficiaries,
    "inpatient_claims": _claims,
    "outpatient_claims": _claims,
    "provider_labels": _labels,
    "policy_years": _policy_years,
    "auto_claims": _auto_claims,
    "vehicle_reference": _vehicles,
    "telematics_messages": _messages,
    "product_extracts": _product_lines,
    "retail_transactions": _transactions,
    "retail_files": _file_lines,
    "crm_records": _crm_versions,
    "telematics_repairs": _repairs,
    "product_corrections": _corrected_lines,
    "crm_json_lines": _json_lines,
}
