"""Synthetic input tables covering edge cases: nulls, ties, signed zeros, special characters and a skewed key."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from riskloom.schemas import APPLICANT_FIELDS
from tests.support import append_rows, get_data_dir, read_rows

TEXTS = [
    None,
    "",
    " ",
    "Y",
    " Y ",
    "y",
    "Y\t",
    "XNA",
    "aXNAb",
    "F",
    "M",
    "it's",
    "a\\b",
    "${x}",
    'say "hi", twice',
    "two\nlines",
    "工房",
    "😀",
    "Missing",
]
VALUES = {
    "string": TEXTS,
    "double": [None, 0.0, -0.0, 1.0, -1.0, -0.5, 0.25, 2.0, 3.0, 5.0, 7.5, 40.0, 1e9],
    "bigint": [None, 0, 1, 2, 6, -7305, -14610, -20000, 12000, 365243],
}
SCORES = [
    None,
    float("nan"),
    float("inf"),
    -0.1,
    1.1,
    0.0,
    -0.0,
    1.0,
    0.05,
    0.1,
    0.3,
    0.45,
    0.5,
    0.5,
    0.58,
    0.6,
    0.95,
]
AS_OF = datetime(2026, 1, 1, tzinfo=UTC)
TABLES = (
    "application_train",
    "previous_application",
    "bureau",
    "installments_payments",
    "holdout_scores",
    "prediction_log",
    "loan_outcomes",
    "scoring_requests",
    "review_cases",
    "feature_catalog",
    "model_bundles",
    "source_lines",
    "drafting_replies",
)


def write_empty_tables(output_dir: Path) -> Path:
    for name in TABLES:
        append_rows(output_dir, name, [])
    return output_dir


def write_edge_case_tables(output_dir: Path) -> Path:
    choice = random.Random(7).choice

    def sample_values(column_types):
        return {
            name: choice(VALUES[data_type]) for name, data_type in column_types.items()
        }

    def sample_doubles(*columns):
        return sample_values(dict.fromkeys(columns, "double"))

    client_ids = [2**53 + offset for offset in range(60)]
    applications = [
        {
            **sample_values(APPLICANT_FIELDS),
            **sample_doubles("amt_goods_price", "def_30_cnt_social_circle"),
            "sk_id_curr": client_id,
            "target": choice([0, 0, 1]),
            "ext_source_1": None,
            "name_contract_type": choice(["a", "b"]),
            "flag_mobil": 1,
        }
        for client_id in client_ids
    ]
    skewed_client_ids = [None, 1, *client_ids[:40], *[client_ids[0]] * 20]
    statuses = [
        None,
        "",
        "Refused",
        " REFUSED ",
        "refused\t",
        "Approved",
        "on-hold/2nd look",
        "éTÉ  x_y",
    ]
    previous_applications = [
        {
            "sk_id_curr": choice(skewed_client_ids),
            "sk_id_prev": choice([None, 1, 2]),
            "name_contract_status": choice(statuses),
        }
        | sample_doubles("amt_application", "cnt_payment")
        for _ in range(150)
    ]
    bureau_credits = [
        {
            "sk_id_curr": choice(skewed_client_ids),
            "sk_id_bureau": choice([None, 1, 2]),
            "credit_type": choice(TEXTS),
        }
        | {
            "credit_active": choice(
                [None, "Active", " Active", "active", "Closed", "Closed\t"]
            )
        }
        | sample_doubles(
            "amt_credit_sum", "amt_credit_sum_debt", "credit_day_overdue", "days_credit"
        )
        for _ in range(150)
    ]
    payments = [
        {"sk_id_curr": choice(skewed_client_ids), "sk_id_prev": choice([None, 1, 2, 3])}
        | sample_doubles(
            "days_instalment", "days_entry_payment", "amt_instalment", "amt_payment"
        )
        for _ in range(200)
    ]
    holdout = [
        {
            "model_version": choice(["a", "a", "b"]),
            "target": choice([None, 0, 0, 1]),
            "risk_score": choice(SCORES),
        }
        | {
            "code_gender": choice([None, "F", "M", " M"]),
            **sample_doubles("amt_credit"),
        }
        for _ in range(150)
    ]
    holdout += [
        {"model_version": "all good", "target": 0, "risk_score": 0.99},
        {"model_version": "unscored", "target": 1},
    ]
    holdout += [
        {"model_version": "all tied", "target": label, "risk_score": 0.5}
        for label in (0, 1, 1)
    ]

    batch_times = {
        "old": AS_OF - timedelta(days=500),
        "edge": AS_OF - timedelta(days=365),
        "open": AS_OF,
        "future": AS_OF + timedelta(microseconds=1),
    }
    predictions, outcomes = [], []
    for prediction_id in range(160):
        batch_id = choice(list(batch_times))
        predicted_at = batch_times[batch_id]
        predictions.append(
            sample_values(APPLICANT_FIELDS)
            | {
                "prediction_id": prediction_id,
                "predicted_at": predicted_at,
                "logged_at": predicted_at,
                "batch_id": batch_id,
            }
            | {
                "model_version": choice(["a", "a", "c"]),
                "risk_score": choice(SCORES),
                "granted": choice([True, True, None]),
            }
            | {
                "code_gender": choice([None, "F", " F", "M", "XNA", "new"]),
                "birth_date": choice([None, date(1960, 2, 29)]),
            }
        )
        for _ in range(3):
            observed_at = predicted_at + choice(
                [
                    timedelta(microseconds=-1),
                    timedelta(0),
                    timedelta(365),
                    timedelta(365, 0, 1),
                ]
            )
            outcomes.append(
                {
                    "outcome_id": len(outcomes),
                    "prediction_id": choice(
                        [prediction_id, prediction_id, 0, None, -1]
                    ),
                    "observed_at": observed_at,
                }
                | {
                    "reported_at": choice([observed_at, AS_OF + timedelta(1)]),
                    "days_past_due": choice([None, 0, 89, 90, 200]),
                }
            )

    tables = {
        "application_train": applications,
        "previous_application": [
            *previous_applications,
            *previous_applications[:5],
            {},
            {},
        ],
        "bureau": [*bureau_credits, *bureau_credits[:5], {}],
        "installments_payments": [*payments, *payments[:5], {}],
        "holdout_scores": [
            {**row, "holdout_id": holdout_id} for holdout_id, row in enumerate(holdout)
        ],
        "prediction_log": predictions + predictions[:1] * 80,
        "loan_outcomes": outcomes + outcomes[:30],
    }
    for name in TABLES:
        append_rows(
            output_dir,
            name,
            tables.get(name) or read_rows(get_data_dir("sf0.001"), name),
        )
    return output_dir
