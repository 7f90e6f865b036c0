"""Champion/challenger comparison of published models against their incumbents on the same clients."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskloom.config import CreditPolicy
from riskloom.functions.sql import array, literal, struct
from riskloom.models.trees import TreeModel, log_odds_to_risk
from riskloom.operators.frames import aggregate, with_columns
from riskloom.operators.metrics import compute_credit_metrics
from riskloom.operators.policy import recommendation_expr
from riskloom.schemas import CLIENT_ID, TARGET
from riskloom.session import materialize

_PAIRING_SCHEMA = "array<struct<publication_id bigint, incumbent_id bigint, raw_score double, incumbent_score double>>"


def paired_decisions(
    clients: DataFrame,
    models: Mapping[int, TreeModel],
    incumbents: Mapping[int, int | None],
    policy: CreditPolicy,
) -> DataFrame:
    """Return one row per client and publication with the scores and recommendations of the model and its incumbent.

    ``recommendation`` comes from the published model and ``earlier`` from its incumbent. Clients are scanned
    once without a shuffle, and a model that was published several times is evaluated only once.
    """
    distinct_models = []
    score_columns = {None: "NULL"}
    for publication_id, model in models.items():
        if model not in distinct_models:
            clients = (
                model.with_inputs(clients)
                .withColumn(f"_raw{len(distinct_models)}", model.raw_score())
                .drop("inputs")
            )
            distinct_models.append(model)
        score_columns[publication_id] = f"_raw{distinct_models.index(model)}"
    client_columns = (CLIENT_ID, TARGET, "code_gender")
    scored = materialize(
        clients.select(
            *client_columns, *(f"_raw{index}" for index in range(len(distinct_models)))
        )
    )
    pairings = array(
        struct(
            own=literal(challenger),
            other=literal(incumbent),
            score=score_columns[challenger],
            earlier=score_columns[incumbent],
        )
        for challenger, incumbent in incumbents.items()
    )
    return with_columns(
        scored.selectExpr(
            *client_columns, f"inline(CAST({pairings} AS {_PAIRING_SCHEMA}))"
        ),
        recommendation=recommendation_expr(policy, log_odds_to_risk("raw_score")),
        earlier=recommendation_expr(policy, log_odds_to_risk("incumbent_score")),
    )


def compare_with_incumbents(pairs: DataFrame) -> DataFrame:
    """Aggregate ``paired_decisions`` per publication into metrics, recommendation counts and swap-set counts."""
    approved = "recommendation = 'approve'"
    was_approved = "earlier = 'approve'"
    swap_conditions = {
        "newly_approved": f"{approved} AND NOT {was_approved}",
        "no_longer_approved": f"{was_approved} AND NOT {approved}",
    }
    change_conditions = {"changed": "recommendation != earlier"}
    for name, condition in swap_conditions.items():
        change_conditions |= {
            name: condition,
            f"{name}_bads": f"{condition} AND {TARGET} = 1",
        }
    outcome_aggs = {
        "approved": f"count_if({approved})",
        "reviewed": "count_if(recommendation = 'manual_review')",
        "rejected": "count_if(recommendation = 'reject')",
        "approved_default_rate": f"avg({TARGET}) FILTER (WHERE {approved})",
        "denial_gap": " - ".join(
            f"avg(int(NOT {approved})) FILTER (WHERE code_gender = '{code}')"
            for code in "MF"
        ),
    }
    change_aggs = {
        name: f"nvl2(incumbent_id, count_if({condition}), NULL)"
        for name, condition in change_conditions.items()
    }
    decisions = aggregate(
        pairs, ["publication_id", "incumbent_id"], **outcome_aggs, **change_aggs
    )
    # Round so that leaf sums differing only by floating-point error are treated as ties.
    metrics = materialize(
        compute_credit_metrics(
            with_columns(pairs, risk_score=log_odds_to_risk("round(raw_score, 9)")),
            ["publication_id"],
        )
    )
    incumbent_metrics = metrics.selectExpr(
        "publication_id AS incumbent_id", "roc_auc AS incumbent_auc"
    )
    return (
        decisions.join(metrics, "publication_id")
        .join(incumbent_metrics, "incumbent_id", "left")
        .select(
            "publication_id",
            "roc_auc",
            "ks",
            "brier",
            *outcome_aggs,
            "incumbent_id",
            "incumbent_auc",
            *change_conditions,
        )
    )
