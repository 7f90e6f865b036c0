"""Run records and the transformation contract used to apply training-time cleaning to new records."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import astuple
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.config import CleaningSettings
from riskloom.functions.sql import literal
from riskloom.operators.base_table import BASE_TABLE_DIGEST, assemble_base_table
from riskloom.operators.cleaning import CLEANING_DIGEST, clean_applicants
from riskloom.operators.frames import (
    COLUMN_NO,
    aggregate,
    with_columns,
    create_local_dataframe,
    melt_with_column_index,
    reindex_by_names,
)
from riskloom.operators.population import CATEGORY_LISTS, STATISTICS, PopulationStats
from riskloom.schemas import CATEGORICAL_FEATURES, CLIENT_ID, FEATURES, to_ddl

# Keys used in run records and contracts for the CleaningSettings fields and the two rule digests.
PARAMETERS = {
    "cardinalidade_min_freq": "int",
    "income_winsor_q": "double",
    "employment_days_anomaly_sentinel": "bigint",
}
DIGEST_KEYS = {
    "cleaning": "application_sanitization_projection_sha256",
    "base_table": "application_abt_record_projection_sha256",
}
RUNNING_DIGESTS = {"cleaning": CLEANING_DIGEST, "base_table": BASE_TABLE_DIGEST}

Contract = Mapping[str, Any]


class ContractError(ValueError):
    """Raised when a contract is incompatible with the current transformation rules."""


def statistics_record(spark: SparkSession, stats: PopulationStats) -> DataFrame:
    """Return a single row with the statistics, category lists, parameters, rule digest and ``run_at``."""
    column_types = {
        **dict.fromkeys(STATISTICS, "double"),
        **dict.fromkeys(CATEGORY_LISTS, "array<string>"),
        **PARAMETERS,
        "rule_digest": "string",
    }
    category_dfs = {
        name: categories
        for name, categories in stats.frequent.items()
        if isinstance(categories, DataFrame)
    }
    local_lists = [
        None if name in category_dfs else list(stats.frequent[name])
        for name in CATEGORY_LISTS
    ]
    row = (
        *(stats.values[name] for name in STATISTICS),
        *local_lists,
        *astuple(stats.settings),
        CLEANING_DIGEST,
    )
    record = create_local_dataframe(spark, [row], to_ddl(column_types))
    for name, categories in category_dfs.items():
        record = record.withColumn(
            name, categories.selectExpr("sort_array(collect_list(category))").scalar()
        )
    return with_columns(record, run_at="current_timestamp()")


def stats_from_record(record: Mapping[str, Any]) -> PopulationStats:
    """Deserialize ``PopulationStats`` from a stored record."""
    return PopulationStats(
        values={name: record[name] for name in STATISTICS},
        frequent={name: record[name] for name in CATEGORY_LISTS},
        settings=CleaningSettings(*(record[name] for name in PARAMETERS)),
    )


def base_table_record(spark: SparkSession) -> DataFrame:
    return spark.sql(
        f"SELECT {literal(BASE_TABLE_DIGEST)} AS rule_digest, current_timestamp() AS run_at"
    )


def assemble_contract(
    statistics: Mapping[str, Any], base_table_run: Mapping[str, Any]
) -> dict[str, Any]:
    """Build the contract document from the two run records without recomputing any values."""
    return {
        "stats": {name: statistics[name] for name in STATISTICS},
        **{name: statistics[name] for name in (*CATEGORY_LISTS, *PARAMETERS)},
        DIGEST_KEYS["cleaning"]: statistics["rule_digest"],
        DIGEST_KEYS["base_table"]: base_table_run["rule_digest"],
    }


def contract_entries(spark: SparkSession, contract: Contract) -> DataFrame:
    """Flatten the contract into rows of ``section``, ``name``, ``value`` and ``digest``."""
    entries = [
        ("stats", name, value, None) for name, value in contract["stats"].items()
    ]
    entries += [("parameter", name, float(contract[name]), None) for name in PARAMETERS]
    entries += [
        (section, category, None, None)
        for section in CATEGORY_LISTS
        for category in contract[section]
    ]
    entries += [
        ("digest", name, None, contract[key]) for name, key in DIGEST_KEYS.items()
    ]
    return create_local_dataframe(
        spark, entries, "section string, name string, value double, digest string"
    )


def stats_from_contract(
    contract: Contract, accepted_digests: Collection[str] = ()
) -> PopulationStats:
    """Validate the contract and return its statistics. Each rule digest must be current or in ``accepted_digests``."""
    for rule_set, key in DIGEST_KEYS.items():
        if contract.get(key) not in (RUNNING_DIGESTS[rule_set], *accepted_digests):
            raise ContractError(
                f"The contract was made for other {rule_set} rules (digest {contract.get(key)})."
            )
    missing = [name for name in STATISTICS if name not in contract["stats"]]
    if missing:
        raise ContractError(f"The contract lacks the statistics: {', '.join(missing)}")
    return stats_from_record(
        {**contract, **{name: contract["stats"][name] for name in STATISTICS}}
    )


def transform_new_records(
    applicants: DataFrame, stats: PopulationStats, keep: Sequence[str]
) -> DataFrame:
    """Compute the 42 features for applicants without a history.

    A missing employment date on the application form is treated as not employed.
    """
    days_employed = expr(
        f"coalesce(days_employed, {literal(stats.settings.no_job_sentinel)})"
    )
    return assemble_base_table(
        clean_applicants(
            applicants.withColumn("days_employed", days_employed), stats, keep
        ),
        {},
    )


def feature_differences(
    stored: DataFrame, served: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """For each feature, count the clients present in both tables and those with mismatched values."""
    joined = stored.alias("stored").join(served.alias("served"), CLIENT_ID)
    mismatch_conditions = {}
    for name in FEATURES:
        not_equal = f"NOT stored.{name} <=> served.{name}"
        exceeds_tolerance = f"coalesce(abs(double(stored.{name}) - served.{name}) > {literal(tolerance)}, {not_equal})"
        mismatch_conditions[name] = (
            not_equal if name in CATEGORICAL_FEATURES else exceeds_tolerance
        )
    flags = melt_with_column_index(joined, mismatch_conditions, kind="boolean")
    counts = aggregate(
        flags, [COLUMN_NO], compared="count(*)", differing="count_if(value)"
    )
    return reindex_by_names(FEATURES, counts, zero=["compared", "differing"])
