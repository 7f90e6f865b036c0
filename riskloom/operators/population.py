"""Population statistics used to clean applicant data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.config import CleaningSettings
from riskloom.operators.frames import aggregate, create_local_dataframe, melt_categories
from riskloom.operators.lookups import collect_if_small
from riskloom.operators.quantiles import QuantileSpec, compute_quantiles
from riskloom.session import run_concurrently, materialize

OWNS_CAR = "trim(flag_own_car) = 'Y'"
STATED_INCOME = "nullif(amt_income_total, 0D)"
INCOME_CAP = "p_limit_income"

# Input SQL expression for each statistic. All are medians except the income cap.
STATISTICS = {
    "median_es1": "ext_source_1",
    "median_es2": "ext_source_2",
    "median_es3": "ext_source_3",
    "median_es_mean": "(coalesce(ext_source_1, 0D) + coalesce(ext_source_2, 0D) + coalesce(ext_source_3, 0D)) / 3",
    "median_phone": "days_last_phone_change",
    "median_fam": "cnt_fam_members",
    "median_annuity": "amt_annuity",
    "median_income": STATED_INCOME,
    INCOME_CAP: STATED_INCOME,
    "median_car_age": f"IF({OWNS_CAR}, own_car_age, NULL)",
}
# Source column for each list of frequent categories.
CATEGORY_LISTS = {"valid_orgs": "organization_type", "valid_incs": "name_income_type"}


@dataclass(frozen=True)
class PopulationStats:
    """Cleaning statistics. Each ``frequent`` entry is a list, or a single-column DataFrame if too large to inline."""

    values: Mapping[str, float | None]
    frequent: Mapping[str, Sequence[str] | DataFrame]
    settings: CleaningSettings


def compute_population_stats(
    applications: DataFrame, settings: CleaningSettings
) -> PopulationStats:
    """Compute the exact medians, income cap and frequent categories from the raw applications."""
    statistics, frequent_categories = run_concurrently(
        applications.sparkSession,
        lambda: compute_exact_statistics(applications, settings),
        lambda: find_frequent_categories(applications, settings.min_category_count),
    )
    return PopulationStats(statistics, frequent_categories, settings)


def _build_quantile_specs(settings: CleaningSettings) -> list[QuantileSpec]:
    levels = dict.fromkeys(STATISTICS, 0.5) | {INCOME_CAP: settings.income_cap_level}
    return [QuantileSpec(expr, [levels[name]]) for name, expr in STATISTICS.items()]


def compute_exact_statistics(
    applications: DataFrame, settings: CleaningSettings
) -> dict[str, float | None]:
    results = compute_quantiles(applications, _build_quantile_specs(settings))
    return {
        name: result.values[0] for name, result in zip(STATISTICS, results, strict=True)
    }


def find_frequent_categories(
    applications: DataFrame, min_count: int
) -> dict[str, Sequence[str] | DataFrame]:
    """Return the raw, untrimmed values that occur at least ``min_count`` times, for each category list."""
    categories = melt_categories(applications, CATEGORY_LISTS).filter(
        "category IS NOT NULL"
    )
    frequent = aggregate(
        categories, ["feature", "category"], clients="count(*)"
    ).filter(f"clients >= {min_count}")
    rows = collect_if_small(frequent)
    if rows is not None:
        return {
            name: sorted(row.category for row in rows if row.feature == name)
            for name in CATEGORY_LISTS
        }
    frequent = materialize(frequent)
    return {
        name: frequent.filter(f"feature = '{name}'").select("category")
        for name in CATEGORY_LISTS
    }


def compute_approx_statistics(
    applications: DataFrame, settings: CleaningSettings
) -> DataFrame:
    """Estimate all ``STATISTICS`` in a single scan, each with a rank error within 0.001."""
    specs = _build_quantile_specs(settings)
    results = zip(
        STATISTICS,
        specs,
        compute_quantiles(applications, specs, exact=False),
        strict=True,
    )
    rows = [
        (name, *spec.levels, estimate.count, *estimate.values)
        for name, spec, estimate in results
    ]
    schema = "statistic string, level double, value_count bigint, estimate double"
    return create_local_dataframe(applications.sparkSession, rows, schema)
