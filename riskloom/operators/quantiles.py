"""Scalable exact quantiles in two scans.

Spark's ``percentile`` holds every distinct value of a group in one buffer. Instead, the first scan here builds a KLL
sketch to find a narrow bracket around each target rank. The second scan keeps the values inside the brackets and
only counts the rest, so a fraction of a percent of the rows per level is shuffled. Running totals over these counts
give the exact ranks. The second scan is skipped if the table is small enough to fit entirely in a sketch.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from riskloom.functions.numbers import finite_or_null
from riskloom.functions.sql import array, array_literal, double_array_literal, literal
from riskloom.operators.frames import (
    COLUMN_NO,
    Columns,
    aggregate,
    tree_aggregate,
    with_bucket_index,
    with_columns,
    to_expression_map,
    create_local_dataframe,
    melt_with_column_index,
)
from riskloom.operators.lookups import collect_bounded, collect_if_small
from riskloom.operators.running import with_running_totals

QUARTILES = (0.25, 0.5, 0.75)
DECILES = tuple(step / 10 for step in range(11))
PERCENTILES = tuple(step / 100 for step in range(101))

# A sketch of size k is exact for up to k values. Beyond that, its rank error rarely exceeds 3 / k.
MIN_SKETCH_SIZE = 8_192
MAX_SKETCH_SIZE = 65_535
SKETCH_SIZE_PER_LEVEL = 128
BRACKET_REACH = 4.0
MAX_BRACKETED_GROUPS = 64


@dataclass(frozen=True)
class QuantileSpec:
    """Quantile ``levels`` to compute over finite values of the SQL expression ``value``, filtered by ``rows``.

    With ``interpolate``, a quantile is linearly interpolated at sorted position ``level * (n - 1)``. Otherwise it
    is the value at 1-based position ``ceil(level * n)`` (the nearest-rank method).
    """

    value: str
    levels: Sequence[float]
    rows: str = "true"
    interpolate: bool = True

    def places(self, count: int) -> list[Fraction]:
        """Return each level's 0-based sorted position, as a fraction so rounding cannot shift an edge past a tie."""
        levels = map(_to_fraction, self.levels)
        if self.interpolate:
            return [level * (count - 1) for level in levels]
        return [Fraction(max(math.ceil(level * count) - 1, 0)) for level in levels]


@dataclass(frozen=True)
class QuantileResult:
    """Quantiles for one spec. ``values`` has one entry per level, all None if ``count`` is 0."""

    count: int
    values: list[float | None]


@dataclass(frozen=True)
class _Sketch:
    content: bytes
    size: int
    count: int
    places: list[Fraction]

    @property
    def ranks(self) -> list[int]:
        return sorted(
            {
                round_fn(pos)
                for pos in self.places
                for round_fn in (math.floor, math.ceil)
            }
        )

    def quantiles(self, value_by_rank: Mapping[int, float]) -> QuantileResult:
        neighbours = (
            (
                value_by_rank[math.floor(pos)],
                value_by_rank[math.ceil(pos)],
                float(pos % 1),
            )
            for pos in self.places
        )
        return QuantileResult(
            self.count,
            [low + (high - low) * weight for low, high, weight in neighbours],
        )


def compute_quantiles(
    frame: DataFrame, specs: Sequence[QuantileSpec], *, exact: bool = True
) -> list[QuantileResult]:
    """Compute quantiles for all specs in shared scans. ``exact=False`` uses one scan, with rank error within 0.001."""
    if not specs:
        return []
    spark = frame.sparkSession
    fits_in_sketch = exact and frame.offset(MAX_SKETCH_SIZE).isEmpty()
    projected = frame.selectExpr(
        *(
            f"IF({spec.rows}, {spec.value}, NULL) AS v{idx}"
            for idx, spec in enumerate(specs)
        )
    )
    values = projected.selectExpr(
        *(f"{finite_or_null(name)} AS {name}" for name in projected.columns)
    )
    sizes = [
        (
            MAX_SKETCH_SIZE
            if fits_in_sketch
            else _sketch_size(len(spec.levels) if exact else 0)
        )
        for spec in specs
    ]
    sketches = _build_sketches(values, specs, sizes)

    if fits_in_sketch or not exact:
        sketch_values = _query_sketches(
            spark, sketches, {idx: sketch.ranks for idx, sketch in sketches.items()}
        )
        rank_values = {
            idx: dict(zip(sketch.ranks, sketch_values[idx], strict=True))
            for idx, sketch in sketches.items()
        }
    else:
        rank_values, reach = {}, BRACKET_REACH
        # Sketches are randomized, so a bracket can miss its rank. If the counts show a miss, retry with wider brackets.
        while pending := {
            idx: sketch for idx, sketch in sketches.items() if idx not in rank_values
        }:
            rank_values |= _search_brackets(values, pending, reach)
            reach *= 8
    return [
        (
            sketches[idx].quantiles(rank_values[idx])
            if idx in sketches
            else QuantileResult(0, [None] * len(spec.levels))
        )
        for idx, spec in enumerate(specs)
    ]


def compute_column_quantiles(
    frame: DataFrame, columns: Columns, levels: Sequence[float]
) -> DataFrame:
    """Return one row per column with ``column_no``, ``column_name``, ``value_count`` and a ``quantiles`` array."""
    specs = {
        name: QuantileSpec(expr, levels)
        for name, expr in to_expression_map(columns).items()
    }
    results = zip(specs, compute_quantiles(frame, list(specs.values())), strict=True)
    rows = [
        (idx, name, result.count, result.values)
        for idx, (name, result) in enumerate(results)
    ]
    schema = f"{COLUMN_NO} int, column_name string, value_count bigint, quantiles array<double>"
    return create_local_dataframe(frame.sparkSession, rows, schema)


def compute_group_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    levels: Sequence[float],
    *,
    interpolate: bool = True,
    exact: bool = True,
    **agg_exprs: str,
) -> DataFrame:
    """Return one row per group with ``value_count``, the SQL aggregates in ``agg_exprs`` and a ``quantiles`` array.

    ``values`` must have non-null ``keys`` and a double column ``value`` that is finite or null. If there are too many
    groups to build a sketch for each, this falls back to ranking all distinct values.
    """
    summary = aggregate(values, keys, value_count="count(value)", **agg_exprs)
    string_keys = [f"string({key})" for key in keys]
    groups = collect_if_small(
        summary.selectExpr(array(string_keys), "*"), MAX_BRACKETED_GROUPS
    )
    if groups is None:
        ranked = summary.join(
            _quantiles_by_ranking(values, keys, levels, interpolate), list(keys), "left"
        )
        return ranked.withColumn(
            "quantiles",
            F.expr(f"nvl(quantiles, array_repeat(double(NULL), {len(levels)}))"),
        )

    predicates = [
        " AND ".join(map("{} = {}".format, string_keys, map(literal, group[0])))
        for group in groups
    ]
    results = compute_quantiles(
        values,
        [
            QuantileSpec("value", levels, predicate, interpolate)
            for predicate in predicates
        ],
        exact=exact,
    )
    rows = [
        (*group[1:], result.values)
        for group, result in zip(groups, results, strict=True)
    ]
    return create_local_dataframe(
        values.sparkSession, rows, f"{summary.schema.toDDL()}, quantiles array<double>"
    )


def quantile_select_exprs(names: Sequence[str]) -> list[str]:
    """Return select expressions that unpack the ``quantiles`` array into named columns."""
    return [f"quantiles[{idx}] AS {name}" for idx, name in enumerate(names)]


def with_quantile_bin(
    frame: DataFrame, value: str, bins: int, output_col: str
) -> DataFrame:
    """Add a 1-based bin index from the row's ``edges``. Bins are right-closed; the first includes its lower edge."""
    bucketed = with_bucket_index(frame, value, "edges", bins + 1, output_col)
    return bucketed.withColumn(output_col, F.expr(f"greatest({output_col}, 1)"))


def _to_fraction(level: float) -> Fraction:
    return Fraction(level).limit_denominator(1_000_000)


def _sketch_size(num_brackets: int) -> int:
    """Scale the sketch size with the bracket count, since more brackets require each to be narrower."""
    return min(
        max(MIN_SKETCH_SIZE, SKETCH_SIZE_PER_LEVEL * num_brackets), MAX_SKETCH_SIZE
    )


def _build_sketches(
    values: DataFrame, specs: Sequence[QuantileSpec], sizes: Sequence[int]
) -> dict[int, _Sketch]:
    """Build KLL sketches keyed by spec index (first scan), omitting specs with no values."""
    agg_exprs = {
        name: (
            f"kll_sketch_agg_double({name}, {size})",
            f"kll_merge_agg_double({name}, {size})",
        )
        for name, size in zip(values.columns, sizes, strict=True)
    }
    merged = tree_aggregate(values, agg_exprs).selectExpr(
        f"posexplode({array(agg_exprs)}) AS (number, content)"
    )
    rows = collect_bounded(
        with_columns(merged, value_count="kll_sketch_get_n_double(content)"),
        len(specs),
        "sketches",
    )
    return {
        idx: _Sketch(content, sizes[idx], count, specs[idx].places(count))
        for idx, content, count in rows
        if count
    }


def _query_sketches(
    spark: SparkSession,
    sketches: Mapping[int, _Sketch],
    ranks: Mapping[int, Sequence[float]],
) -> dict[int, list[float]]:
    """Return each sketch's values at the given ``ranks``. Spark only accepts ranks as constants."""
    if not sketches:
        return {}
    normalised_ranks = [
        [min(max((rank + 0.5) / sketch.count, 0.0), 1.0) for rank in ranks[idx]]
        for idx, sketch in sketches.items()
    ]
    sketch_df = create_local_dataframe(
        spark,
        [[[sketch.content for sketch in sketches.values()]]],
        "sketches array<binary>",
    )
    quantile_exprs = [
        f"kll_sketch_get_quantile_double(sketches[{pos}], {double_array_literal(levels)})"
        for pos, levels in enumerate(normalised_ranks)
    ]
    return dict(
        zip(
            sketches,
            sketch_df.selectExpr(array(quantile_exprs)).first()[0],
            strict=True,
        )
    )


def _compute_bracket_bounds(
    spark: SparkSession, sketches: Mapping[int, _Sketch], reach: float
) -> dict[int, list[float]]:
    """Return each spec's half-open brackets as a flat, ascending list of bounds, merging overlapping brackets."""
    rank_bounds = {
        idx: [
            rank + sign * reach * sketch.count / sketch.size
            for rank in sketch.ranks
            for sign in (-1, 1)
        ]
        for idx, sketch in sketches.items()
    }
    bounds_by_spec = {}
    for idx, estimates in _query_sketches(spark, sketches, rank_bounds).items():
        max_rank, merged = sketches[idx].count - 1, []
        pairs = zip(rank_bounds[idx], estimates, strict=True)
        bounds = [
            -math.inf if rank < 0 else math.inf if rank > max_rank else value
            for rank, value in pairs
        ]
        for low, high in zip(bounds[::2], bounds[1::2], strict=True):
            high_exclusive = math.nextafter(high, math.inf)
            merged = (
                [*merged[:-1], high_exclusive]
                if merged and low <= merged[-1]
                else [*merged, low, high_exclusive]
            )
        bounds_by_spec[idx] = merged
    return bounds_by_spec


def _search_brackets(
    values: DataFrame, sketches: Mapping[int, _Sketch], reach: float
) -> dict[int, dict[int, float]]:
    """Find the exact value at each target rank (second scan), omitting specs whose brackets miss any rank."""
    spark = values.sparkSession
    bounds = _compute_bracket_bounds(spark, sketches, reach)
    ranks = {idx: sketch.ranks for idx, sketch in sketches.items()}
    schema = f"{COLUMN_NO} int, fences array<double>, ranks array<bigint>"
    bracket_lookup = broadcast(
        create_local_dataframe(
            spark, [(idx, bounds[idx], ranks[idx]) for idx in sketches], schema
        )
    )
    max_num_bounds, max_num_ranks = (
        max(map(len, by_spec.values())) for by_spec in (bounds, ranks)
    )

    melted = (
        melt_with_column_index(values, values.columns)
        .filter("value IS NOT NULL")
        .join(bracket_lookup, COLUMN_NO)
    )
    masked = with_bucket_index(
        melted, "value", "fences", max_num_bounds, "slot", inclusive=True
    ).selectExpr(COLUMN_NO, "slot", "IF(slot % 2 = 1, value, NULL) AS value")
    counts = aggregate(masked, [COLUMN_NO, "slot", "value"], rows="count(*)")
    max_group_size = max(
        len(sketch.places) * math.ceil(3 * reach * sketch.count / sketch.size + 4)
        for sketch in sketches.values()
    )
    ranked = with_running_totals(
        counts, [COLUMN_NO], ["slot", "value"], ["rows"], largest_group=max_group_size
    )

    bucketed = with_bucket_index(
        ranked.join(bracket_lookup, COLUMN_NO),
        "running_rows - rows",
        "ranks",
        max_num_ranks,
        "earlier",
    )
    matches = with_bucket_index(
        bucketed, "running_rows", "ranks", max_num_ranks, "so_far"
    ).selectExpr(
        COLUMN_NO,
        "explode(IF(so_far > earlier, slice(ranks, earlier + 1, so_far - earlier), NULL)) AS rank",
        "value",
    )
    # Safe to collect: there is only one row per target rank.
    rank_values: dict[int, dict[int, float]] = {idx: {} for idx in sketches}
    for idx, rank, value in matches.collect():
        rank_values[idx][rank] = value
    return {
        idx: value_by_rank
        for idx, value_by_rank in rank_values.items()
        if None not in value_by_rank.values()
    }


def _quantiles_by_ranking(
    values: DataFrame, keys: Sequence[str], levels: Sequence[float], interpolate: bool
) -> DataFrame:
    counts = aggregate(
        values.filter("value IS NOT NULL"), [*keys, "value"], rows="count(*)"
    )
    ranked = with_running_totals(counts, keys, ["value"], ["rows"])
    scale = math.lcm(*(_to_fraction(level).denominator for level in levels))
    scaled_levels = array_literal(int(_to_fraction(level) * scale) for level in levels)
    if interpolate:
        rank = f"(total_rows - 1) * share DIV {scale}"
        remainder = f"(total_rows - 1) * share % {scale}"
    else:
        rank = f"greatest((total_rows * share + {scale - 1}) DIV {scale} - 1, 0)"
        remainder = "0"
    candidates = with_columns(
        ranked.selectExpr("*", f"posexplode({scaled_levels}) AS (level, share)"),
        rank=rank,
        remainder=remainder,
    )
    neighbours = candidates.filter(
        "rank < running_rows AND rank + int(remainder > 0) >= running_rows - rows"
    )
    bounds = aggregate(
        neighbours,
        [*keys, "level"],
        low="min(value)",
        high="max(value)",
        weight=f"max(remainder) / {scale}",
    )
    return aggregate(
        bounds,
        keys,
        quantiles="sort_array(collect_list(struct(level, low + (high - low) * weight AS value))).value",
    )
