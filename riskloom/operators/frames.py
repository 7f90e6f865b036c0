"""General-purpose DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, expr, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.sql import aliased, array, array_literal, literal, quoted

COLUMN_NO = "column_no"
TASKS_PER_REDUCER = 512

Columns = Sequence[str] | Mapping[str, str]


def to_expression_map(columns: Columns) -> dict[str, str]:
    """Return a name-to-SQL-expression dict from an existing mapping or a sequence of column names."""
    return (
        dict(columns)
        if isinstance(columns, Mapping)
        else {name: quoted(name) for name in columns}
    )


def create_arrow_table(
    rows: Iterable[Sequence[Any]], schema: str
) -> tuple[pa.Table, StructType]:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or model parameters, embedded in the plan as a local relation."""
    return spark.createDataFrame(*create_arrow_table(rows, schema))


def aggregate(df: DataFrame, keys: Sequence[str], /, **agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute the named SQL aggregates."""
    return df.groupBy(*keys).agg(*map(expr, aliased(agg_exprs)))


def tree_aggregate(
    df: DataFrame, agg_exprs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Aggregate to one row in two stages, given a (partial, merge) pair of SQL aggregates per output column.

    A global aggregation sends every task's partial result to a single final task. Multi-kilobyte sketches from
    a large number of tasks would overload it, so results from adjacent partitions are merged first.
    """
    with_reducer_id = with_columns(
        df, _reducer=f"spark_partition_id() DIV {TASKS_PER_REDUCER}"
    )
    partials = aggregate(
        with_reducer_id,
        ["_reducer"],
        **{name: partial_expr for name, (partial_expr, _) in agg_exprs.items()},
    )
    return aggregate(
        partials,
        [],
        **{name: merge_expr for name, (_, merge_expr) in agg_exprs.items()},
    )


def with_columns(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add the named SQL expressions as columns. Each expression may reference earlier ones."""
    return df.selectExpr("*", *aliased(columns))


def with_columns_evaluated_once(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add expensive SQL expressions, such as JSON parsing, that must be evaluated exactly once per row.

    The optimizer inlines a projected expression into every downstream filter and lambda that references it.
    Generators act as an optimization barrier, so each expression is wrapped in a single-row ``explode``.
    """
    for name, expression in columns.items():
        df = df.selectExpr("*", f"explode(array({expression})) AS {name}")
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column that identifies each row's source."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_column}", "*")
        for name, df in dfs.items()
    )


def melt_with_column_index(
    df: DataFrame, columns: Columns, keep: Sequence[str] = (), kind: str = "double"
) -> DataFrame:
    """Unpivot to one row per input row and column, so that a single aggregation covers all columns.

    Columns are identified by the index ``column_no``, which is a much cheaper grouping and join key than a name.
    """
    values = array(
        f"CAST({expression} AS {kind})"
        for expression in to_expression_map(columns).values()
    )
    return df.selectExpr(
        *keep, f"posexplode(CAST({values} AS array<{kind}>)) AS ({COLUMN_NO}, value)"
    )


def column_name_expr(columns: Columns) -> str:
    """Return a SQL expression that maps ``column_no`` to its column name."""
    return f"CAST({array_literal(columns)} AS array<string>)[{COLUMN_NO}]"


def melt(
    df: DataFrame,
    columns: Columns,
    keep: Sequence[str] = (),
    *,
    name: str = "feature",
    value: str = "value",
    kind: str = "double",
) -> DataFrame:
    """Unpivot to long format, identifying each column by name."""
    indexed = melt_with_column_index(df, columns, keep, kind)
    return indexed.selectExpr(
        *keep, f"{column_name_expr(columns)} AS {name}", f"value AS {value}"
    )


def melt_categories(
    df: DataFrame, columns: Columns, keep: Sequence[str] = ()
) -> DataFrame:
    return melt(df, columns, keep, value="category", kind="string")


def reindex_by_names(
    names: Iterable[str],
    stats_df: DataFrame,
    key: str = "feature",
    zero: Sequence[str] = (),
) -> DataFrame:
    """Return one row per name. Names without data get 0 in the ``zero`` columns and null in the others.

    ``stats_df`` must have at most one row per name, keyed by either the ``key`` column or ``column_no``.
    """
    names_df = create_local_dataframe(
        stats_df.sparkSession, enumerate(names), f"{COLUMN_NO} int, {key} string"
    )
    joined = names_df.join(
        broadcast(stats_df), COLUMN_NO if COLUMN_NO in stats_df.columns else key, "left"
    )
    fill_exprs = {
        name: f"coalesce({name}, 0)" if name in zero else name
        for name in joined.columns
        if name != COLUMN_NO
    }
    return joined.selectExpr(*aliased(fill_exprs))


def with_bucket_index(
    df: DataFrame,
    value: str,
    edges: str,
    max_edges: int,
    output_column: str,
    *,
    inclusive: bool = False,
) -> DataFrame:
    """Add the number of sorted ``edges`` below ``value`` (at or below it if ``inclusive``), or 0 for nulls.

    Uses a binary search over at most ``max_edges`` edges, unrolled so that it stays in generated code.
    """
    comparison_op = "<=" if inclusive else "<"
    index_expr, step_exprs = "0", {}
    for power in reversed(range(max(max_edges, 1).bit_length())):
        stride = 1 << power
        step_exprs[f"_step{power}"] = (
            f"{index_expr} + IF(get({edges}, {index_expr} + {stride - 1}) {comparison_op} {value}, {stride}, 0)"
        )
        index_expr = f"_step{power}"
    return with_columns(df, **step_exprs).selectExpr(
        *map(quoted, df.columns), f"{index_expr} AS {output_column}"
    )


def rank_top_n(
    df: DataFrame,
    order_by: Sequence[str | Column],
    count: int,
    output_column: str = "position",
) -> DataFrame:
    """Return the top ``count`` rows with a 1-based row number. Each task emits only its local top rows."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn(output_column, row_number().over(Window.orderBy(*order_by)))
    )
