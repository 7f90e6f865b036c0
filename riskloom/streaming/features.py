"""History features that are updated incrementally as source data arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.config import DataConfig, DataSettings
from riskloom.operators.cleaning import clean_installments
from riskloom.operators.frames import aggregate
from riskloom.operators.history import HISTORY_AGGREGATES, LATE_PAYMENT_COUNT
from riskloom.schemas import CLIENT_ID, SOURCE_COLUMNS
from riskloom.session import resolve_output_dir
from riskloom.sources.tables import stream_table
from riskloom.streaming.runner import run_stream
from riskloom.streaming.tables import UpsertTable


def late_payment_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    config: DataSettings = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each client's late-payment rate as payments arrive. The streaming state holds two counts per client."""
    root = resolve_output_dir(spark, out_dir)
    source = DataConfig.load(config).sources.installments
    rates = aggregate(
        clean_installments(
            stream_table(spark, data_dir, source, SOURCE_COLUMNS["installments"])
        ),
        [CLIENT_ID],
        payments="count(*)",
        late_payments=LATE_PAYMENT_COUNT,
        **HISTORY_AGGREGATES["installments"],
    )
    table = UpsertTable(spark, f"{root}/late_payment_rates", rates.schema, [CLIENT_ID])
    run_stream(
        rates,
        table.upsert,
        f"{root}/_progress/late_payment_rates",
        output_mode="update",
        every=every,
    )
    return table.read()
