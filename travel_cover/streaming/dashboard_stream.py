"""The dashboard's figures kept current while requests arrive.

Each micro-batch first applies its requests to the portfolio, as the request
stream does, and then adds what they changed to the figures of the batch before.
Figures lie in a folder per batch with a completion marker, so a batch replayed
after a restart neither applies nor adds anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from travel_cover.model import Context, Portfolio
from travel_cover.operators.dashboard import dashboard_figures, updated_figures
from travel_cover.sources.tables import is_complete, mark_complete, table_path, write_table
from travel_cover.streaming.batches import batch_folder, last_batch, run_until_caught_up
from travel_cover.streaming.lifecycle_stream import apply_batch, portfolio_after, rows_changed_by


def figures_after(spark: SparkSession, p: Portfolio, out: str, batch_id: int | None) -> DataFrame:
    """The figures stored after a batch; those of `p` before the first."""
    if batch_id is None or batch_id < 0:
        return dashboard_figures(p)
    return spark.read.parquet(table_path(batch_folder(f"{out}/dashboard", batch_id), "figures"))


def stream_dashboard(spark: SparkSession, p: Portfolio, commands: DataFrame, out: str, checkpoint: str,
                     ctx: Context = Context()) -> DataFrame:
    """Applies all requests that have arrived, batch by batch, and returns the
    current figures: one row per report, item and figure. They equal those of
    the portfolio that `run_lifecycle` gives for all requests so far, however
    the stream is split and whatever arrives late or twice."""
    out = out.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        folder = batch_folder(f"{out}/dashboard", batch_id)
        if is_complete(spark, folder):
            return
        apply_batch(spark, p, f"{out}/requests", batch, batch_id, ctx)
        before, after = (portfolio_after(spark, p, f"{out}/requests", i) for i in (batch_id - 1, batch_id))
        changed = rows_changed_by(spark, f"{out}/requests", batch_id)
        figures = updated_figures(figures_after(spark, p, out, batch_id - 1), before, after, changed)
        write_table(figures.coalesce(1), folder, "figures")
        mark_complete(spark, folder)

    run_until_caught_up(commands, handle, checkpoint)
    return figures_after(spark, p, out, last_batch(spark, f"{out}/dashboard"))
