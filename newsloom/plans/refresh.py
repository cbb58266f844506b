"""Full refresh of all outputs, with support for resuming an interrupted run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from newsloom.enrichment.curate import Enricher
from newsloom.plans.analysis import REPORT_COUNT_COLUMNS, build_history, reports
from newsloom.plans.ingest import ingest
from newsloom.schemas import ITEM_FIELDS, TABLE_SCHEMAS
from newsloom.sources import landing
from newsloom.warehouse import facts
from newsloom.warehouse.dimensions import DIMENSIONS, NAME_COLUMNS
from newsloom.warehouse.history import History
from newsloom.warehouse.star import FACT_TABLE, Star
from newsloom.workspace import (
    empty_frame,
    exists,
    run_concurrently,
    save,
    touch,
    unique_name,
    write_and_read,
)

log = logging.getLogger(__name__)

# Maps outputs to the stage that writes them, where the two names differ.
STAGE_BY_OUTPUT = dict.fromkeys(REPORT_COUNT_COLUMNS, "reports") | {
    dimension.table: "dimensions" for dimension in DIMENSIONS
}


class KeyIntegrityError(RuntimeError):
    """Raised when a refreshed star schema has null, duplicate or orphaned keys."""


class EmptyFeedError(RuntimeError):
    """Raised when the feed returns no items. This error is not retryable."""


def run_stages(
    spark: SparkSession,
    stages: Mapping[str, Callable[[], object]],
    progress_folder: str,
    stop_after: str | None = None,
) -> list[str]:
    """Run, in order, the stages with no completion marker in ``progress_folder``, and return their names.

    The marker is written only after a stage returns, so each stage must overwrite any partial output
    from an interrupted attempt. A failed stage is retried once.
    """
    executed_stages = []
    for name, stage in stages.items():
        marker = f"{progress_folder}/{name}.done"
        if not exists(spark, marker):
            try:
                stage()
            except EmptyFeedError:
                raise
            except Exception:
                log.exception("Stage %s failed and is tried once more", name)
                stage()
            touch(spark, marker)
            executed_stages.append(name)
        if name == stop_after:
            break
    return executed_stages


class RefreshPipeline:
    """Resumable refresh of the landing data, history, star schema and reports in one folder and database."""

    def __init__(
        self, spark: SparkSession, folder: str, database: str, enricher: Enricher
    ):
        self.spark = spark
        self.folder = folder
        self.landing_folder = f"{folder}/landing"
        self.history = History(spark, f"{folder}/history")
        self.star = Star(spark, database, f"{folder}/star")
        self._enricher = enricher

    def from_feed(
        self, fetch: Callable[[str], object], run_id: str, stop_after: str | None = None
    ) -> list[str]:
        """Run ``fetch`` as a first stage that writes responses to a given folder, then run ``from_responses``."""
        executed_stages = self._run(
            {"fetch": partial(fetch, self._responses_folder(run_id))}, run_id
        )
        return (
            executed_stages
            if stop_after == "fetch"
            else executed_stages
            + self.from_responses(self.fetched(run_id), run_id, stop_after)
        )

    def fetched(self, run_id: str) -> DataFrame:
        """Read the responses stored by a ``from_feed`` run."""
        return self.spark.read.schema(TABLE_SCHEMAS["feed_pages"]).parquet(
            self._responses_folder(run_id)
        )

    def from_responses(
        self,
        responses: DataFrame,
        run_id: str | None = None,
        stop_after: str | None = None,
    ) -> list[str]:
        """Refresh landing, history, dimensions, facts and reports in stages, and return the stages that were run.

        Calling this again with the same ``run_id`` resumes after the last completed stage. If the
        article feed returned no items, ``EmptyFeedError`` is raised before anything is overwritten.
        """
        run_id = run_id or unique_name("run")
        aggregates_folder = f"{self.folder}/cells"

        def write_landing() -> None:
            if not any(
                ingest(
                    responses, self.landing_folder, f"{self.folder}/lost_pages"
                ).records.values()
            ):
                raise EmptyFeedError(
                    f"The feed gave no item, so the outputs in {self.folder} stay as they are."
                )

        def rebuild_dimensions() -> None:
            self.star.rebuild_dimensions(
                write_and_read(
                    facts.count_by_dimensions(self.history.read()), aggregates_folder
                )
            )

        stages = {
            "landing": write_landing,
            "history": lambda: build_history(
                self.landing_folder, self.history, self._enricher
            ),
            "dimensions": rebuild_dimensions,
            FACT_TABLE: lambda: self.star.rebuild_facts(
                self.spark.read.parquet(aggregates_folder)
            ),
            "reports": self._check_and_report,
        }
        return self._run(stages, run_id, stop_after)

    def from_articles(
        self, articles: DataFrame, run_id: str, stop_after: str | None = None
    ) -> list[str]:
        """Refresh landing, history, dimensions and facts in stages, and return the stages that were run.

        Calling this again with the same ``run_id`` resumes after the last completed stage.
        """
        records = articles.select(*ITEM_FIELDS, "type")
        stages = {
            "landing": lambda: save(
                records,
                f"{self.landing_folder}/type=article",
                "json",
                ignoreNullFields=False,
            ),
            "history": lambda: build_history(
                self.landing_folder, self.history, self._enricher
            ),
            **{
                dimension.table: lambda dim=dimension: self.star.rebuild_dimensions(
                    self.history.read(), [dim]
                )
                for dimension in DIMENSIONS
            },
            FACT_TABLE: lambda: self.star.rebuild_facts(
                write_and_read(facts.count_by_dimensions(self.history.read()))
            ),
        }
        return self._run(stages, run_id, stop_after)

    def inventory(self) -> DataFrame:
        """Return each stored output's ``row_count`` and the ``total`` of curated rows or records it represents."""

        def count_rows(name: str, df: DataFrame, weight: str = "1") -> DataFrame:
            total = f"coalesce(sum({weight}), 0) AS total"
            return df.selectExpr(f"'{name}' AS dataset", "count(*) AS row_count", total)

        def read_or_empty(
            folder: str, schema: str, reader: Callable[[str], DataFrame] | None = None
        ) -> DataFrame:
            reader = reader or self.spark.read.schema(schema).parquet
            return (
                reader(folder)
                if exists(self.spark, folder)
                else empty_frame(self.spark, schema)
            )

        output_counts = [
            count_rows(
                "landing",
                read_or_empty(
                    self.landing_folder,
                    "line string",
                    partial(landing.read_lines, self.spark),
                ),
            ),
            count_rows("history", self.history.read()),
            *[
                count_rows(dimension.table, self.star.table(dimension.table))
                for dimension in DIMENSIONS
            ],
            count_rows(FACT_TABLE, self.star.table(FACT_TABLE), "author_count"),
            *[
                count_rows(
                    name,
                    read_or_empty(self._report_folder(name), f"{count_column} bigint"),
                    count_column,
                )
                for name, count_column in REPORT_COUNT_COLUMNS.items()
            ],
        ]
        return reduce(DataFrame.union, output_counts)

    def reconcile(self) -> DataFrame:
        """Return ``history_rows`` alongside the fact table's ``author_count`` per author, site and category."""
        return self.star.reconcile(self.history.read()).select(
            *NAME_COLUMNS, "history_rows", "author_count"
        )

    def _run(
        self,
        stages: Mapping[str, Callable[[], object]],
        run_id: str,
        stop_after: str | None = None,
    ) -> list[str]:
        return run_stages(
            self.spark, stages, f"{self.folder}/progress/{run_id}", stop_after
        )

    def _check_and_report(self) -> None:
        def write_reports() -> None:
            report_dfs = reports(self.history.read(), self.star)
            run_concurrently(
                self.spark,
                *(
                    partial(save, df, self._report_folder(name))
                    for name, df in report_dfs.items()
                ),
            )

        violations, _ = run_concurrently(
            self.spark, lambda: self.star.key_violations().take(5), write_reports
        )
        if violations:
            raise KeyIntegrityError(
                f"{self.star.database} has broken keys, such as {violations}"
            )

    def _responses_folder(self, run_id: str) -> str:
        return f"{self.folder}/responses/{run_id}"

    def _report_folder(self, name: str) -> str:
        return f"{self.folder}/reports/{name}"
