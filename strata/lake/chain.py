"""Table layout and nightly pipeline for a data lake under a single root folder."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from strata.bronze.ingest import ingest_all
from strata.bronze.orders import extract_sales_and_rejects
from strata.bronze.rows import HISTORY_SUFFIX, BronzeRows, cast_to_entity_schema
from strata.errors import require_parameters
from strata.functions.bitmaps import has_duplicates
from strata.functions.times import utc_now
from strata.gold import dashboard
from strata.lake.runs import RetryPolicy, exclusive_run, run_stages
from strata.model import ENTITIES, SALES, Entity
from strata.operators.changes import union_by_name
from strata.quality.quarantine import invalid_sales, keyless_rows
from strata.quality.rules import SALES_RULES, Rule, run_quality_gate
from strata.quality.rulesets import get_applicable_rules
from strata.session import run_concurrently
from strata.silver.rebuild import write_silver
from strata.silver.sales import get_dimensions
from strata.silver.updates import merge_increment
from strata.sources.dataset import load, register_bronze
from strata.storage.derived import follow, find_stale_partitions
from strata.storage.files import Location
from strata.storage.table import Table

# Table name for streamed order messages, in both Bronze and the quarantine.
ORDERS = "pedidos"

_BRONZE_CHECKPOINT_KEY = "bronze_writes"


@dataclass(frozen=True)
class Lake:
    """A data lake with tables at ``root/<layer>/<table>``, named ``<name>_<layer>.<table>``.

    ``history`` is a dataset folder of Bronze rows that predate the first run and are read in place.
    Checkpoints are stored with the tables, so any process can perform the next run.
    """

    spark: SparkSession
    root: str
    name: str = "lake"
    history: str | None = None

    def database(self, layer: str) -> str:
        return f"{self.name}_{layer}"

    def table(self, layer: str, table: str) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{layer}/{table}",
            f"{self.database(layer)}.{table}",
        )

    def bronze(self, entity: Entity = SALES) -> Table:
        return self.table("bronze", entity.name)

    def silver(self) -> Table:
        return self.table("silver", SALES.name)

    def gold(self) -> Table:
        return self.table("gold", dashboard.TABLE_NAME)

    def quarantine(self) -> Table:
        """Return the table of invalid Silver sales and their rejection reasons."""
        return self.table("quarantine", SALES.name)

    def keyless(self, entity: Entity) -> Table:
        """Return the table of raw Bronze rows with a missing or unparseable key."""
        return self.table("quarantine", f"{entity.name}_sem_chave")

    def run_log(self) -> Location:
        return Location(self.spark, self.root) / "_runs"

    def bronze_rows(self) -> BronzeRows:
        """Read all Bronze rows, including historical data and streamed order items."""
        sources = {entity: [self.bronze(entity).read()] for entity in ENTITIES}
        for entity in ENTITIES if self.history else ():
            sources[entity].append(load(self.spark, self.history, entity.name))
        if (orders := self.table("bronze", ORDERS)).exists:
            received_at = col("recebido_ts")
            ingestion_columns = {
                "ingestao_ts": received_at,
                "dt_ingestao": received_at.cast("date"),
            }
            sources[SALES].append(
                extract_sales_and_rejects(orders.read()).withColumns(ingestion_columns)
            )
        return BronzeRows(
            *(
                union_by_name(cast_to_entity_schema(df, e) for df in sources[e])
                for e in ENTITIES
            )
        )

    def run(
        self,
        landing: str,
        run_at: datetime | None = None,
        *,
        rebuild: bool = False,
        quarantine: bool = True,
        rules: Sequence[Rule] = SALES_RULES,
        on_fail: str = "alert",
        retry: RetryPolicy = RetryPolicy(),
        lease: timedelta = timedelta(hours=12),
    ) -> dict[str, str]:
        """Ingest new files, update Silver and the quarantine, run quality checks, and update Gold.

        Silver and Gold update incrementally unless ``rebuild`` forces a full refresh; both modes
        produce the same rows. The first failing stage raises ``StageFailedError`` and publishes
        nothing. To restart, call again: every stage resumes from its own checkpoint.
        """
        require_parameters(root=self.root, landing=landing)
        run_at = run_at or utc_now()
        stages = {
            "bronze": lambda: self._load_bronze(landing, run_at),
            "silver": lambda: self._update_silver(rebuild),
            "quarantine": self._update_quarantine,
            "quality": lambda: self._check_silver(rules, on_fail),
            "gold": lambda: dashboard.refresh_changed_months(
                self.silver(), self.gold()
            ),
        }
        if not quarantine:
            del stages["quarantine"]
        if not rules:
            del stages["quality"]
        with exclusive_run(self.run_log(), lease):
            return run_stages(stages, retry)

    def _load_bronze(self, landing: str, run_at: datetime) -> None:
        ingest_all(
            self.spark,
            landing,
            f"{self.root}/bronze",
            [entity.name for entity in ENTITIES],
            database=self.database("bronze"),
            run_at=run_at,
            only_new=True,
        )
        if self.history:
            register_bronze(
                self.spark, self.history, self.database("bronze"), HISTORY_SUFFIX
            )

    def _update_silver(self, rebuild: bool) -> None:
        silver, bronze = self.silver(), self.bronze_rows()
        tables = {entity: self.bronze(entity) for entity in ENTITIES}
        progress = {
            _BRONZE_CHECKPOINT_KEY: {
                entity.name: table.number for entity, table in tables.items()
            }
        }
        checkpoint = silver.progress.get(_BRONZE_CHECKPOINT_KEY)
        if rebuild or checkpoint is None:
            write_silver(bronze, silver, progress)
            return
        # A day partition that gets a second load is reread in full; reprocessing is idempotent.
        increments = {
            entity.name: cast_to_entity_schema(table.read(changed_days), entity)
            for entity, table in tables.items()
            if (changed_days := table.changed_partitions(checkpoint[entity.name]))
        }
        merge_increment(
            silver, get_dimensions(bronze), increments, progress, bronze.sales
        )

    def _update_quarantine(self) -> None:
        jobs = [partial(follow, self.silver(), self.quarantine(), invalid_sales)]
        for entity in ENTITIES:
            select_keyless = partial(keyless_rows, entity=entity)
            jobs.append(
                partial(
                    follow, self.bronze(entity), self.keyless(entity), select_keyless
                )
            )
        run_concurrently(self.spark, jobs)

    def _check_silver(self, rules: Sequence[Rule], on_fail: str) -> None:
        """Validate Silver if Gold is stale, scanning all months since duplicates can span them."""
        silver = self.silver()
        rules = list(get_applicable_rules(rules, silver.read(), silver.name).values())
        if not (rules and find_stale_partitions(silver, self.gold())):
            return
        # Ruling out duplicates shuffles far less data than counting failures per ID.
        unique_key_rules = [rule for rule in rules if rule.unique == (SALES.key,)]
        if unique_key_rules and not has_duplicates(silver.read(), SALES.key):
            rules = [
                replace(rule, unique=()) if rule in unique_key_rules else rule
                for rule in rules
            ]
        run_quality_gate(silver.read(), rules, on_fail)
