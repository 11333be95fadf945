"""Batch refresh that builds the fourteen warehouse tables from a raw log in a full, partial or resumed run.

Downstream tables are built only from persisted tables, so any stage can run independently and an
interrupted run can be resumed. The raw log is not needed once the clean table exists.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.errors import InputError, MissingTableError, StaleTableError
from tillroll.functions.exact import total
from tillroll.functions.lines import RETURN, SALE, line_value
from tillroll.operators import cohorts, geography, model, products, rfm
from tillroll.operators.cleaning import clean_and_sort_by_date, sales
from tillroll.scale.parallel import map_concurrently
from tillroll.sources.inputs import Lookups
from tillroll.sources.warehouse import TABLES, Warehouse

logger = logging.getLogger(__name__)

BUILT, KEPT = "built", "kept"


@dataclass(frozen=True)
class BuildSpec:
    """Build definition for a table. `build` receives the Refresh, then one DataFrame per table in `inputs`."""

    stage: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]


_CLEAN_INPUTS = ("clean_retail",)
_SCORED_INPUTS = ("clean_retail", "customer_rfm")
_COHORT_COUNT_INPUTS = ("cohort_counts",)

BUILD_SPECS = {
    "clean_retail": BuildSpec(
        "clean", (), lambda refresh: clean_and_sort_by_date(refresh.log)
    ),
    "customer_rfm": BuildSpec(
        "rfm", _CLEAN_INPUTS, lambda _, clean: rfm.customer_segments(sales(clean))
    ),
    "country_revenue": BuildSpec(
        "geography",
        _CLEAN_INPUTS,
        lambda _, clean: geography.country_revenue(sales(clean)),
    ),
    "segment_by_country": BuildSpec(
        "geography",
        _SCORED_INPUTS,
        lambda _, clean, scores: geography.segment_by_country(sales(clean), scores),
    ),
    "product_affinity": BuildSpec(
        "products",
        _SCORED_INPUTS,
        lambda refresh, clean, scores: products.product_affinity(
            sales(clean),
            scores,
            refresh.lookups.service_codes,
            refresh.products_per_segment,
        ),
    ),
    "cohort_counts": BuildSpec(
        "cohorts", _CLEAN_INPUTS, lambda _, clean: cohorts.cohort_counts(sales(clean))
    ),
    "cohort_retention": BuildSpec(
        "cohorts",
        _COHORT_COUNT_INPUTS,
        lambda _, counts: cohorts.cohort_retention(counts),
    ),
    "cohort_retention_long": BuildSpec(
        "cohorts",
        _COHORT_COUNT_INPUTS,
        lambda _, counts: cohorts.cohort_retention_long(counts),
    ),
    "dim_date": BuildSpec(
        "model", _CLEAN_INPUTS, lambda _, clean: model.dim_date(clean)
    ),
    "dim_customer": BuildSpec(
        "model",
        _SCORED_INPUTS,
        lambda refresh, clean, scores: model.dim_customer(
            clean, scores, refresh.lookups.country_codes
        ),
    ),
    "dim_segment": BuildSpec(
        "model", _CLEAN_INPUTS, lambda refresh, _: refresh.lookups.segment_catalog
    ),
    "dim_product": BuildSpec(
        "model",
        _CLEAN_INPUTS,
        lambda refresh, clean: model.dim_product(clean, refresh.lookups.service_codes),
    ),
    "fact_sales": BuildSpec(
        "model", _CLEAN_INPUTS, lambda _, clean: model.fact_sales(clean)
    ),
    "fact_returns": BuildSpec(
        "model", _CLEAN_INPUTS, lambda _, clean: model.fact_returns(clean)
    ),
}
STAGES = tuple(dict.fromkeys(spec.stage for spec in BUILD_SPECS.values()))


@dataclass(frozen=True)
class Refresh:
    """Builds the tables of a warehouse. Only the clean stage needs the raw `log`.

    `shortcuts` maps a table name to a cheaper builder that returns the same rows as its BuildSpec.
    """

    warehouse: Warehouse
    lookups: Lookups
    log: DataFrame | None = None
    products_per_segment: int = 10
    shortcuts: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)

    def run(
        self, stages: Sequence[str] = STAGES, resume: bool = False
    ) -> dict[str, str]:
        """Write the tables of `stages` and return the action taken for each: 'built' or 'kept'.

        Pass a table name instead of a stage to write only that table. With `resume`, a completed
        table is skipped unless one of its inputs has changed since it was built. A missing or
        stale input raises an error before anything is overwritten.
        """
        unknown = [
            stage
            for stage in stages
            if stage not in STAGES and stage not in BUILD_SPECS
        ]
        if unknown:
            raise InputError(
                f"unknown stages {unknown}; choose from {', '.join(STAGES)}, or name a table"
            )
        actions: dict[str, str] = {}
        for name, spec in BUILD_SPECS.items():
            if spec.stage in stages or name in stages:
                is_stale = BUILT in map(actions.get, spec.inputs)
                actions[name] = (
                    KEPT if resume and not is_stale and self.is_current(name) else BUILT
                )

        pending = [name for name, action in actions.items() if action == BUILT]
        self._require_inputs(pending)
        while pending:
            ready = [
                name
                for name in pending
                if set(pending).isdisjoint(BUILD_SPECS[name].inputs)
            ]
            map_concurrently(self.warehouse.spark, self._build, ready)
            pending = [name for name in pending if name not in ready]
        return actions

    def is_current(self, name: str) -> bool:
        """Return whether a table and all its upstream tables are complete and built from their current inputs."""
        if not self.warehouse.has(name) or not all(
            map(self.is_current, BUILD_SPECS[name].inputs)
        ):
            return False
        table_build = self.warehouse.build_of(name)
        source_builds = {
            source: self.warehouse.build_of(source)
            for source in BUILD_SPECS[name].inputs
        }
        return all(
            (build.id, build.loads)
            == (table_build.inputs.get(source), table_build.loads)
            for source, build in source_builds.items()
        )

    def _require_inputs(self, targets: Sequence[str]) -> None:
        if "clean_retail" in targets and self.log is None:
            raise MissingTableError(
                "table clean_retail has to be built, but no raw invoice log was given"
            )
        required_by = {
            dependency: BUILD_SPECS[name].stage
            for name in reversed(targets)
            for dependency in BUILD_SPECS[name].inputs
        }
        for dependency in (
            name for name in BUILD_SPECS if name in required_by and name not in targets
        ):
            error_prefix = (
                f"stage {required_by[dependency]} needs table {dependency}, which is"
            )
            if not self.warehouse.has(dependency):
                raise MissingTableError(
                    f"{error_prefix} missing from {self.warehouse.root}"
                )
            if not self.is_current(dependency):
                raise StaleTableError(
                    f"{error_prefix} out of date; run stage {BUILD_SPECS[dependency].stage} as well"
                )

    def _build(self, name: str) -> None:
        spec = BUILD_SPECS[name]
        shortcut = self.shortcuts.get(name)
        df = (
            shortcut()
            if shortcut
            else spec.build(self, *map(self.warehouse.read, spec.inputs))
        )
        self.warehouse.write(name, df, spec.inputs)
        logger.info("wrote %s", self.warehouse.path(name))


def report_line_counts(log: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Log and return the raw line count and the stored counts of clean lines, sales and returns."""
    counts_by_type = dict(
        warehouse.read("clean_retail").groupBy("TransactionType").count().collect()
    )
    counts = {
        "raw": log.count(),
        "clean": sum(counts_by_type.values()),
        "sales": counts_by_type.get(SALE, 0),
        "returns": counts_by_type.get(RETURN, 0),
    }
    logger.info(
        "%(raw)d raw lines gave %(clean)d clean ones: %(sales)d sales and %(returns)d returns",
        counts,
    )
    return counts


def summarise_tables(
    warehouse: Warehouse, table_names: Iterable[str] = tuple(TABLES)
) -> DataFrame:
    """Return the TableName, RowCount, ColumnCount and monetary ControlTotal of each stored table."""

    def summarise_table(name: str) -> DataFrame:
        df = warehouse.read(name)
        return df.agg(
            F.lit(name).alias("TableName"),
            F.count("*").alias("RowCount"),
            F.lit(len(df.columns)).alias("ColumnCount"),
            _control_total(name, df.columns).cast("double").alias("ControlTotal"),
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(warehouse.spark, summarise_table, table_names),
    )


def _control_total(name: str, columns: Sequence[str]) -> Column:
    if name == "clean_retail":
        return total(line_value())
    amount_columns = [column for column in ("Monetary", "Revenue") if column in columns]
    return total(amount_columns[0]) if amount_columns else F.lit(None)
