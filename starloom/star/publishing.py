"""Append core sales to the sales fact table, from a batch load or from a stream.

Either way, each sale is inserted once, with its date key and with foreign keys that all resolve.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.core.entities import add_date_attributes
from starloom.functions.calendar import is_known_day
from starloom.functions.sql import UNKNOWN_KEY, project
from starloom.model import core, star
from starloom.operators.joins import semi_join, not_among, union
from starloom.operators.sieve import get_candidate_keys, split_possible_duplicates
from starloom.plans.adoption import adopt_attached_tables
from starloom.plans.defaults import load_default_members
from starloom.plans.steps import StepInput, Insert, LoadResult
from starloom.plans.writes import prepare_new_rows
from starloom.sources.scratch import checkpoint
from starloom.sources.warehouse import Warehouse
from starloom.star import dimensions, facts


@dataclass(frozen=True, kw_only=True)
class _PublishSales(Insert):
    def append(self, warehouse: Warehouse, sales: DataFrame) -> LoadResult:
        """Publish ``sales``, which may have duplicate ids, instead of the unread core sales."""
        _add_missing_dates(warehouse, sales)
        new_sales = _get_unpublished_sales(warehouse, sales, ids_may_repeat=True)
        rows = self.build(new_sales, *map(warehouse.read, self.whole))
        return self._load(warehouse, StepInput(rows, [sales], {}))

    def _prepared(
        self, warehouse: Warehouse, *unread: DataFrame
    ) -> tuple[DataFrame, ...]:
        (sales,) = unread
        _add_missing_dates(warehouse, sales)
        # The core load deduplicates by id, so only attached sales can contain duplicates.
        loads = warehouse.latest(core.SALES).loads_after(
            self._read_up_to(warehouse, core.SALES)
        )
        return (
            _get_unpublished_sales(warehouse, sales, any(load.path for load in loads)),
        )

    def _load(self, warehouse: Warehouse, incoming: StepInput) -> LoadResult:
        return self._insert(warehouse, incoming, self._audits(warehouse))


PUBLISH_SALES = _PublishSales(
    star.FCT_SALES,
    facts.sales_facts,
    new=(core.SALES,),
    whole=star.DIMENSIONS,
    verify_links=True,
)


def publish_sales(warehouse: Warehouse) -> LoadResult:
    """Append the unread core sales to the fact table, using the current dimensions."""
    prepare_dimensions(warehouse)
    return PUBLISH_SALES.run(warehouse)


def prepare_dimensions(warehouse: Warehouse) -> None:
    """Run plan setup for a standalone fact load: add default members and adopt date tables."""
    load_default_members(warehouse, [core.SEASONS, core.DATES, *star.DIMENSIONS])
    adopt_attached_tables(warehouse, [core.DATES, star.DIM_DATES])


def _get_unpublished_sales(
    warehouse: Warehouse, sales: DataFrame, ids_may_repeat: bool
) -> DataFrame:
    """Return the first sale for each unpublished id. Only possible duplicates are shuffled."""
    fact = star.FCT_SALES
    if not ids_may_repeat and not warehouse.latest(fact).loads:
        return sales
    existing_keys = get_candidate_keys(warehouse.read(fact), sales, fact.natural_key)
    unique_sales, possible_duplicates = split_possible_duplicates(
        sales, {name: name for name in fact.natural_key}, existing_keys
    )
    unmatched = not_among(possible_duplicates, existing_keys, fact.natural_key)
    return union(
        [unique_sales, facts.first_sales(unmatched) if ids_may_repeat else unmatched]
    )


def _add_missing_dates(warehouse: Warehouse, sales: DataFrame) -> None:
    """Insert missing order dates into the date dimension and its core entity."""
    order_dates = project(
        sales.filter(is_known_day("order_dt")), full_date="order_dt"
    ).distinct()
    missing_dates = checkpoint(
        not_among(order_dates, warehouse.read(star.DIM_DATES), ["full_date"])
    )
    if missing_dates.isEmpty():
        return
    missing_from_core = not_among(
        missing_dates, warehouse.read(core.DATES), ["full_date"]
    )
    core_rows = add_date_attributes(
        project(missing_from_core, "full_date", season_surr_id=UNKNOWN_KEY)
    )
    warehouse.write(core.DATES, prepare_new_rows(warehouse, core.DATES, core_rows))
    dim_rows = dimensions.dates(
        semi_join(warehouse.read(core.DATES), missing_dates, ["full_date"])
    )
    commit = warehouse.write(
        star.DIM_DATES, prepare_new_rows(warehouse, star.DIM_DATES, dim_rows)
    )
    warehouse.log.loaded(
        "load_dim_dates", commit.counts["rows"], "added the days of new sales"
    )
