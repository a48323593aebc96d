"""Model registry: each model's dependencies, transformation and storage settings."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.models import analytics, intermediate, marts
from tillhouse.sources.tables import Formulas, Table
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Model:
    """A model definition. ``compute`` takes the upstream models in ``reads``, then today's date if ``dated``.

    A model without a ``layer`` is ephemeral: it is computed wherever it is read. A materialized model is
    partitioned by the period of ``time_column``, and its files are sorted by ``sort_by``. A ``stamped``
    model also supports incremental merges, so each row records which run wrote it. ``tags`` select models for a run.
    For ``arrived_at`` and ``derived``, see ``Table``.
    """

    name: str
    compute: Callable[..., DataFrame] | None
    reads: tuple[str, ...]
    layer: str | None = None
    time_column: str | None = None
    sort_by: tuple[str, ...] = ()
    arrived_at: str | None = None
    derived: Callable[[], Formulas] = dict
    dated: bool = False
    stamped: bool = False
    tags: frozenset[str] = frozenset()

    def table(self, warehouse: Warehouse) -> Table:
        """Return the model's warehouse table."""
        return warehouse.table(
            self.layer, self.name, self.time_column, self.sort_by, self.arrived_at
        )


WIDE_TABLE_TAGS = frozenset({"analytics", "bi_ready"})

# Models depend only on earlier tiers. Staging is loaded from raw rows and has no upstream model.
# It is sorted by event type because most consumers read only fulfilments, a small share of all events.
# The wide tables are sorted by their lookup key.
TIERS = (
    (
        Model(
            "stg_events",
            None,
            (),
            "staging",
            "event_at",
            ("event_type",),
            arrived_at="loaded_at",
            stamped=True,
        ),
    ),
    (
        Model("int_session_events", intermediate.session_events, ("stg_events",)),
        Model(
            "int_customer_purchase_history",
            intermediate.purchase_history,
            ("stg_events",),
        ),
        Model(
            "int_order_items_flattened",
            intermediate.order_items_flattened,
            ("stg_events",),
        ),
    ),
    (
        Model("fct_orders", marts.fct_orders, ("stg_events",), "marts"),
        Model("fct_order_items", marts.fct_order_items, ("stg_events",), "marts"),
        Model(
            "dim_customers",
            marts.dim_customers,
            ("stg_events",),
            "marts",
            dated=True,
            stamped=True,
        ),
    ),
    (
        Model(
            "analytics_orders",
            analytics.wide_orders,
            ("fct_orders", "dim_customers"),
            "analytics",
            "order_date",
            sort_by=("order_id",),
            derived=analytics.derived_order_columns,
            tags=WIDE_TABLE_TAGS,
        ),
    ),
    (
        Model(
            "analytics_order_items",
            analytics.wide_order_items,
            ("fct_order_items", "analytics_orders"),
            "analytics",
            "order_date",
            sort_by=("order_id",),
            derived=analytics.derived_line_columns,
            tags=WIDE_TABLE_TAGS,
        ),
        Model(
            "analytics_customer_summary",
            analytics.customer_summary,
            ("dim_customers", "fct_orders", "fct_order_items"),
            "analytics",
            sort_by=("customer_id",),
            dated=True,
            tags=WIDE_TABLE_TAGS,
        ),
    ),
)
MODELS = {model.name: model for tier in TIERS for model in tier}


class Models:
    """Lazy lookup of model DataFrames by name: ``models["fct_orders"]``.

    ``get_precomputed`` returns a model's existing DataFrame, or None if the model must be computed.
    """

    def __init__(self, today: date, get_precomputed: Callable[[str], DataFrame | None]):
        self.today = today
        self._ready = get_precomputed
        self._rows: dict[str, DataFrame] = {}

    @classmethod
    def from_events(cls, events: DataFrame, today: date) -> "Models":
        """Expose all models as lazy plans over staged events."""
        return cls(today, {"stg_events": events}.get)

    @classmethod
    def stored_in(cls, warehouse: Warehouse, today: date) -> "Models":
        """Read materialized models from the warehouse, each as of its first access, and compute the rest from them."""
        return cls(
            today,
            lambda name: (
                MODELS[name].table(warehouse).read() if MODELS[name].layer else None
            ),
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._rows:
            precomputed = self._ready(name)
            self._rows[name] = (
                self.compute(name) if precomputed is None else precomputed
            )
        return self._rows[name]

    def compute(self, name: str) -> DataFrame:
        """Recompute the model from its upstream models."""
        model = MODELS[name]
        inputs = [self[dependency] for dependency in model.reads]
        return (
            model.compute(*inputs, self.today)
            if model.dated
            else model.compute(*inputs)
        )

    def feed(self, report: Callable[..., DataFrame]) -> DataFrame:
        """Call a report, injecting models by parameter name, and ``today`` if the report accepts it."""
        parameters = inspect.signature(report).parameters
        kwargs = {name: self[name] for name in parameters if name in MODELS}
        return (
            report(**kwargs, today=self.today)
            if "today" in parameters
            else report(**kwargs)
        )
