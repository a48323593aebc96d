"""Type 2 slowly changing dimension (SCD2) history for a keyed table.

Each version has its source row's columns, plus ``version_id``, ``opened_at`` (the time of the run that wrote it),
``valid_from`` and ``valid_to`` (null while the version is open).
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    md5,
    struct,
    when,
)

from tillhouse.functions.clock import moment
from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.sources.tables import DEFAULT_PARTITION, Table


def merge_scd2(
    history: Table,
    source: DataFrame,
    key_column: str,
    run_at: datetime,
    *,
    changed_at: str | None = None,
) -> None:
    """Merge ``source`` into the history, closing and opening versions in a single commit.

    ``source`` must have one row per non-null key. With ``changed_at``, a row counts as changed only if that
    column has increased, and it supplies ``valid_from``. Otherwise, any difference counts and
    ``valid_from`` is ``run_at``. Versions whose key is no longer in the source are closed at ``run_at``.

    ``history`` must be partitioned by ``valid_to``: a run reads and rewrites only the open versions.
    Repeating the last recorded run is a no-op.
    """
    last_run = history.notes.get("run_at", "")
    if run_at.isoformat() == last_run:
        return
    if run_at.isoformat() < last_run:
        raise ValueError(
            f"The history already reaches {last_run}; it can't take a run at {run_at}"
        )

    incoming = source.withColumns(
        {
            "version_id": md5(concat_ws("|", key_column, lit(run_at.isoformat()))),
            "opened_at": moment(run_at),
            "valid_from": col(changed_at) if changed_at else moment(run_at),
            "valid_to": lit(None).cast("timestamp_ntz"),
        }
    )
    metadata = {"run_at": run_at.isoformat()}
    if not history.exists:
        history.replace(incoming, metadata)
        return

    current = history.read({DEFAULT_PARTITION}).unionByName(
        incoming.limit(0), allowMissingColumns=True
    )
    incoming = current.limit(0).unionByName(incoming, allowMissingColumns=True)
    joined = current.select(key_column, struct("*").alias("old")).join(
        incoming.select(key_column, struct("*").alias("new")), key_column, "full"
    )
    old, new = col("old"), col("new")
    if changed_at:
        is_updated = new[changed_at] > old[changed_at]
    else:
        old_values, new_values = (
            struct(*(side[name].alias(name) for name in source.columns))
            for side in (old, new)
        )
        is_updated = old_values != new_values
    has_changed = old.isNull() | new.isNull() | is_updated
    closed_at = when(has_changed, coalesce(new["valid_from"], moment(run_at)))
    versions = array_compact(
        array(old.withField("valid_to", closed_at), when(has_changed, new))
    )
    history.swap({DEFAULT_PARTITION}, joined.select(inline(versions)), metadata)


def get_versions_as_of(versions: DataFrame, as_of: ColumnOrName) -> DataFrame:
    """Return the versions that were valid at the given point in time."""
    as_of = as_column(as_of)
    return versions.filter(
        (col("valid_from") <= as_of)
        & (col("valid_to").isNull() | (col("valid_to") > as_of))
    )
