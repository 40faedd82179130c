"""The three layer steps: bronze, silver and gold.

Each step reads the whole stored previous layer (or the raw batch for
bronze), writes its own layer and returns what it wrote, read back from
storage so later steps start from the stored table instead of recomputing
the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.functions.rules import DEFAULT_RULES, CleaningRules
from strata.operators.cleaning import clean
from strata.operators.dedup import bronze_batch
from strata.operators.marts import gold_marts, mart_grain, to_long
from strata.plans.store import TripStore
from strata.schema import TRIP_KEY
from strata.sources.raw import read_drifted_files


def _align(df: DataFrame, schema) -> DataFrame:
    """Add declared columns a batch lacks as NULL, in the declared order."""
    from pyspark.sql import functions as F
    cols = []
    for f in schema.fields:
        cols.append(F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def bronze_step(store: TripStore, raw: DataFrame, mode: str = "merge", null_safe: bool = False,
                stage_name: str | None = None) -> DataFrame:
    """Year and month of pickup, one row per trip key, then write bronze.

    ``mode`` is ``merge`` (upsert on the trip key, creating the layer when
    absent) or ``overwrite`` (full rebuild). Steps given a ``stage_name`` can
    be repeated after a stop without merging twice. Returns the deduplicated
    batch as written.
    """
    batch = _align(bronze_batch(raw, TRIP_KEY, in_order=True), store.trip_schema)
    stage = store.stage_path(f"{stage_name}-bronze") if stage_name else None
    if mode == "overwrite":
        store.bronze.overwrite(batch, in_order=True)
        return store.bronze.read()
    # The batch is unique on the key by construction, so no extra key check.
    store.bronze.upsert(batch, TRIP_KEY, null_safe=null_safe, check_keys=False, stage_path=stage, in_order=True)
    return batch


def build_bronze_from_files(store: TripStore, pattern: str) -> DataFrame:
    """Build bronze anew from all raw files that match ``pattern``, whatever their age and schema."""
    return bronze_step(store, read_drifted_files(store.spark, pattern), mode="overwrite")


def silver_step(store: TripStore, mode: str = "merge", null_safe: bool = False, rules: CleaningRules = DEFAULT_RULES,
                bronze: DataFrame | None = None, stage_name: str | None = None) -> DataFrame:
    """Valid rows of the whole stored bronze layer (or ``bronze``), written to silver."""
    source = store.bronze.read() if bronze is None else bronze
    batch = clean(source, rules)
    if mode == "overwrite":
        store.silver.overwrite(batch, in_order=bronze is None)
        return store.silver.read()
    stage = store.stage_path(f"{stage_name}-silver") if stage_name else None
    store.silver.upsert(batch, TRIP_KEY, null_safe=null_safe, check_keys=store.silver.exists() and not null_safe,
                        stage_path=stage, in_order=bronze is None)
    return batch


def compute_marts(silver: DataFrame) -> dict[str, DataFrame]:
    """The three marts from silver, via the shared (date, vendor, hour) grain.

    The grain is checkpointed: it is small (bounded by calendar, vendors and
    hours) and feeds three writes, so silver is scanned once.
    """
    grain = mart_grain(silver).checkpoint(eager=True)
    return gold_marts(grain)


def gold_step(store: TripStore, mode: str = "merge", null_safe: bool = False, publish: bool = True,
              silver: DataFrame | None = None, stage_name: str | None = None) -> DataFrame:
    """Marts from the whole stored silver layer, stored and optionally published.

    ``merge`` upserts each mart on its key (a day or vendor the batch lacks
    keeps its stored value); ``overwrite`` replaces each mart whole.
    Returns the stored marts in long form.
    """
    marts = compute_marts(store.silver.read() if silver is None else silver)
    for name, df in marts.items():
        table = store.marts[name]
        if mode == "overwrite":
            table.overwrite(df)
        else:
            stage = store.stage_path(f"{stage_name}-{name}") if stage_name else None
            table.upsert(df, null_safe=null_safe, check_keys=False, stage_path=stage)
    stored = {name: store.marts[name].read() for name in marts}
    if publish:
        publish_marts(store, stored)
    return to_long(stored)


def publish_marts(store: TripStore, marts: dict[str, DataFrame]) -> None:
    """Copy each stored mart to its serving table (truncate and reload)."""
    for name, df in marts.items():
        store.serving.publish(df, name)


def stored_marts_long(store: TripStore) -> DataFrame:
    return to_long({name: t.read() for name, t in store.marts.items()})
