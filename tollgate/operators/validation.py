"""Tenant configuration rules, reporting every violation at once.

Rules per entry, in entry order:

- ``no_tenants``: the config has no entries at all (one row, no entry id);
- ``missing_name_or_key``: name NULL or empty, or api_key NULL or empty;
- ``duplicate_api_key``: api_key equals a key (either slot) of an earlier entry;
- ``same_keys``: api_key2 is set and equals the entry's own api_key;
- ``duplicate_api_key2``: api_key2 is set and equals a key of an earlier entry;
- ``bad_rate``: events_per_sec NULL or <= 0;
- ``bad_burst``: burst NULL or <= 0.

Keys compare exactly; a name of blanks only is allowed.  Duplicates are
found with one aggregate per distinct key, never by pairing entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES = (
    "no_tenants",
    "missing_name_or_key",
    "duplicate_api_key",
    "same_keys",
    "duplicate_api_key2",
    "bad_rate",
    "bad_burst",
)


def _set(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


def validate_entries(entries: DataFrame, id_col: str, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Violations (``*group_cols, id_col, tenant, rule``) of each config.

    A config is the set of entries sharing ``group_cols`` (the whole table
    when empty); "earlier" means a lower ``id_col`` in the same config.
    """
    groups = list(group_cols)
    keys = entries.select(
        *groups,
        F.col(id_col).alias("_entry"),
        F.posexplode(F.array("api_key", "api_key2")).alias("_slot", "_key"),
    ).where(F.col("_key").isNotNull() & (F.col("_key") != ""))
    first_owner = keys.groupBy(*groups, "_key").agg(F.min("_entry").alias("_first"))

    def earlier_owner(key_col: str, alias: str) -> DataFrame:
        return first_owner.withColumnRenamed("_key", key_col).withColumnRenamed("_first", alias)

    e = entries.join(earlier_owner("api_key", "_first1"), [*groups, "api_key"], "left").join(
        earlier_owner("api_key2", "_first2"), [*groups, "api_key2"], "left"
    )
    entry = F.col(id_col)
    checks = [
        F.when(~_set("tenant") | ~_set("api_key"), F.lit("missing_name_or_key")),
        F.when(_set("api_key") & (F.col("_first1") < entry), F.lit("duplicate_api_key")),
        F.when(_set("api_key2") & (F.col("api_key2") == F.col("api_key")), F.lit("same_keys")),
        F.when(_set("api_key2") & (F.col("_first2") < entry), F.lit("duplicate_api_key2")),
        F.when(F.coalesce(F.col("events_per_sec") <= 0, F.lit(True)), F.lit("bad_rate")),
        F.when(F.coalesce(F.col("burst") <= 0, F.lit(True)), F.lit("bad_burst")),
    ]
    return e.select(
        *groups, entry.alias(id_col), "tenant", F.explode(F.array_compact(F.array(*checks))).alias("rule")
    )


def validate_tenants(tenants: DataFrame) -> DataFrame:
    """Violations of the running config; a config with no entries gives one row."""
    per_entry = validate_entries(tenants, "tenant_id")
    empty = tenants.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0).select(
        F.lit(None).cast("int").alias("tenant_id"),
        F.lit(None).cast("string").alias("tenant"),
        F.lit("no_tenants").alias("rule"),
    )
    return per_entry.unionByName(empty)


def validate_drafts(drafts: DataFrame) -> DataFrame:
    """Violations per proposed draft (each draft_id is one whole config)."""
    return validate_entries(drafts, "entry_no", ("draft_id",))

