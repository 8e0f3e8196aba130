"""Tenant config rules: one violation per broken rule, every entry reported."""

from tests.builders import tenants_df
from tollgate.operators import validation
from tollgate.schemas import TENANT_DRAFTS


def rules(df):
    return sorted((r[0], r["rule"]) for r in df.collect())


def test_each_rule_once(spark):
    t = tenants_df(spark, [
        (0, "ok", "a", None, 1.0, 1),
        (1, "", "b", None, 1.0, 1),  # blank name
        (2, "x", "", None, 1.0, 1),  # blank key
        (3, "y", "a", None, 1.0, 1),  # repeated key
        (4, "z", "c", "c", 1.0, 1),  # equal keys
        (5, "w", "d", "b", 1.0, 1),  # second key already used
        (6, "v", "e", None, 0.0, 1),  # rate 0
        (7, "u", "f", None, 1.0, 0),  # burst 0
        (8, "   ", "g", "", 1.0, 1),  # blank-only names are allowed
    ])
    assert rules(validation.validate_tenants(t)) == [
        (1, "missing_name_or_key"), (2, "missing_name_or_key"), (3, "duplicate_api_key"),
        (4, "same_keys"), (5, "duplicate_api_key2"), (6, "bad_rate"), (7, "bad_burst"),
    ]


def test_no_tenants(spark):
    t = tenants_df(spark, [])
    assert [(r["tenant_id"], r["rule"]) for r in validation.validate_tenants(t).collect()] == [(None, "no_tenants")]


def test_drafts_do_not_conflict_across_drafts(spark):
    d = spark.createDataFrame([
        (1, 0, "a", "k1", None, 1.0, 1), (1, 1, "b", "k2", "k1", 1.0, 1),
        (2, 0, "a", "k1", None, 1.0, 1), (2, 1, "c", "k1", None, None, None),
    ], TENANT_DRAFTS)
    got = sorted((r.draft_id, r.entry_no, r.rule) for r in validation.validate_drafts(d).collect())
    assert got == [(1, 1, "duplicate_api_key2"), (2, 1, "bad_burst"), (2, 1, "bad_rate"), (2, 1, "duplicate_api_key")]
