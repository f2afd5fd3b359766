"""Queries against SQL stating their expected results, run by DuckDB over the same Parquet tables."""

import glob
import math
import os

import duckdb
import pytest

from ridgeline.plans import feed_reports as fr
from ridgeline.plans import listing_reports as lr
from ridgeline.plans import model_reports as mr

CASES = {
    "table_shape": (lr.table_shape, lr.TABLE_SHAPE_SQL),
    "dedup_exact": (lr.dedup_exact, lr.FIRST_OF_EXACT_COPIES_SQL),
    "dedup_features": (lr.dedup_features, lr.FIRST_OF_FEATURE_COPIES_SQL),
    "row_index": (lr.row_index, lr.KEPT_ROW_INDEX_SQL),
    "drop_columns": (lr.drop_columns, lr.WITHOUT_NAME_AND_TORQUE_SQL),
    "parse_mileage": (lr.parse_mileage, lr.MILEAGE_VALUES_SQL),
    "parse_engine": (lr.parse_engine, lr.ENGINE_VALUES_SQL),
    "parse_max_power": (lr.parse_max_power, lr.POWER_VALUES_SQL),
    "null_profile": (lr.null_profile, lr.GAPS_PER_COLUMN_SQL),
    "median_fit": (lr.median_fit, lr.EXACT_MEDIANS_SQL),
    "numeric_feature_summary": (lr.numeric_feature_summary, lr.NUMERIC_SUMMARY_SQL),
    "conflicting_price_groups": (lr.conflicting_price_groups, lr.CONFLICTING_PRICE_GROUPS_SQL),
    "duplicate_audit": (lr.duplicate_audit, lr.DUPLICATE_AUDIT_SQL),
    "raw_spelling_collisions": (lr.raw_spelling_collisions, lr.SPELLING_COLLISIONS_SQL),
    "category_level_counts": (lr.category_level_counts, lr.LEVEL_COUNTS_SQL),
    "null_profile_drift": (lr.null_profile_drift, lr.GAP_SHARE_DRIFT_SQL),
    "minimum_slice_year_km": (mr.minimum_slice_year_km, mr.YEAR_KM_RIDGE_PREDICTIONS_SQL),
    "cast_truncate": (mr.cast_truncate, mr.FILLED_TRUNCATED_ENGINE_SEATS_SQL),
    "median_impute": (mr.median_impute, mr.SCORE_ROWS_FILLED_WITH_TRAINING_MEDIANS_SQL),
    "feature_types": (lr.feature_types, lr.FEATURE_ROLES_SQL),
    "schema_compatibility": (lr.schema_compatibility, lr.SCHEMA_COMPATIBILITY_SQL),
    "clean_training_rows": (mr.clean_training_rows, mr.CLEANED_TRAINING_ROWS_SQL),
    "split_label": (mr.split_label, mr.FILLED_LABELS_SQL),
    "scaler_fit": (mr.scaler_fit, mr.MEANS_AND_POPULATION_DEVIATIONS_SQL),
    "onehot_fit": (mr.onehot_fit, mr.TEXT_LEVELS_SQL),
    "onehot_apply": (mr.onehot_apply, mr.SCORE_INDICATORS_SQL),
    "scaler_apply": (mr.scaler_apply, mr.STANDARDISED_SCORE_FEATURES_SQL),
    "repost_price_changes": (fr.repost_price_changes, fr.REPOST_CHANGES_SQL),
}


def _duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{tables_dir}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_expected_sql(spark, data_dir, which, name):
    tables_dir = f"{data_dir}/{which}"
    query, sql = CASES[name]
    got = query(spark, tables_dir)
    want = _duck(tables_dir).execute(sql).fetchall()
    got_rows = sorted((tuple(r) for r in got.collect()), key=repr)
    want_rows = sorted((tuple(r) for r in want), key=repr)
    assert len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        assert len(g) == len(w) and all(_same(x, y) for x, y in zip(g, w)), (g, w)
