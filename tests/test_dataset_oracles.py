"""Composed market queries and training rows agree with their DuckDB statements on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from oracle import duck, mismatches
from panelcast.plans import label_jobs as lj
from panelcast.plans import market_jobs as kj
from panelcast.plans import model_jobs as dj
from panelcast.plans import quality_jobs as qj

CASES = [
    ("build_market_features", kj.build_market_features, kj.BUILD_MARKET_FEATURES_SQL, ["ticker", "date"]),
    ("snapshot_as_of", kj.snapshot_as_of, kj.SNAPSHOT_AS_OF_SQL, ["ticker"]),
    ("training_set", dj.training_set, dj.TRAINING_SET_SQL, ["ticker", "date"]),
    ("feature_impute", dj.feature_impute, dj.FEATURE_IMPUTE_SQL, ["ticker", "date"]),
    ("feature_drift", qj.feature_drift, qj.FEATURE_DRIFT_SQL, ["feature", "year"]),
    ("walk_forward_folds", dj.walk_forward_folds, dj.WALK_FORWARD_FOLDS_SQL, ["window", "split"]),
    ("common_features", dj.common_features, dj.COMMON_FEATURES_SQL, ["window", "feature"]),
    ("fold_matrices", dj.fold_matrices, dj.FOLD_MATRICES_SQL, ["window", "split", "ticker", "date"]),
    ("select_by_anova", dj.select_by_anova, dj.SELECT_BY_ANOVA_SQL, ["feature"]),
    ("export_feature_matrix", kj.export_feature_matrix, kj.EXPORT_FEATURE_MATRIX_SQL, ["ticker", "date"]),
    ("upsert_columns", lj.upsert_columns, lj.UPSERT_COLUMNS_SQL, ["ticker", "date"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql, keys):
    from conftest import data_root

    data_dir = str(data_root() / folder)
    problems = mismatches(job(spark, data_dir), duck(data_dir), sql, keys, rel=1e-9, abs_=1e-9)
    assert not problems, problems


def test_label_distribution_matches_sql(spark):
    from conftest import data_root

    from panelcast.plans import label_jobs

    data_dir = str(data_root() / "sf0.01")
    got = label_jobs.label_distribution(spark, data_dir)
    assert not mismatches(got, duck(data_dir), dj.LABEL_DISTRIBUTION_SQL, ["label"])
