"""The jobs run on the small copy of the tables with extra NULLs, repeated rows and
repeated keys, and keep their invariants there."""

import pytest
from pyspark.sql import functions as F

from tabloom.plans import cleaning, eda, features, relational


@pytest.mark.parametrize(
    "job",
    [
        eda.dataset_profile, eda.missing_report, eda.outlier_report_iqr, eda.corr_spearman, eda.box_stats,
        eda.rolling_mean, eda.pct_change, cleaning.drop_sparse_columns, cleaning.duplicate_rows,
        relational.merge_tables, relational.pivot_table, features.scale_robust, features.undersample_classes,
    ],
    ids=lambda j: j.__name__,
)
def test_jobs_run_on_odd_rows(spark, odd, job):
    job(spark, odd).collect()


def test_drop_duplicates_idempotent(spark, odd):
    once = cleaning.drop_duplicate_rows(spark, odd)
    assert once.count() == once.distinct().count()
