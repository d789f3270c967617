"""Each job that has expected-result SQL beside it returns exactly what the SQL returns
(as a multiset of rows, floats within 1e-6), run over the bundled tables at
scale 0.01."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from tabloom.plans import activity, checks, cleaning, eda, exports, features, relational, streams, upkeep

MODULES = [eda, cleaning, relational, features, activity, exports, checks, upkeep]
# Jobs run by a module other than the one holding their SQL.
ELSEWHERE = {
    "cdc_split": (streams.cdc_split, activity.CDC_SPLIT_SQL),
    "module_activity_stream": (streams.module_activity_stream, activity.MODULE_ACTIVITY_STREAM_SQL),
    "dedupe_action_log_stream": (streams.dedupe_action_log_stream, activity.DEDUPE_ACTION_LOG_STREAM_SQL),
    "file_registry_stream_upsert": (streams.file_registry_stream_upsert, activity.FILE_REGISTRY_UPSERT_SQL),
}


def pairs():
    out = dict(ELSEWHERE)
    for mod in MODULES:
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = getattr(mod, name[: -len("_SQL")].lower(), None)
                if callable(job) and name[: -len("_SQL")].lower() not in out:
                    out[name[: -len("_SQL")].lower()] = (job, getattr(mod, name))
    return sorted(out.items())


PAIRS = pairs()


def test_every_job_with_sql_is_found():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("name,pair", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_expected_sql(spark, sf001, name, pair):
    job, sql = pair
    got = job(spark, sf001).toPandas()
    want = duck(sql, sf001)
    assert_same_rows(got, want)
