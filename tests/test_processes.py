"""Process-state queries against their reference statements."""

import pytest

from outlierlab.plans import processes as S
from tests.compare import compare_rows, duck_rows, spark_rows

CASES = [
    (S.process_event_hours, S.PROCESS_EVENT_HOURS_SQL),
    (S.standardized_process_states, S.STANDARDIZED_PROCESS_STATES_SQL),
    (S.process_state_transitions, S.PROCESS_STATE_TRANSITIONS_SQL),
    (S.process_transition_counts, S.PROCESS_TRANSITION_COUNTS_SQL),
    (S.process_transition_counts_anchored, S.PROCESS_TRANSITION_COUNTS_ANCHORED_SQL),
    (S.process_transition_scores_anchored, S.PROCESS_TRANSITION_SCORES_ANCHORED_SQL),
    (S.process_transition_outlier_detection, S.PROCESS_TRANSITION_OUTLIERS_SQL),
    (S.rarest_transitions_per_process, S.RAREST_TRANSITIONS_PER_PROCESS_SQL),
    (S.global_rarest_transitions, S.GLOBAL_RAREST_TRANSITIONS_SQL),
    (S.process_stay_outlier_detection, S.PROCESS_STAY_OUTLIERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    got = spark_rows(query(spark, folder))
    want = duck_rows(folder, sql)
    assert compare_rows(got, want, rel=1e-7) == []
