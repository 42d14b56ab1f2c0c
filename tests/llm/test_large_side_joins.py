"""Check that reports are identical under broadcast joins and the salted shuffle joins used for large corpora."""

import pytest

from holdfast.llm.queries import near_duplicate_groups, url_verdicts
from tests.llm.support import sort_null_safe


@pytest.mark.parametrize("report", [near_duplicate_groups, url_verdicts])
def test_report_is_unchanged_without_broadcast_joins(
    spark, sample_data, request, report
):
    expected = sort_null_safe(report(spark, sample_data).collect())
    request.getfixturevalue("no_broadcasts")
    assert expected and sort_null_safe(report(spark, sample_data).collect()) == expected
