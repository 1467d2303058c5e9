import pytest

from meterloom.llm import corpus
from tests.support import get_query_plan, collect_sorted_rows


@pytest.mark.parametrize(
    "sizes, joins",
    [([50, 1, 1], 1), ([2] * 10, 1), ([50] + [1] * 10, 3)],
    ids=["few", "all small", "one large"],
)
def test_join_groups_uses_minimum_number_of_joins(spark, monkeypatch, sizes, joins):
    monkeypatch.setattr(corpus, "_MOST_HOT_GROUPS", 4)
    expected = [
        (key, member, size) for key, size in enumerate(sizes) for member in range(size)
    ]
    members = spark.createDataFrame(
        [row[:2] for row in expected] + [(None, 0), (99, 0)], "key long, member long"
    )
    groups = spark.createDataFrame(list(enumerate(sizes)), "key long, size long")
    joined = corpus.join_groups(members, groups, "key", "size")
    assert get_query_plan(joined).split("\n\n")[0].count("Join") == joins
    assert collect_sorted_rows(joined) == expected
