import re

import pytest

from tests.support import assert_same_rows, session_settings
from wardflow.llm import frames
from wardflow.llm.frames import sparse_join


@pytest.fixture(autouse=True)
def no_automatic_broadcast(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "limit", [1000, 100, 3, 0], ids=["broadcast", "filter", "crowded filter", "plain"]
)
def test_sparse_join_matches_regular_join(spark, monkeypatch, how, limit):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", limit)
    left_df = spark.range(3000).selectExpr(
        "string(id) AS text", "nullif(id % 2500 - 1000, 7) AS doc_id"
    )
    right_df = spark.range(450).selectExpr(
        "nullif(id % 400 * 7 - 1200, 4) AS doc_id", "id % 2 AS mark"
    )
    assert_same_rows(
        sparse_join(left_df, right_df, "doc_id", how),
        left_df.join(right_df, "doc_id", how),
    )


def test_sparse_join_shuffles_few_unmatched_rows(spark, monkeypatch, capsys):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 100)
    unmatched_df = sparse_join(
        spark.range(50_000), spark.range(0, 50_000, 25), "id", "left_anti"
    )
    assert len(unmatched_df.collect()) == 48_000
    unmatched_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", capsys.readouterr().out
    )
    assert 2000 <= max(map(float, shuffle_row_counts)) < 3000
