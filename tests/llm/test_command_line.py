import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import generate_text, table
from tests.support import assert_same_rows
from wardflow.llm.__main__ import main


def test_job_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    table(spark, [(1, generate_text(1, 40)), (2, "too short")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output_path = str(tmp_path / "verdicts")
    argv = ["rule_verdicts", str(tmp_path), "--to", output_path]
    main(argv)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv)
    assert_same_rows(
        spark.read.parquet(output_path).select("doc_id", "kept"),
        [(1, True), (2, False)],
    )
