"""Tests for the corpus operator CLI."""

import pytest

from brandloom.llm import queries
from brandloom.llm.__main__ import JOBS, main
from tests.helpers import to_multiset, files_in


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__.replace("_", "-"), "--help"])
    assert "--output" in capsys.readouterr().out


def test_writes_output_and_refuses_to_overwrite(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    output = f"{tmp_path}/result"
    args = ["line-dedup", "--data-dir", str(tmp_path), "--output", output]
    main(args)
    assert to_multiset(spark.read.parquet(output)) == to_multiset(
        queries.line_dedup(spark, str(tmp_path))
    )
    files_before = files_in(output)
    with pytest.raises(SystemExit, match="2"):
        main(args)
    assert files_in(output) == files_before
