"""Tests for the corpus query CLI and behaviour shared by all operators."""

from __future__ import annotations

from stayscore.llm.__main__ import main
from stayscore.llm.simhash import simhash
from tests.llm.corpus import read_table_rows


def test_cli_runs_query_and_writes_output(spark, small_data, tmp_path):
    main(
        ["token_counts", "--data", small_data, "--output", f"{tmp_path}/counts.parquet"]
    )
    assert len(read_table_rows(str(tmp_path), "counts")) == len(
        read_table_rows(small_data, "documents")
    )


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    # Synthetic text containing an invalid UTF-8 byte.
    df = spark.sql("SELECT string(X'61FF62') AS broken, 'a�b' AS mended")
    invalid_hash, replaced_hash = df.select(
        simhash("broken"), simhash("mended")
    ).first()
    assert invalid_hash == replaced_hash
