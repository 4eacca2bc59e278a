import json

import pytest

from tabprep.plans.baselines import CurrentBaselines, import_documents
from tabprep.sources import versions
from tabprep.sources.documents import read_json_files
from tabprep.sources.tables import read_files_and_lines, read_table
from tabprep.sources.versions import current_version_folder, get_latest_version_number
from tests.support import assert_matches_sql, fail


def test_imports_valid_json_and_quarantines_malformed_files(spark, tmp_path, output):
    body = json.dumps(
        {"n_rows": 2, "numeric_stats": {"x": {"count": 2.0, "mean": 1.5}}}, indent=2
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "whole.json").write_text(body)
    # Deliberately truncate the JSON to make it malformed.
    (tmp_path / "in" / "cut.json").write_text(body[:-1])
    [row] = import_documents(
        read_json_files(spark, str(tmp_path / "in"), "baseline_id"), output
    ).collect()
    assert (row.column_name, row.n, row.mean, row.std) == ("x", 2, 1.5, None)
    assert (
        spark.read.parquet(f"{current_version_folder(spark, output)}/set_aside")
        .first()
        .body
        == body[:-1]
    )


def test_baseline_upsert_is_order_independent_idempotent_and_atomic(
    spark, odd, output, monkeypatch
):
    baselines, (files_df, lines_df) = CurrentBaselines(
        spark, output
    ), read_files_and_lines(spark, odd)
    baselines.add_files(files_df.filter("file_id % 2 = 1"), lines_df)
    rows_before = sorted(baselines.read().collect())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versions, "_commit", fail)
        baselines.add_files(files_df, lines_df)
    assert sorted(baselines.read().collect()) == rows_before

    baselines.add_documents(read_table(spark, odd, "saved_baselines"))
    baselines.add_files(files_df, lines_df)
    baselines.add_files(files_df.filter("file_id % 2 = 0"), lines_df)
    assert_matches_sql(baselines.read(), "baseline_upsert", odd)
