"""The command line writes each result once, to a new folder."""

import tempfile

import pytest

from shoplens.__main__ import main


def test_page_jump_writes_a_new_folder_and_refuses_an_existing_one(spark, data_root):
    out = tempfile.mkdtemp(prefix="shoplens-cli-") + "/ratios"
    main(["page-jump", "--data", f"{data_root}/sf0.001", "--out", out])
    rows = spark.read.parquet(out)
    assert rows.columns == ["task_id", "page_jump", "ratio"]
    assert rows.count() == 6
    with pytest.raises(Exception):
        main(["page-jump", "--data", f"{data_root}/sf0.001", "--out", out])
