"""Tests for directories with too many files to list on the driver. All images are synthetic."""

import pytest

from rackrank.session import PHOTOS_PER_READ
from rackrank.sources.image_folder import read_binary_files
from tests.support import assert_tables_equal, with_settings


@pytest.mark.side_by_side
def test_distributed_file_listing_matches_driver_listing(spark, tmp_path):
    for size, name in enumerate(
        ["a/0.jpg", "a/1.jpg", "b c/é.jpg", "a/.2.jpg", "3.jpg", "4.txt"]
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(b"x" * size)
    files_df = read_binary_files(
        with_settings(spark, {PHOTOS_PER_READ.key: 3}), str(tmp_path), suffix=".jpg"
    )
    assert not any(uri.endswith(".jpg") for uri in files_df.inputFiles())
    assert files_df.count() == 4
    assert_tables_equal(
        files_df, read_binary_files(spark, str(tmp_path), suffix=".jpg")
    )
