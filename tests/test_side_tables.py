"""What jobs leave out of their results is stored and can be read back."""

import os

import pytest

from jobsift.functions.text import is_blank
from jobsift.plans import  collect
from jobsift.sources.layers import layer_root, read_latest
from jobsift.sources.tables import read_table


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def apart(spark, name):
    return read_latest(spark, layer_root(spark, name))


def test_unreadable_files(spark, small_dir):
    empty = {r.file_id for r in read_table(spark, small_dir, "feed_files").filter(is_blank("body")).collect()}
    for job, name in ((collect.feed_dir_records, "unreadable_files"), (collect.json_export_records, "unreadable_exports")):
        read = {r.file_id for r in job(spark, small_dir).select("file_id").distinct().collect()}
        unread = {r.file_id for r in apart(spark, name).collect()}
        assert empty <= unread and not unread & read
