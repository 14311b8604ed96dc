"""Output and checkpoint locations come from the session, never from the input folder."""

import os

from hirescope.session import checkpoint_dir, dataset_tag, output_path, warehouse_dir


def test_outputs_live_under_the_warehouse(spark):
    root = warehouse_dir(spark)
    path = output_path(spark, "/data/in/sf0.01/", "unique_postings")
    assert path.startswith(root)
    assert path.endswith(os.path.join("sf0.01", "unique_postings"))
    assert "/data/in" not in path


def test_checkpoint_folder_is_read_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir(spark) == configured


def test_dataset_tag_is_folder_safe():
    assert dataset_tag("/x/y/sf 0.1 (copy)/") == "sf_0.1__copy_"


def test_folders_of_one_name_share_no_outputs(spark):
    assert output_path(spark, "/a/tables", "x") != output_path(spark, "/b/tables", "x")
    assert output_path(spark, "/a/tables/", "x") == output_path(spark, "/a/tables", "x")
