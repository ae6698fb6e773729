"""Shared output folders."""

from sightline.session import new_output_path, shared_root


def test_outputs_go_under_the_shared_folder(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    a, b = new_output_path(spark, "x"), new_output_path(spark, "x")
    assert a != b and a.startswith(root + "/sightline/x/")
