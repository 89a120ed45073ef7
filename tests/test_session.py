import os

from custlens.session import path_exists


def test_path_exists_local_and_uri(spark, scratch):
    folder = os.path.join(scratch, "table")
    assert not path_exists(spark, folder)
    assert not path_exists(spark, "file:" + folder)
    spark.range(3).write.parquet(folder)
    assert path_exists(spark, folder)
    assert path_exists(spark, "file://" + folder)
    assert not path_exists(spark, os.path.join(folder, "absent"))
