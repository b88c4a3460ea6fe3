from datetime import date

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, metered
from topicloom.plans.archive import PostArchive


def test_commit_does_not_shuffle_text_of_unchanged_posts(
    spark, out_dir, limit_broadcasts
):
    def commit_posts(ids_df, day):
        digests = (
            F.sha2(F.concat_ws(" ", "id", F.lit(day), F.lit(salt)), 512)
            for salt in range(8)
        )
        landed_at = F.lit(date(2024, 3, day)).cast("timestamp_ntz")
        posts_df = ids_df.select("id", landed_at, F.concat(*digests)).toDF(
            "post_id", "landed_at", "text"
        )
        archive.commit(posts_df, date(2024, 3, day), day)

    archive = PostArchive(spark, out_dir)
    commit_posts(spark.range(1), 1)
    commit_posts(spark.range(0, 10_000, 2), 2)
    limit_broadcasts(10_000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with metered(spark) as metrics:
            commit_posts(spark.range(0, 10_000, 125), 3)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    change_counts_df = archive.log.read().select(
        "version_no", "n_inserted", "n_updated"
    )
    assert_rows_equal(change_counts_df, [(1, 1, 0), (2, 4999, 1), (3, 40, 40)])
    assert metrics["bytes_shuffled"] < 5000 * 1024 / 5
