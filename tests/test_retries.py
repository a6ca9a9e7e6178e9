"""Tests that retrying partially completed tasks, as after executor loss, does not change results."""

from pathlib import Path

from pyspark import TaskContext
from pyspark.sql.functions import col

from tests.support import assert_same_rows, table_rows
from webentities.operators.ranking import number_rows
from webentities.sources.archives import unpack_files
from webentities.sources.batches import BatchLog
from webentities.sources.tables import load


def fail_first_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("a made-up loss of the executor")

    return df.mapInArrow(inject_failure, df.schema)


def test_row_numbers_have_no_gaps_or_duplicates_after_retry(unmerged):
    values = fail_first_attempt(
        unmerged.range(30_000, numPartitions=2).select(
            (col("id") * 7919 % 30_000).alias("value")
        )
    )
    assert_same_rows(
        number_rows(values, ["value"], "no").rows, [(i, i) for i in range(30_000)]
    )


def test_batch_contains_each_row_exactly_once_after_retry(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path))
    with log.append("only") as batch_dir:
        fail_first_attempt(spark.range(30_000, numPartitions=2)).write.parquet(
            f"{batch_dir}/rows"
        )
    assert_same_rows(log.read("rows", "id bigint"), [(i,) for i in range(30_000)])


def test_unpacked_files_are_complete_after_retry(spark, odd_dir, tmp_path):
    output_dir = Path(
        unpack_files(
            fail_first_attempt(load(spark, odd_dir, "archive_files")),
            str(tmp_path / "crawl"),
        )
    )
    actual = {
        str(path.relative_to(output_dir)): path.read_bytes()
        for path in output_dir.rglob("*")
        if path.is_file()
    }
    assert actual == {
        row["file_path"]: row["content"] for row in table_rows(odd_dir, "archive_files")
    }
