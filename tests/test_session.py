import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from roadmart.session import BATCH_KEY, stored


def _wide_rows(spark, n, size):
    """Made-up rows of ``size`` bytes that don't compress."""
    digits = F.transform(F.sequence(F.lit(1), F.lit(size // 64)), lambda k: F.sha2(F.concat_ws(" ", "id", k), 256))
    return spark.range(0, n, 1, 1).select("id", F.array_join(digits, "").alias("text"))


def test_stored_hands_wide_rows_to_python_by_a_few_megabytes(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    rows = _wide_rows(spark, 40, 1 << 19)
    before = spark.conf.get(BATCH_KEY, None)
    found = [row.size for row in stored(rows.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) >= 40 << 19
    assert max(found) < 6 << 20
    assert spark.conf.get(BATCH_KEY, None) == before


def test_stored_keeps_a_lower_limit_of_the_session(spark):
    def rows_of(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    spark.conf.set(BATCH_KEY, str(1 << 19))
    try:
        found = [row.n for row in stored(_wide_rows(spark, 6, 1 << 19).mapInArrow(rows_of, "n long"), "rows").collect()]
        assert spark.conf.get(BATCH_KEY) == str(1 << 19)
    finally:
        spark.conf.unset(BATCH_KEY)
    assert found == [1] * 6


def test_stored_writes_wide_rows_in_several_row_groups(spark):
    table = stored(_wide_rows(spark, 90, 1 << 20), "wide")
    files = [name.removeprefix("file://") for name in table.inputFiles()]
    groups = [pq.ParquetFile(name).metadata.row_group(k).total_byte_size
              for name in files for k in range(pq.ParquetFile(name).metadata.num_row_groups)]
    assert len(groups) > 1
    assert max(groups) < 48 << 20
