import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from crashlens.llm.components import staged


def test_large_rows_are_staged_in_small_row_groups(spark):
    row = F.expr("array_join(transform(sequence(1, 8000), k -> sha2(cast(id * 10000 + k as string), 256)), '')").alias("text")
    table = staged(spark, spark.range(0, 120, 1, 1).select("id", row), "large-rows")
    [path] = [f.removeprefix("file:") for f in table.inputFiles()]
    footer = pq.ParquetFile(glob.glob(path)[0]).metadata
    groups = [footer.row_group(k) for k in range(footer.num_row_groups)]
    assert sum(group.num_rows for group in groups) == 120
    assert max(group.total_byte_size for group in groups) < 32 << 20
