"""Test that a table is repartitioned only when its file layout would leave most cores idle."""

from chalkline.llm.corpus import read_table
from tests.llm.support import documents, generate_text


def test_repartitions_single_row_group_but_not_many_files(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "1k")
    cores = spark.sparkContext.defaultParallelism
    docs = documents(spark, [(i, generate_text(i, 100)) for i in range(20 * cores)])

    def is_repartitioned(name, df):
        df.write.parquet(str(tmp_path / name / "documents.parquet"))
        loaded_df = read_table(spark, str(tmp_path / name), "documents")
        assert loaded_df.count() == 20 * cores
        return "Repartition" in loaded_df._jdf.queryExecution().analyzed().toString()

    assert is_repartitioned("one", docs.coalesce(1)) == (cores > 1)
    assert not is_repartitioned("many", docs.repartition(cores))
