from tillhouse.plans.compaction import compact_warehouse
from tillhouse.sources.files import HadoopPath
from tillhouse.sources.tables import TableStore


def test_compaction_merges_files_and_preserves_row_order(shuffling_spark, folder):
    store = TableStore(HadoopPath(shuffling_spark, folder.path))
    for start in (0, 100, 200):
        sales_df = shuffling_spark.range(start, start + 100, numPartitions=1).toDF(
            "sales_key"
        )
        with store.release() as release:
            release.write(store.name_for_adding("fact_sales"), sales_df)
    assert tuple(compact_warehouse(store).first()) == ("fact_sales", 3, 3, 1, 1)
    assert [row.sales_key for row in store.read("fact_sales").collect()] == list(
        range(300)
    )
