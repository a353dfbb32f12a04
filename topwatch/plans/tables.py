"""Access to a folder of Parquet tables by table name."""

from pyspark.sql import DataFrame, SparkSession

from topwatch import sources


class Tables:
    """The tables of one folder: ``recharge_log``, ``province_dim``,
    ``offset_ledger``, ``kpi_store``, ``wordcount`` and ``wordcount_edits``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return sources.table_path(self.folder, name)

    def recharge_log(self) -> DataFrame:
        return sources.read_recharge_log(self.spark, self.path("recharge_log"))

    def province_dim(self) -> DataFrame:
        return sources.read_province_dim(self.spark, self.path("province_dim"))

    def offset_ledger(self) -> DataFrame:
        return sources.read_offset_ledger(self.spark, self.path("offset_ledger"))

    def kpi_store(self) -> DataFrame:
        return sources.read_kpi_store(self.spark, self.path("kpi_store"))

    def wordcount(self) -> DataFrame:
        return sources.read_wordcount(self.spark, self.path("wordcount"))

    def wordcount_edits(self) -> DataFrame:
        return sources.read_wordcount_edits(self.spark, self.path("wordcount_edits"))
