"""Parquet reader that enforces a declared schema."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coursegauge.sources.csv_files import trim_headers
from coursegauge.sources.schemas import require_columns


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the declared columns of a Parquet file or dataset, raising an error if any is missing.

    Spark would fill a missing column with nulls, so the names are validated against the first file's footer.
    Schema inference runs a Spark job and is used only if a column is not found there. It also resolves
    partition columns and names with leading or trailing whitespace.
    """
    df = spark.read.schema(schema).parquet(path)
    if _first_file_has_columns(df, schema.names):
        return df
    inferred_df = trim_headers(spark.read.parquet(path))
    require_columns(inferred_df.columns, schema.names, path)
    return inferred_df.select(
        *[F.col(field.name).cast(field.dataType) for field in schema]
    )


def _first_file_has_columns(df: DataFrame, column_names: list[str]) -> bool:
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return False
    apache = spark._jvm.org.apache
    first_file = apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    with closing(
        apache.parquet.hadoop.ParquetFileReader.open(
            spark._jsc.hadoopConfiguration(), first_file
        )
    ) as reader:
        file_schema = reader.getFileMetaData().getSchema()
    return all(file_schema.containsField(name) for name in column_names)
