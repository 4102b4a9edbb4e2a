"""Export the measures as a single CSV file for consumers without Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from wardmetrics.measures.yearly import MEASURE_KEY
from wardmetrics.sources import files
from wardmetrics.sources.scratch import scratch_folder

SCHEMA = (
    "measure_id string, measurement_year int, numerator bigint, denominator bigint, "
    "rate double, rate_unit string"
)


def write_measures_csv(measures: DataFrame, path: str) -> None:
    """Write a single CSV file sorted by measure and year, overwriting any previous export.

    There are at most five rows per calendar year, so a single partition is enough.
    """
    spark = measures.sparkSession
    parts_dir = f"{scratch_folder(spark, 'export')}/parts"
    (
        measures.withColumn("rate", expr("format_number(rate, '0.0###')"))
        .repartition(1)
        .sortWithinPartitions(*MEASURE_KEY)
        .write.csv(parts_dir, header=True, compression="none")
    )
    (part_file,) = (
        name for name in files.list_folder(spark, parts_dir) if name.endswith(".csv")
    )
    files.copy_file(spark, f"{parts_dir}/{part_file}", path)


def read_measures_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV file and add a 1-based ``line_number`` to each data row."""
    # multiLine makes the file non-splittable, so the generated ids are consecutive.
    df = spark.read.csv(path, SCHEMA, header=True, multiLine=True, mode="FAILFAST")
    return df.select((monotonically_increasing_id() + 1).alias("line_number"), "*")
