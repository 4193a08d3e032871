"""Reading base tables and stored inputs with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentmart import schemas

_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _fits(stored: T.DataType, declared: T.DataType) -> bool:
    """True when every stored value can be read as the declared type unchanged."""
    if stored == declared:
        return True
    if type(stored) in _INTEGRAL_WIDTH and type(declared) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(stored)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (stored.scale <= declared.scale
                and stored.precision - stored.scale <= declared.precision - declared.scale)
    if type(stored) in _INTEGRAL_WIDTH and isinstance(declared, T.DecimalType):
        digits = {1: 3, 2: 5, 4: 10, 8: 19}[_INTEGRAL_WIDTH[type(stored)]]
        return declared.precision - declared.scale >= digits
    if isinstance(stored, T.FloatType) and isinstance(declared, T.DoubleType):
        return True
    if isinstance(stored, (T.TimestampType, T.TimestampNTZType)) and isinstance(
            declared, (T.TimestampType, T.TimestampNTZType)):
        return type(stored) is type(declared)
    return False


def check_schema(stored: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Raise ``ValueError`` when a declared column is missing or cannot be read as declared."""
    by_name = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in by_name:
            problems.append(f"missing column {field.name}")
        elif not _fits(by_name[field.name], field.dataType):
            problems.append(f"column {field.name} is {by_name[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))


def conform(df: DataFrame, declared: T.StructType, name: str = "table") -> DataFrame:
    """Check ``df`` against ``declared`` and return exactly the declared columns and types."""
    check_schema(df.schema, declared, name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_table(spark: SparkSession, path: str | list[str], declared: T.StructType,
               name: str = "table") -> DataFrame:
    """Read a Parquet table (one path or several parts) with its declared schema.

    The stored schema is checked first, so a missing column or a type that does
    not fit fails the read instead of returning rows.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return conform(spark.read.parquet(*paths), declared, name)


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_table(data_dir: str, name: str) -> str:
    """The same location for a file stream, which reads a single file only where its path is a pattern."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


class Tables:
    """The base tables and stored inputs of one data folder, read on demand.

    ``Tables(spark, folder).rents`` reads ``folder/rents.parquet`` with the
    declared schema of ``rents``.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def paths(self, name: str) -> list[str]:
        return [table_path(self.data_dir, name)]

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.paths(name), schemas.TABLES[name], name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)


class CatalogTables(Tables):
    """The same tables read by name from a database of Spark's catalog, in place of a folder."""

    def read(self, name: str) -> DataFrame:
        return conform(self.spark.table(f"`{self.data_dir}`.`{name}`"), schemas.TABLES[name], name)
