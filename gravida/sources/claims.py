"""Readers and writers for the four raw claims tables and derived tables.

Raw tables are read with a declared schema (never inferred), so a file with
a missing or mistyped column is reported before any work starts.  Parquet is
the default format.  CSV files need a header line; their columns are found by
name, an empty field is null and a quoted empty one is empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of each raw table with their declared types.
CLAIMS_SCHEMAS: dict[str, T.StructType] = {
    "enrollees": T.StructType(
        [
            T.StructField("member_id", T.LongType()),
            T.StructField("birth_date", T.DateType()),
            T.StructField("sex", T.StringType()),
            T.StructField("segment", T.IntegerType()),
            T.StructField("household_id", T.LongType()),
            T.StructField("weight", T.DoubleType()),
        ]
    ),
    "primary_care": T.StructType(
        [
            T.StructField("visit_no", T.StringType()),
            T.StructField("member_id", T.LongType()),
            T.StructField("visit_date", T.DateType()),
            T.StructField("facility_type", T.StringType()),
            T.StructField("province", T.IntegerType()),
            T.StructField("referral", T.StringType()),
            T.StructField("dx", T.StringType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    "hospital_claims": T.StructType(
        [
            T.StructField("claim_id", T.LongType()),
            T.StructField("visit_no", T.StringType()),
            T.StructField("member_id", T.LongType()),
            T.StructField("admit_date", T.DateType()),
            T.StructField("discharge_date", T.DateType()),
            T.StructField("province", T.IntegerType()),
            T.StructField("care_type", T.StringType()),
            T.StructField("ward_class", T.StringType()),
            T.StructField("discharge_status", T.StringType()),
            T.StructField("claim_amount", T.LongType()),
            T.StructField("dx_in", T.StringType()),
            T.StructField("dx_out", T.StringType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    ),
    "secondary_codes": T.StructType(
        [
            T.StructField("claim_id", T.LongType()),
            T.StructField("dx", T.StringType()),
        ]
    ),
}

CLAIMS_TABLES = tuple(CLAIMS_SCHEMAS)

# Further register tables, read by the studies that need them.
REGISTER_SCHEMAS: dict[str, T.StructType] = {
    "membership_periods": T.StructType(
        [
            T.StructField("member_id", T.LongType()),
            T.StructField("start_date", T.DateType()),
            T.StructField("end_date", T.DateType()),
        ]
    ),
    "primary_sites": T.StructType(
        [
            T.StructField("visit_no", T.StringType()),
            T.StructField("facility_id", T.LongType()),
        ]
    ),
    "hospital_sites": T.StructType(
        [
            T.StructField("claim_id", T.LongType()),
            T.StructField("facility_id", T.LongType()),
        ]
    ),
}

# Columns the cohort jobs read from each raw table.
COHORT_COLUMNS: dict[str, tuple[str, ...]] = {
    "enrollees": ("member_id", "birth_date", "segment"),
    "primary_care": ("visit_no", "member_id", "visit_date", "province", "dx"),
    "hospital_claims": ("claim_id", "visit_no", "member_id", "admit_date", "province", "dx_in", "dx_out"),
    "secondary_codes": ("claim_id", "dx"),
}

# Columns that number single records.
RECORD_NUMBERS = ("visit_no", "claim_id")

# Stands for an empty CSV field while it is read, so that quoted empty text stays text.
_ABSENT = "\u0001absent"
CSV_READ = {"header": True, "multiLine": True, "escape": '"', "nullValue": _ABSENT}
CSV_WRITE = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Types whose values all fit the declared type (declared type -> found types).
_LOSSLESS = {
    T.LongType(): (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()),
    T.IntegerType(): (T.ByteType(), T.ShortType(), T.IntegerType()),
    T.DoubleType(): (T.ByteType(), T.ShortType(), T.IntegerType(), T.FloatType(), T.DoubleType()),
    T.DateType(): (T.DateType(),),
    T.TimestampType(): (T.TimestampType(), T.TimestampNTZType()),
    T.StringType(): (T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.StringType()),
}


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def read_raw(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table as found, without a schema (for schema checks)."""
    path = table_path(source_dir, table, fmt)
    if fmt == "csv":
        return spark.read.options(**CSV_READ).csv(path)
    return spark.read.format(fmt).load(path)


def declared_fields(table: str, columns=None) -> list[T.StructField]:
    """The table's declared fields, or those named in ``columns``."""
    schema = CLAIMS_SCHEMAS.get(table) or REGISTER_SCHEMAS[table]
    return [f for f in schema.fields if columns is None or f.name in columns]


def check_schema(found: T.StructType, table: str, columns=None, text: bool = False) -> list[tuple[str, str, str]]:
    """(table, column, status) per column needed: ok, missing or type.

    ``text`` tells that every value is text yet to be read, as in CSV files;
    then only the names count.
    """
    by_name = {f.name.lower(): f.dataType for f in found.fields}
    rows = []
    for field in declared_fields(table, columns):
        dtype = by_name.get(field.name.lower())
        if dtype is None:
            status = "missing"
        elif text or dtype in _LOSSLESS[field.dataType]:
            status = "ok"
        else:
            status = "type"
        rows.append((table, field.name, status))
    return rows


def schema_status(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> list[tuple[str, str, str]]:
    """(table, column, status) for every column the cohort jobs read.

    Only file footers or header lines are read.
    """
    rows: list[tuple[str, str, str]] = []
    for table, columns in COHORT_COLUMNS.items():
        found = read_raw(spark, source_dir, table, fmt).schema
        rows.extend(check_schema(found, table, columns, text=fmt == "csv"))
    return rows


def claims_schema_check(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> DataFrame:
    """One row per (table, column) the cohort jobs read, with its status."""
    schema = "table_name string, column_name string, status string"
    return spark.createDataFrame(schema_status(spark, source_dir, fmt), schema)


def from_text(text: Column, dtype: T.DataType) -> Column:
    """``text`` as a value of ``dtype``; null if it can't be read as one.

    Whole numbers may carry a decimal point and zeros ('2.0'); dates need a
    year, a month and a day.
    """
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        whole = F.when(text.rlike(r"\A\s*[+-]?[0-9]+(\.0*)?\s*\z"), F.regexp_replace(text, r"\.0*\s*\z", ""))
        return whole.try_cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(r"\A\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\s*\z"), text).try_cast(dtype)
    return text.try_cast(dtype)


def unreadable_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Texts in CSV tables that the cohort jobs can't read as the column's type.

    One row per table, column and text, with the number of rows that hold it.
    """
    found = None
    for table, columns in COHORT_COLUMNS.items():
        raw = read_raw(spark, source_dir, table, "csv")
        names = {c.lower(): c for c in raw.columns}
        bad = [
            F.when(
                F.col(names[f.name]).isNotNull() & from_text(F.col(names[f.name]), f.dataType).isNull(),
                F.struct(F.lit(f.name).alias("column_name"), F.col(names[f.name]).alias("text")),
            )
            for f in declared_fields(table, columns)
            if not isinstance(f.dataType, T.StringType)
        ]
        part = raw.select(F.explode(F.array_compact(F.array(*bad))).alias("v"))
        part = part.select(F.lit(table).alias("table_name"), "v.column_name", "v.text")
        found = part if found is None else found.unionByName(part)
    return found.groupBy("table_name", "column_name", "text").agg(F.count(F.lit(1)).alias("rows"))


class SchemaError(ValueError):
    """A raw table lacks a required column or has a lossy type."""


def require_columns(df: DataFrame, columns, what: str = "table") -> None:
    """Raise if any of ``columns`` is absent from ``df`` (case-insensitive)."""
    present = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in present]
    if missing:
        raise SchemaError(f"{what}: missing required column(s) {missing}")


def read_table(
    spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet", check: bool = True, columns=None
) -> DataFrame:
    """Read one raw claims table, or ``columns`` of it, with the declared types.

    With ``check`` the file schema is validated first and a
    :class:`SchemaError` is raised on a missing or lossy column.  Columns are
    selected by name, so column pruning and filter pushdown reach the scan.
    CSV values that can't be read become null (see :func:`unreadable_values`).
    """
    df = read_raw(spark, source_dir, table, fmt)
    if check:
        bad = [(c, s) for _, c, s in check_schema(df.schema, table, columns, text=fmt == "csv") if s != "ok"]
        if bad:
            raise SchemaError(f"{table}: {bad}")
    names = {c.lower(): c for c in df.columns}

    def value(field: T.StructField) -> Column:
        found = F.col(names.get(field.name, field.name))
        return from_text(found, field.dataType) if fmt == "csv" else found.cast(field.dataType)

    return df.select(*[value(f).alias(f.name) for f in declared_fields(table, columns)])


def read_claims(
    spark: SparkSession, source_dir: str, fmt: str = "parquet", check: bool = True, columns=None
) -> dict[str, DataFrame]:
    """The four raw claims tables keyed by name; ``columns`` may name those to read of each."""
    return {t: read_table(spark, source_dir, t, fmt, check, (columns or {}).get(t)) for t in CLAIMS_TABLES}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", sort_by=None) -> None:
    """Write ``df`` replacing whatever ``path`` held (a rerun never appends).

    Parquet files are packed with zstd, which takes about a third less disk
    than the default for the visit and pregnancy levels.  Record numbers hardly
    repeat, so they are stored without a dictionary of their values.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_WRITE).csv(path)
    else:
        if fmt == "parquet":
            writer = writer.option("compression", "zstd")
            for number in RECORD_NUMBERS:
                writer = writer.option(f"parquet.enable.dictionary#{number}", "false")
        writer.format(fmt).save(path)
