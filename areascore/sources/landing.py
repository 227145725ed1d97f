"""Scan the four types of landed archive into the schemas of their matching input tables.

Each scan contains data rows plus one row per unreadable part. Separate them with
:func:`~areascore.sources.archives.filter_accepted_records` and ``rejected_parts``.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from areascore.config import DEFAULT_SETTINGS
from areascore.functions.measures import row_sum
from areascore.functions.parsing import parse_number, parse_whole_number
from areascore.functions.text import column_name, quote_name, strip_code_token
from areascore.runtime.folders import HadoopFolder
from areascore.sources.archives import Columns, MemberReader, is_archive, scan_archives
from areascore.sources.file_access import get_executor_uri
from areascore.sources.inputs import InputError, escape_glob_path, read_input
from areascore.sources.shapefiles import read_layer
from areascore.sources.tables import CRIME_COUNTS, LANDED_FILES
from areascore.sources.zipped_csv import NamedColumnsReader, TrailingColumnsReader

SOURCES = ("boundaries", "census", "crime", "sales")

# Member names, headers and attributes exactly as they appear in the source data.
ALL_SALE_HEADERS = (
    "Property ID",
    "Sale counter",
    "Download date / time",
    "Property name",
    "Property unit number",
    "Property house number",
    "Property street name",
    "Property locality",
    "Property post code",
    "Area",
    "Area type",
    "Contract date",
    "Settlement date",
    "Purchase price",
    "Zoning",
    "Nature of property",
    "Primary purpose",
    "Strata lot number",
    "Dealing number",
    "Property legal description",
)
SALE_HEADERS = (
    "Property locality",
    "Property post code",
    "Contract date",
    "Purchase price",
    "Nature of property",
    "Primary purpose",
    "Area",
    "Area type",
)
CENSUS_MEMBER_SUFFIX = "_NSW_SAL.csv"
CENSUS_CODE_HEADER = "SAL_CODE_2021"
CENSUS_HEADERS = {
    "G01": ("Tot_P_P",),
    "G02": ("Median_tot_hhd_inc_weekly", "Median_rent_weekly", "Median_age_persons"),
}
CRIME_NAME_HEADER = "Suburb"
BOUNDARY_ATTRIBUTES = ("SAL_CODE21", "SAL_NAME21", "STE_CODE21", "AREASQKM21")

BBOX_COLUMNS = "lon_min double, lat_min double, lon_max double, lat_max double"
BINARY_FILE_COLUMNS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
FILES_PER_PAGE = 10_000


def read_landed_files(
    spark: SparkSession, data_dir: str, source: str = ""
) -> DataFrame:
    """Read the landed files table in ``data_dir``, falling back to the raw files in that folder.

    Pass ``source`` to avoid listing and reading the other sources' subfolders.
    """
    folder = HadoopFolder(spark, data_dir)
    if has_landed_table(folder):
        return read_input(spark, data_dir, LANDED_FILES)
    files_df = list_landed_files(folder, spark.read, source)
    return files_df.unionByName(
        list_empty_files(spark, data_dir, source), allowMissingColumns=True
    )


def list_empty_files(spark: SparkSession, data_dir: str, source: str = "") -> DataFrame:
    """Return ``file_path`` and ``content`` of zero-byte landed files; no rows for a table input.

    Spark lists zero-byte files but returns no rows for them, which would hide a failed download.
    The listing is converted to a DataFrame inside the JVM, so the paths never pass through Python.
    """
    folder = HadoopFolder(spark, data_dir)
    if has_landed_table(folder):
        return spark.createDataFrame([], LANDED_FILES.without("modified_at").ddl).limit(
            0
        )
    files_df = list_landed_files(folder, spark.read, source)
    jvm = spark._jvm
    uris = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            files_df._jdf.inputFiles()
        ),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    decoded_uri = F.url_decode(F.replace(F.col("value"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(decoded_uri, r"^(\w+):///", "$1:/")
    listing_df = DataFrame(uris.toDF(), spark).select(_relative_path(path, folder))
    return listing_df.join(files_df, "file_path", "left_anti").withColumn(
        "content", F.lit(b"")
    )


def paginate_with_modified_at(
    empty_files_df: DataFrame, data_dir: str
) -> Iterator[DataFrame]:
    """Yield rows from :func:`list_empty_files` in bounded pages, with ``modified_at`` added."""
    spark = empty_files_df.sparkSession
    folder = HadoopFolder(spark, data_dir)
    for page in batched(
        empty_files_df.select("file_path").toLocalIterator(), FILES_PER_PAGE
    ):
        paths = [row.file_path for row in page]
        mtimes = {
            "file_path": paths,
            "millis": [folder.modified_millis(path) for path in paths],
        }
        modified_at = (
            F.timestamp_millis("millis").cast("timestamp_ntz").alias("modified_at")
        )
        mtimes_df = spark.createDataFrame(pa.table(mtimes))
        yield mtimes_df.select("file_path", modified_at, F.lit(b"").alias("content"))


def has_landed_table(folder: HadoopFolder) -> bool:
    """Check for a landed files table. Without one, raise unless ``folder`` is a landing folder."""
    if folder.contains(f"{LANDED_FILES.name}.parquet"):
        return True
    if any(map(folder.contains, SOURCES)):
        return False
    raise InputError(
        f"{folder.path} holds neither {LANDED_FILES.name} nor any of {SOURCES}"
    )


def list_landed_files(
    folder: HadoopFolder, reader: DataFrameReader | DataStreamReader, source: str = ""
) -> DataFrame:
    """List non-empty landed files, optionally for one ``source``, relative to ``folder``.

    Normally only metadata is returned and tasks open the files directly. If tasks cannot access
    the file system, Spark loads each file's full content instead, up to its 2 GiB limit.
    """
    reader = reader.format("binaryFile").schema(BINARY_FILE_COLUMNS)
    path = (
        f"{folder.path}/{source}" if source and folder.contains(source) else folder.path
    )
    uri = get_executor_uri(folder)
    return reader.load(escape_glob_path(path), recursiveFileLookup=True).select(
        _relative_path(F.col("path"), folder),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.lit(uri).alias("folder_uri") if uri else "content",
    )


def scan_bulk_sales(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read all sale columns as raw strings from the archive's first CSV member."""
    file = HadoopFolder(spark, archive_path)
    if not (file.is_file() and file.total_bytes()):
        raise InputError(f"cannot load {archive_path}: it is missing or empty")
    parent, _, name = file.qualified_path.rpartition("/")
    listing_df = list_landed_files(HadoopFolder(spark, parent), spark.read, name)
    if not listing_df.inputFiles():
        raise InputError(
            f"cannot load {archive_path}: Spark skips names that start with '_' or '.'"
        )
    ddl = _string_columns_ddl(map(column_name, ALL_SALE_HEADERS))
    return scan_archives(listing_df, sales_readers(ALL_SALE_HEADERS), ddl)


def sales_readers(headers: Sequence[str] = SALE_HEADERS) -> dict[str, MemberReader]:
    return {"sales": NamedColumnsReader("*.csv", headers)}


def census_readers(
    tables: Mapping[str, Sequence[str]] = CENSUS_HEADERS,
) -> dict[str, MemberReader]:
    return {
        table_id: NamedColumnsReader(
            f"*_{table_id}{CENSUS_MEMBER_SUFFIX}*", [CENSUS_CODE_HEADER, *headers]
        )
        for table_id, headers in tables.items()
    }


def crime_readers(
    months: int = DEFAULT_SETTINGS.crime_months,
) -> dict[str, MemberReader]:
    n_labels = len(CRIME_COUNTS.columns)
    return {
        "crime": TrailingColumnsReader("*.csv", [CRIME_NAME_HEADER], n_labels, months)
    }


def boundary_readers() -> dict[str, MemberReader]:
    def read_boundaries(archive: ZipFile) -> list[Columns]:
        return [list(zip(*read_layer(archive, BOUNDARY_ATTRIBUTES).records))]

    return {"boundaries": read_boundaries}


def scan_sales(files_df: DataFrame, headers: Sequence[str] = SALE_HEADERS) -> DataFrame:
    """Read the ``headers`` columns as raw strings from each sales archive's first CSV member."""
    ddl = _string_columns_ddl(map(column_name, headers))
    return scan_archives(
        files_df.filter(is_archive("sales")), sales_readers(headers), ddl
    )


def scan_census(
    files_df: DataFrame, tables: Mapping[str, Sequence[str]] = CENSUS_HEADERS
) -> DataFrame:
    """Read the suburb code and integer columns of ``tables``; ``part`` holds the table ID."""
    fields = [f"field_{i}" for i in range(max(map(len, tables.values())))]
    ddl = _string_columns_ddl(["sal_code_2021", *fields])
    raw_df = scan_archives(
        files_df.filter(is_archive("census")), census_readers(tables), ddl
    )

    def parse_metric(header: str) -> Column:
        candidates = (
            F.when(F.col("part") == table_id, F.col(fields[headers.index(header)]))
            for table_id, headers in tables.items()
            if header in headers
        )
        return parse_whole_number(F.coalesce(*candidates))

    metrics = {
        column_name(name): parse_metric(name)
        for names in tables.values()
        for name in names
    }
    suburb_id = strip_code_token(F.col("sal_code_2021"))
    return raw_df.withColumns({"suburb_id": suburb_id, **metrics}).drop(*fields)


def scan_crime(
    files_df: DataFrame, months: int = DEFAULT_SETTINGS.crime_months
) -> DataFrame:
    """Sum each record's ``offences`` over its file's last ``months``; invalid values count as 0."""
    month_cols = [f"cell_{i}" for i in range(months)]
    ddl = _string_columns_ddl(["first_month", "last_month", "suburb", *month_cols])
    raw_df = scan_archives(
        files_df.filter(is_archive("crime")), crime_readers(months), ddl
    )
    offences = row_sum(parse_whole_number(F.col(name)) for name in month_cols)
    return raw_df.withColumn("offences", offences).drop(*month_cols)


def scan_boundaries(files_df: DataFrame) -> DataFrame:
    """Read the attributes and bounding box of every shape in the boundary archives."""
    attributes_ddl = _string_columns_ddl(map(column_name, BOUNDARY_ATTRIBUTES))
    archives_df = files_df.filter(is_archive("boundaries"))
    raw_df = scan_archives(
        archives_df, boundary_readers(), f"{attributes_ddl}, {BBOX_COLUMNS}"
    )
    return raw_df.withColumn("areasqkm21", parse_number(F.col("areasqkm21")))


def _relative_path(path: Column, folder: HadoopFolder) -> Column:
    return F.substr(path, F.lit(len(f"{folder.qualified_path}/") + 1)).alias(
        "file_path"
    )


def _string_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{quote_name(name)} string" for name in names)
