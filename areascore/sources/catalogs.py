"""Catalog tables for inspecting the contents of a landing folder before loading it."""

from collections.abc import Iterator
from itertools import islice
from typing import IO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from areascore.sources import landing
from areascore.sources.archives import (
    FileStatus,
    UnusableFileError,
    read_central_directory,
    flat_map_files,
    is_archive,
    open_verified_archive,
    open_parts,
)
from areascore.sources.file_access import get_file_size
from areascore.sources.shapefiles import read_layer
from areascore.sources.zipped_csv import iter_csv_records, decode_stream


def list_archive_members(files_df: DataFrame) -> DataFrame:
    """Return one row per ZIP entry. An archive with no readable entries gets ``member_no`` 0.

    For files in a landing folder, only the central directory is fetched.
    """

    def extract_members(_path: str, file: IO[bytes]) -> Iterator[tuple]:
        entries = read_central_directory(file)
        if not entries:
            yield 0, None, None, 0
        for member_no, entry in enumerate(entries, 1):
            yield member_no, entry.filename, entry.file_size, len(entries)

    schema_ddl = "member_no int, member_name string, size_bytes bigint, n_members int"
    members_df = flat_map_files(
        files_df.filter(is_archive()), extract_members, schema_ddl
    )
    is_suburb_table = F.col("member_name").contains(landing.CENSUS_MEMBER_SUFFIX)
    return members_df.withColumn("is_suburb_table", is_suburb_table)


def preview_csv_files(files_df: DataFrame, n_records: int) -> DataFrame:
    """Return the header and first records of each CSV, standalone (``member_no`` 0) or in a valid ZIP."""

    def read_preview(stream: IO[bytes]) -> tuple[int, list[str], list[list[str]]]:
        records = iter_csv_records(decode_stream(stream))
        header = next(records, [])
        return len(header), header, list(islice(records, n_records))

    def extract_previews(path: str, file: IO[bytes]) -> Iterator[tuple]:
        if path.endswith(".csv"):
            yield 0, None, *read_preview(file)
            return
        try:
            archive = open_verified_archive(file)
        except UnusableFileError:
            return
        for member_no, member in enumerate(archive.infolist(), 1):
            if member.filename.endswith(".csv"):
                yield member_no, member.filename, *read_preview(archive.open(member))

    schema_ddl = (
        "member_no int, member_name string, n_columns int, header array<string>, "
        "first_records array<array<string>>"
    )
    candidates_df = files_df.filter(is_archive() | F.col("file_path").endswith(".csv"))
    return flat_map_files(candidates_df, extract_previews, schema_ddl)


def profile_shapefiles(files_df: DataFrame) -> DataFrame:
    """Return each usable boundary archive's shapefile, attribute names, shape counts and extent."""
    attributes = landing.BOUNDARY_ATTRIBUTES

    def extract_shape_bounds(_path: str, file: IO[bytes]) -> Iterator[tuple]:
        try:
            layer = read_layer(open_verified_archive(file), attributes)
        except UnusableFileError:
            return
        for record in layer.records:
            yield layer.member_name, layer.field_names, *record[-4:]

    schema_ddl = (
        f"member_name string, field_names array<string>, {landing.BBOX_COLUMNS}"
    )
    shapes_df = flat_map_files(
        files_df.filter(is_archive("boundaries")), extract_shape_bounds, schema_ddl
    )
    return shapes_df.groupBy("file_path", "member_name", "field_names").agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("lon_min").isNull()).alias("n_null_shapes"),
        *(F.min(column).alias(column) for column in ("lon_min", "lat_min")),
        *(F.max(column).alias(column) for column in ("lon_max", "lat_max")),
    )


def check_file_statuses(files_df: DataFrame) -> DataFrame:
    """Check whether each file would load, using the same readers as the actual load."""
    readers_by_source = {
        "boundaries": landing.boundary_readers(),
        "census": landing.census_readers(),
        "crime": landing.crime_readers(),
        "sales": landing.sales_readers(),
    }

    def check_file(path: str, file: IO[bytes]) -> Iterator[tuple]:
        source = path.partition("/")[0]
        status = FileStatus.IGNORED
        size_bytes = get_file_size(file)
        if source in readers_by_source and path.endswith(".zip"):
            results = open_parts(file, readers_by_source[source]).values()
            error_statuses = (
                result.status
                for result in results
                if isinstance(result, UnusableFileError)
            )
            status = min(
                error_statuses, key=list(FileStatus).index, default=FileStatus.OK
            )
        yield source, size_bytes, status.value

    return flat_map_files(
        files_df, check_file, "source string, size_bytes bigint, status string"
    )
