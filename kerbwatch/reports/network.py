"""Reports on the published timetable and the job that loads it."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatch.operators import shapes, simplify, timetable, timetable_text
from kerbwatch.plans import jobs
from kerbwatch.plans.views import make_network_reader
from kerbwatch.sources.inputs import DataFolder
from kerbwatch.sources.warehouse import Warehouse


def static_network_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the timetable files and return the union of the five tables, tagged by ``table_name``.

    The tables are replaced atomically. Malformed lines are quarantined.
    """
    warehouse = Warehouse.fresh(spark)
    jobs.load_network(warehouse, DataFolder(spark, data_dir).read("schedule_lines"))
    network = warehouse.network()
    tagged_dfs = (
        network.read(name).select(F.lit(name).alias("table_name"), "*")
        for name in timetable_text.LAYOUTS
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def package_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the incoming timetable, load it if valid and return the result for each file.

    The network is replaced only if every package has all five files with their key columns. Row
    counts from before and after the load are included to reveal tables that shrank.
    """
    folder = DataFolder(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    jobs.import_network(warehouse, make_network_reader(folder))
    network_before = warehouse.network()
    validation = jobs.validate_and_load_network(
        warehouse, folder.read("schedule_lines")
    )
    network_after = warehouse.network()
    load_stats = [
        (
            file,
            validation.published,
            network_before.read(table).count(),
            network_after.read(table).count(),
        )
        for file, table in timetable_text.NETWORK_FILES.items()
    ]
    load_stats_df = spark.createDataFrame(
        load_stats,
        "file_name string, published boolean, rows_before long, rows_after long",
    )
    files_df = validation.files
    return files_df.join(load_stats_df, "file_name").select(
        *files_df.columns, *load_stats_df.columns[1:]
    )


def schedule_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timetable lines that a load would reject, with the rejection reason.

    The lines are quarantined so they can be sent back to the operator.
    """
    parsed_df = timetable_text.parse_lines(
        DataFolder(spark, data_dir).read("schedule_lines")
    )
    quarantine = Warehouse.fresh(spark).quarantine()
    quarantine.publish(rejected_lines=timetable_text.rejected_lines(parsed_df))
    return quarantine.read("rejected_lines")


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose stop times differ between the current and incoming timetables.

    Review this before reloading to catch packages that are missing many of their trips.
    """
    folder = DataFolder(spark, data_dir)
    parsed_df = timetable_text.parse_lines(folder.read("schedule_lines"))
    incoming_df = timetable_text.get_accepted_rows(parsed_df, "stop_times")
    return timetable.find_trip_changes(folder.read("stop_times"), incoming_df)


def network_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys and duplicate keys, with the number of rows affected.

    These violations raise no errors, but silently drop or duplicate rows in downstream models.
    """
    folder = DataFolder(spark, data_dir)
    table_names = ("pings", "routes", "stops", "trips", "stop_times", "shape_points")
    return timetable.find_integrity_violations(
        **{name: folder.read(name) for name in table_names}
    )


def scheduled_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timetable's time strings into seconds into the service day, or null if invalid.

    Hours past 23 do not wrap, so a trip that runs through midnight stays in order.
    """
    return timetable.parse_stop_times(DataFolder(spark, data_dir).read("stop_times"))


def named_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid routes that pings can reference, with typed columns."""
    return timetable.filter_valid_routes(DataFolder(spark, data_dir).read("routes"))


def trip_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's distinct shapes and directions, as used in the join with pings."""
    return timetable.get_trip_paths(DataFolder(spark, data_dir).read("trips"))


def shape_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one ``LINESTRING`` per shape for rendering in map panels.

    A shape with fewer than two valid points has no line.
    """
    return shapes.build_shape_lines(DataFolder(spark, data_dir).read("shape_points"))


def simplified_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each shape's geometry with a tolerance of ten metres.

    This greatly reduces the data needed to map the whole network.
    """
    return simplify.simplify_shapes(DataFolder(spark, data_dir).read("shape_points"))
