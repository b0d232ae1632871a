"""Extract code lists from metadata responses and detect changes between runs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    lag,
    lead,
    posexplode,
    sort_array,
    struct,
    when,
)

from cubemill.cluster import truncate_lineage
from cubemill.functions import bodies
from cubemill.operators.joins import join_lookup
from cubemill.operators.responses import get_successful_responses
from cubemill.protocol import FIRST_POSITION, METADATA_ENDPOINT, MONTH_SUFFIX
from cubemill.schemas import DIMENSIONS, RUN_KEY


def get_run_metadata(responses: DataFrame) -> DataFrame:
    """Return the metadata ``body`` of each run that has one."""
    first_pages = responses.filter(col("start_position") == FIRST_POSITION)
    return get_successful_responses(first_pages, METADATA_ENDPOINT).select(
        *RUN_KEY, "body"
    )


def explode_dimensions(metadata: DataFrame) -> DataFrame:
    """Explode each metadata ``body`` into one row per ``dimension``, numbered from 1."""
    exploded = posexplode(bodies.parse_dimensions(col("body"))).alias(
        "place", "dimension"
    )
    dimensions = metadata.select("*", exploded).withColumns(
        {"dimension_no": col("place") + 1, "dimension_id": col("dimension")["@id"]}
    )
    return dimensions.drop("body", "place")


def explode_members(metadata: DataFrame) -> DataFrame:
    """Explode each metadata ``body`` into one row per dimension member, numbered from 1."""
    exploded = posexplode(bodies.members(col("dimension"))).alias("place", "member")
    members = explode_dimensions(metadata).select("*", exploded)
    return members.select(
        *(name for name in metadata.columns if name != "body"),
        "dimension_no",
        (col("place") + 1).alias("member_no"),
        "dimension_id",
        "member.*",
    )


def time_members(body: Column) -> Column:
    """Return the members of a metadata body's first time dimension, or null if it has none."""
    time_dimensions = F.filter(
        bodies.parse_dimensions(body), lambda dim: dim["@id"] == DIMENSIONS["time_code"]
    )
    return bodies.members(get(time_dimensions, 0))


def metadata_window(body: Column, months: int) -> Column:
    """Return the ``months`` highest time codes whose member name contains the month suffix."""
    monthly_members = F.filter(
        time_members(body), lambda member: member["member_name"].contains(MONTH_SUFFIX)
    )
    codes_desc = sort_array(array_compact(monthly_members["code"]), asc=False)
    return coalesce(F.slice(codes_desc, 1, months), array())


def catalog_drift(responses: DataFrame) -> DataFrame:
    """Return the members added, removed or changed since the dataset's previous run with metadata.

    Each member is emitted twice, as new in its own run and as old in the next, so one aggregation
    collects both sides of every comparison. For duplicate members, the first occurrence is used.
    """
    run_window = Window.partitionBy("dataset_id").orderBy("run_at")
    comparisons = array(
        lead("run_at").over(run_window),
        when(lag("run_at").over(run_window).isNotNull(), col("run_at")),
    )
    # Pair runs by key only, to avoid shuffling all of a dataset's bodies into one task.
    metadata = get_run_metadata(responses)
    run_pairs = truncate_lineage(
        metadata.select(*RUN_KEY, comparisons.alias("comparisons"))
    )
    members = explode_members(join_lookup(metadata, run_pairs, RUN_KEY, salt=False))
    member_versions = members.drop("run_at").select(
        "*", posexplode("comparisons").alias("side", "run_at")
    )

    member_attributes = struct(
        "dimension_no", "member_no", "member_name", "parent_code"
    )
    member_key = [*RUN_KEY, "dimension_id", "code"]
    compared = (
        member_versions.dropna(subset=member_key)
        .groupBy(*member_key)
        .agg(
            F.min(when(col("side") == 0, member_attributes)).alias("old"),
            F.min(when(col("side") == 1, member_attributes)).alias("new"),
        )
    )
    old, new = col("old"), col("new")
    same_name = old["member_name"].eqNullSafe(new["member_name"])
    same_parent = old["parent_code"].eqNullSafe(new["parent_code"])
    change_kind = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~(same_name & same_parent), "changed")
    )
    return compared.filter(change_kind.isNotNull()).select(
        *member_key,
        change_kind.alias("change_kind"),
        old["member_name"].alias("old_name"),
        new["member_name"].alias("new_name"),
    )
